"""Join helpers that handle skewed keys and avoid shuffling document text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import get_shuffle_partitions

SALT_COLUMN = "_salt"
ROWS_PER_SALT = 1_000
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_IDS = 2_000_000


def salt_skewed_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both tables to spread each skewed key's rows across tasks.

    The salt comes from the hash of ``salt_by``, and ``lookup`` rows are replicated only for skewed
    keys. ``counts`` optionally provides a precomputed row ``count`` per key. At most
    ``MAX_SALTED_KEYS`` keys are broadcast; any key beyond that limit has under 0.01% of the rows.
    """
    counts = rows.groupBy(*keys).count() if counts is None else counts
    max_salts = F.lit(get_shuffle_partitions(rows.sparkSession))
    skewed_keys = F.broadcast(
        counts.where(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(
            *keys,
            F.least(F.ceil(F.col("count") / ROWS_PER_SALT), max_salts).alias("_salts"),
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = rows.join(skewed_keys, list(keys), "left").select(
        *rows.columns, F.pmod(F.xxhash64(salt_by), num_salts).alias(SALT_COLUMN)
    )
    replicated_lookup = lookup.join(skewed_keys, list(keys), "left").select(
        *lookup.columns,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias(SALT_COLUMN),
    )
    return salted_rows, replicated_lookup


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join the two tables after salting them with :func:`salt_skewed_keys`."""
    salted_rows, replicated_lookup = salt_skewed_keys(
        rows, lookup, keys, salt_by, counts
    )
    return salted_rows.join(replicated_lookup, [*keys, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def broadcast_if_small(rows: DataFrame, ids: int) -> DataFrame:
    """Add a broadcast hint to ``rows`` if the id count ``ids`` is at most ``MAX_BROADCAST_IDS``."""
    return F.broadcast(rows) if ids <= MAX_BROADCAST_IDS else rows


def _join_on_doc_id(docs: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(doc_ids.select("doc_id"), doc_ids.count())
    return docs.alias("docs").join(
        ids.alias("ids"), F.expr("docs.doc_id = ids.doc_id"), how
    )


def semi_join_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return documents whose id is in ``doc_ids``. No text is shuffled if ``doc_ids`` is small."""
    return _join_on_doc_id(docs, doc_ids, "left_semi")


def anti_join_documents(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return documents whose id is not in ``doc_ids``, including those with a null id."""
    return _join_on_doc_id(docs, doc_ids, "left_anti")


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join ``docs`` to ``annotations`` on ``doc_id``.

    When few documents are annotated, the others bypass the shuffle.
    """
    if annotations.count() > MAX_BROADCAST_IDS:
        return docs.join(annotations, "doc_id", "left")
    annotated = semi_join_documents(docs, annotations).join(annotations, "doc_id")
    return annotated.unionByName(
        anti_join_documents(docs, annotations), allowMissingColumns=True
    )
