"""Operators for upserting batches into a table with a unique key."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import key_range_start

_MAX_KEY_RANGES = 8


def build_key_range_filter(batch: DataFrame, key: str) -> Column:
    """Build a predicate of a few ``key`` ranges that together cover all keys in the batch.

    A batch's keys cluster in recent history. On a table sorted by key, the predicate lets the
    scan skip most files and keeps their rows out of the join shuffle.
    """
    range_stats = (
        batch.dropna(subset=key)
        .groupBy(key_range_start(F.col(key)))
        .agg(F.min(key), F.max(key))
    )
    ranges = sorted((min_key, max_key) for _, min_key, max_key in range_stats.collect())
    if not ranges:
        return F.lit(False)
    gaps = [(end, start) for (_, end), (start, _) in pairwise(ranges)]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_KEY_RANGES - 1]
    bounds = sorted(
        [ranges[0][0], ranges[-1][1], *(bound for gap in largest_gaps for bound in gap)]
    )
    return reduce(or_, map(F.col(key).between, bounds[::2], bounds[1::2]))


def get_matched_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the ``target`` rows whose key is in the batch, which may contain duplicate keys.

    An outer or anti join cannot broadcast its preserved side. Filtering the target first
    lets Spark broadcast a small enough batch and avoid shuffling the target.
    """
    return target.join(batch.select(key).distinct(), key, "left_semi")


def lookup_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Apply :func:`get_matched_rows` to a large table, scanning only the batch's key ranges."""
    return get_matched_rows(table.where(build_key_range_filter(batch, key)), batch, key)


def get_new_rows(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the ``batch`` rows whose key is not in the target. Assumes few duplicate keys."""
    existing_keys = target.select(key).join(batch.select(key), key, "left_semi")
    return batch.join(existing_keys, key, "left_anti")


def collapse_batches(
    batches: DataFrame, key: str, order_by: str, insert_only_cols: Sequence[str]
) -> DataFrame:
    """Collapse batches into one equivalent batch, keeping the last row per key by ``order_by``.

    Values for ``insert_only_cols`` come from each key's first row.
    """
    key_window = Window.partitionBy(key).orderBy(order_by)
    first_values = {name: F.first(name).over(key_window) for name in insert_only_cols}
    return (
        batches.withColumns(
            first_values | {"_is_last": F.lead(order_by).over(key_window).isNull()}
        )
        .where("_is_last")
        .drop("_is_last")
    )


def update_matched_rows(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    columns: Sequence[str],
    *partition_cols: str
) -> DataFrame:
    """Return all target rows, with ``columns`` updated from the batch where the key matches.

    Incoming nulls also overwrite existing values. If both sides are already partitioned by
    columns derived from the key, pass them as ``partition_cols`` to avoid a shuffle in the join.
    """
    incoming = F.col("_incoming")
    join_keys = [key, *partition_cols]
    return (
        target.join(
            batch.select(*join_keys, F.struct(*columns).alias("_incoming")),
            join_keys,
            "left",
        )
        .withColumns(
            {
                c: F.when(incoming.isNotNull(), incoming[c]).otherwise(F.col(c))
                for c in columns
            }
        )
        .select(target.columns)
    )


def classify_changes(
    target: DataFrame,
    batch: DataFrame,
    key: str,
    columns: Sequence[str],
    *partition_cols: str
) -> DataFrame:
    """Label each batch row with the effect an upsert would have on the target.

    ``outcome`` is 'no_key', 'new', 'changed' or 'unchanged'. ``changed_columns`` is a
    comma-separated list of the columns that differ, and is null unless the row is changed.
    See :func:`update_matched_rows` for ``partition_cols``.
    """
    stored = F.col("_stored")
    join_keys = [key, *partition_cols]
    changed_columns = F.concat_ws(
        ",", *(F.when(~F.col(c).eqNullSafe(stored[c]), c) for c in columns)
    )
    outcome = (
        F.when(F.col(key).isNull(), "no_key")
        .when(stored.isNull(), "new")
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    return (
        batch.join(
            target.select(*join_keys, F.struct(*columns).alias("_stored")),
            join_keys,
            "left",
        )
        .withColumn("outcome", outcome)
        .withColumn(
            "changed_columns", F.when(F.col("outcome") == "changed", changed_columns)
        )
        .drop("_stored")
    )
