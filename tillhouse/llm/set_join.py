"""An exact containment join of many token sets with a list of templates.

The prefix, length and positional filters are from Xiao, Wang, Lin and Yu, "Efficient Similarity
Joins for Near Duplicate Detection" (2008). None of them produces false negatives.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tillhouse.functions.literals import literal_array, literal_dataframe

MAX_TEMPLATE_TOKENS = 1_000_000


def _rank_tokens_by_frequency(token_sets: DataFrame, vocab_size: int) -> list[int]:
    """Rank each token by the number of sets that contain it, rarest first."""
    exploded = token_sets.select(F.explode("tokens").alias("token"))
    counts = dict(exploded.groupBy("token").count().collect())
    ranks = [0] * vocab_size
    for rank, token in enumerate(
        sorted(range(vocab_size), key=lambda t: counts.get(t, 0))
    ):
        ranks[token] = rank
    return ranks


def containment_join(
    token_sets: DataFrame, templates: Sequence[Collection[int]], min_percent: int
) -> DataFrame:
    """Join each row of ``token_sets`` to every template with at least ``min_percent`` containment.

    Tokens are 0-based indices into the templates' combined vocabulary; other tokens cannot add to
    an overlap and must be excluded from ``tokens``. The remaining columns of ``token_sets``
    identify a row and are preserved. ``template`` is an index into ``templates``, and
    ``containment`` is the fraction of its tokens in the row. An empty template matches nothing.
    """
    if sum(map(len, templates)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"Join at most {MAX_TEMPLATE_TOKENS:,} template tokens at a time."
        )
    spark = token_sets.sparkSession
    key_columns = [name for name in token_sets.columns if name != "tokens"]
    ranks = _rank_tokens_by_frequency(
        token_sets, 1 + max((max(tokens) for tokens in templates if tokens), default=0)
    )
    ranked_templates = {
        i: sorted(ranks[t] for t in template)
        for i, template in enumerate(templates)
        if template
    }
    required_overlap = {
        i: max(-(-min_percent * len(tokens) // 100), 1)
        for i, tokens in ranked_templates.items()
    }
    min_overlap = min(required_overlap.values(), default=1)
    # Prefix filter: a set and template with enough overlap share a token among the rarest of both.
    prefixes = [
        (rank, i, required_overlap[i], len(tokens) - pos)
        for i, tokens in ranked_templates.items()
        for pos, rank in enumerate(tokens[: len(tokens) - required_overlap[i] + 1])
    ]
    prefix_index = literal_dataframe(
        spark, prefixes, "rank int, template int, needed int, template_rest int"
    )
    template_lookup = literal_dataframe(
        spark, ranked_templates.items(), "template int, template_tokens array<int>"
    )
    rank_lookup = literal_array(ranks, IntegerType())
    size = F.size("tokens")
    overlap = F.size(F.array_intersect("tokens", "template_tokens"))
    prefix = F.slice("tokens", 1, size - min_overlap + 1)
    return (
        token_sets.where(size >= min_overlap)
        .withColumn(
            "tokens",
            F.sort_array(F.transform("tokens", lambda token: rank_lookup[token])),
        )
        .select("*", F.posexplode_outer(prefix).alias("place", "rank"))
        .join(F.broadcast(prefix_index), "rank")
        # Length filter, then positional filter: enough tokens must remain from the first match on.
        .where(size >= F.col("needed"))
        .where(F.least(size - F.col("place"), "template_rest") >= F.col("needed"))
        .select(*key_columns, "tokens", "template", "needed")
        .distinct()
        .join(F.broadcast(template_lookup), "template")
        .where(overlap >= F.col("needed"))
        .select(
            *key_columns,
            "template",
            (overlap / F.size("template_tokens")).alias("containment"),
        )
    )
