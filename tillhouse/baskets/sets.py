"""Level-wise frequent itemset mining, extending itemsets one product at a time.

Each row of a level holds a frequent itemset (``held``), its candidate extensions (``options``)
and the number of ``baskets`` with those candidates. Each level prunes infrequent extensions and
merges rows with the same itemset and candidates, so the search space shrinks quickly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.baskets.contents import Baskets
from tillhouse.baskets.pairs import (
    PAIR_COLUMNS,
    find_frequent_pairs,
    generate_packed_pairs,
)
from tillhouse.operators.combine import broadcast_if_small, union_all
from tillhouse.operators.large_groups import with_group_aggregates, row_count
from tillhouse.session import checkpointed


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Orient each pair so that its ``anchor`` is the product in fewer frequent pairs.

    Itemsets are extended from the anchor. With m frequent pairs, no anchor has more than sqrt(2m)
    partners, which bounds the candidate lists even for best sellers and oversized baskets.
    """
    col_a, col_b = PAIR_COLUMNS
    directed_edges = union_all(
        pairs.select(
            *PAIR_COLUMNS,
            F.col(anchor).alias("anchor"),
            F.col(partner).alias("partner")
        )
        for anchor, partner in ((col_a, col_b), (col_b, col_a))
    )
    min_degree_endpoint = F.min(F.struct("partners", "anchor", "partner"))
    return (
        with_group_aggregates(
            directed_edges, ["anchor"], "partner", partners=row_count()
        )
        .groupBy(PAIR_COLUMNS)
        .agg(min_degree_endpoint.alias("end"))
        .select(*PAIR_COLUMNS, "end.anchor", "end.partner")
    )


def _build_first_level(baskets: Baskets, edges: DataFrame) -> DataFrame:
    """Build one row per basket and anchor, with its partners in that basket as candidates."""
    columns = ["basket", "anchor", "partner"]
    loose = baskets.loose
    packed_pairs = generate_packed_pairs(baskets).join(edges, PAIR_COLUMNS)
    loose_pairs = (
        loose.withColumnRenamed("product_id", "anchor")
        .join(edges, "anchor")
        .join(
            loose.withColumnRenamed("product_id", "partner"),
            ["basket", "partner"],
            "left_semi",
        )
    )
    return (
        packed_pairs.select(columns)
        .union(loose_pairs.select(columns))
        .groupBy("basket", "anchor")
        .agg(F.sort_array(F.collect_list("partner")).alias("options"))
        .select(F.array("anchor").alias("held"), "options", F.lit(1).alias("baskets"))
    )


def _extend_itemsets(level: DataFrame) -> DataFrame:
    """Extend each itemset by each candidate, keeping only later candidates to avoid duplicates."""
    return (
        level.select("*", F.posexplode("options").alias("place", "taken"))
        .where(F.col("place") + 1 < F.size("options"))
        .groupBy(
            F.array_append("held", F.col("taken")).alias("held"),
            F.slice("options", F.col("place") + 2, F.size("options")).alias("options"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )


def _find_frequent_extensions(level: DataFrame, min_baskets: int) -> DataFrame:
    return (
        level.withColumn("added", F.explode("options"))
        .groupBy("held", "added")
        .agg(F.sum("baskets").alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )


def _prune_candidates(level: DataFrame, min_baskets: int) -> DataFrame:
    extensions = _find_frequent_extensions(level, min_baskets)
    extensions_by_itemset = extensions.groupBy("held").agg(
        F.collect_list("added").alias("viable")
    )
    return level.join(extensions_by_itemset.where(F.size("viable") > 1), "held").select(
        "held",
        F.sort_array(F.array_intersect("options", "viable")).alias("options"),
        "baskets",
    )


def find_frequent_itemsets(baskets: Baskets, min_baskets: int = 20) -> DataFrame:
    """Find all itemsets of two or more products that occur in at least ``min_baskets`` baskets."""
    pairs = checkpointed(find_frequent_pairs(baskets, min_baskets))
    edges = broadcast_if_small(_orient_pairs_by_degree(pairs))
    levels = [checkpointed(_extend_itemsets(_build_first_level(baskets, edges)))]
    while not levels[-1].where(F.size("options") > 1).isEmpty():
        levels.append(
            checkpointed(_extend_itemsets(_prune_candidates(levels[-1], min_baskets)))
        )

    larger_itemsets = _find_frequent_extensions(union_all(levels), min_baskets).select(
        F.array_append("held", F.col("added")).alias("products"), "baskets"
    )
    return larger_itemsets.union(
        pairs.select(F.array(PAIR_COLUMNS), "pair_baskets")
    ).select(
        F.array_join(F.sort_array("products").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        F.size("products").alias("set_size"),
        "baskets",
    )
