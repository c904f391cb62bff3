"""Frequent product pairs, their affinity metrics and groups connected by high-lift pairs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.baskets.contents import Baskets
from tillhouse.functions.keys import hash_bucket
from tillhouse.functions.numbers import ratio
from tillhouse.operators.components import connected_components
from tillhouse.operators.large_groups import (
    with_group_aggregates,
    row_count,
    spread_out,
)
from tillhouse.session import checkpointed

PAIR_COLUMNS = ["product_a", "product_b"]


def generate_packed_pairs(baskets: Baskets) -> DataFrame:
    """Generate the product pairs in each packed basket, with the lower id first.

    Produces at most ``max_packed`` / 2 pairs per sale line.
    """
    later_products = F.slice("products", F.col("place") + 2, F.size("products"))
    return baskets.packed.select(
        "*", F.posexplode("products").alias("place", "product_a")
    ).select("basket", "product_a", F.explode(later_products).alias("product_b"))


def _with_basket_size(basket_items: DataFrame) -> DataFrame:
    return with_group_aggregates(
        basket_items, ["basket"], "product_id", size=row_count()
    )


def _generate_tiled_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs for oversized baskets with a blocked self-join.

    Each tile pairs two blocks of products, so no single task has to process a whole basket.
    """
    last_block = F.ceil(F.col("size") / block_size) - 1
    blocks = (
        _with_basket_size(basket_items)
        .groupBy(
            "basket", "size", hash_bucket("product_id", last_block + 1).alias("block")
        )
        .agg(F.collect_list("product_id").alias("products"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_block)))
    )
    tile_keys = ["basket", "block", "partner"]
    left_blocks = blocks.select(*tile_keys, "products").toDF(*tile_keys, "across")
    right_blocks = blocks.select("basket", "partner", "block", "products").toDF(
        *tile_keys, "down"
    )
    return (
        spread_out(left_blocks, *tile_keys)
        .join(spread_out(right_blocks, *tile_keys), tile_keys)
        .select("basket", "down", F.explode("across").alias("product_a"))
        .select("basket", "product_a", F.explode("down").alias("product_b"))
        .where(F.col("product_a") < F.col("product_b"))
    )


def _count_pairs_with_prefix_filter(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Count all candidate frequent pairs exactly, without self-joining the largest baskets.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each product's ``min_baskets - 1``
    largest oversized baskets form its suffix and are excluded from candidate generation. No
    frequent pair is missed, because its smallest shared basket cannot be in either product's
    suffix. Suffix baskets are then checked only for candidates that could reach the threshold.
    """
    item_keys = ["basket", "product_id"]
    size_window = Window.partitionBy("product_id").orderBy(F.desc("size"), "basket")
    suffix_items = checkpointed(
        _with_basket_size(baskets.loose)
        .withColumn("place", F.row_number().over(size_window))
        .where(F.col("place") < min_baskets)
        .select(item_keys)
    )
    prefix_items = checkpointed(
        baskets.loose.join(suffix_items, item_keys, "left_anti")
    )
    prefix_pairs = generate_packed_pairs(baskets).union(
        _generate_tiled_pairs(prefix_items, baskets.max_packed)
    )

    suffix_baskets = checkpointed(
        suffix_items.groupBy("product_id").agg(F.collect_list("basket"))
    )
    unchecked_baskets = F.array_union(
        *(F.coalesce(name, F.array()) for name in ("aside_a", "aside_b"))
    )
    candidates = checkpointed(
        prefix_pairs.groupBy(PAIR_COLUMNS)
        .count()
        .join(suffix_baskets.toDF("product_a", "aside_a"), "product_a", "left")
        .join(suffix_baskets.toDF("product_b", "aside_b"), "product_b", "left")
        .select(*PAIR_COLUMNS, "count", unchecked_baskets.alias("unchecked"))
        .where(F.col("count") + F.size("unchecked") >= min_baskets)
    )
    suffix_pairs = candidates.select(
        *PAIR_COLUMNS, F.explode("unchecked").alias("basket")
    )
    for product_col in PAIR_COLUMNS:
        basket_items = baskets.loose.withColumnRenamed("product_id", product_col)
        suffix_pairs = suffix_pairs.join(
            basket_items, ["basket", product_col], "left_semi"
        )
    return (
        candidates.select(*PAIR_COLUMNS, "count")
        .union(suffix_pairs.select(*PAIR_COLUMNS, F.lit(1)))
        .groupBy(PAIR_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return the pairs that occur in at least ``min_baskets`` baskets, with their counts."""
    if baskets.has_loose:
        counts = _count_pairs_with_prefix_filter(baskets, min_baskets)
    else:
        counts = generate_packed_pairs(baskets).groupBy(PAIR_COLUMNS).count()
    return counts.where(F.col("count") >= min_baskets).withColumnRenamed(
        "count", "pair_baskets"
    )


def _with_product_counts(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    product_counts = baskets.per_product
    return (
        pairs.join(product_counts.toDF("product_a", "baskets_a"), "product_a")
        .join(product_counts.toDF("product_b", "baskets_b"), "product_b")
        .withColumns(
            {
                "all_baskets": F.lit(baskets.total),
                "observed": F.col("pair_baskets").cast("decimal(19,0)")
                * F.col("all_baskets"),
                "by_chance": F.col("baskets_a").cast("decimal(19,0)")
                * F.col("baskets_b"),
            }
        )
    )


def compute_affinity(baskets: Baskets, min_baskets: int = 10) -> DataFrame:
    """Compute support, confidence in each direction and lift for frequent pairs."""
    pair_count = F.col("pair_baskets")
    return _with_product_counts(
        find_frequent_pairs(baskets, min_baskets), baskets
    ).select(
        *PAIR_COLUMNS,
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        ratio(pair_count, F.col("all_baskets")).alias("support"),
        ratio(pair_count, F.col("baskets_a")).alias("confidence_ab"),
        ratio(pair_count, F.col("baskets_b")).alias("confidence_ba"),
        ratio(F.col("observed"), F.col("by_chance")).alias("lift"),
    )


def assign_product_groups(
    baskets: Baskets, products: DataFrame, min_baskets: int = 10, min_lift: int = 2
) -> DataFrame:
    """Assign each product to its connected component in the graph of frequent, high-lift pairs."""
    pairs = _with_product_counts(find_frequent_pairs(baskets, min_baskets), baskets)
    edges = pairs.where(F.col("observed") >= F.col("by_chance") * min_lift)
    components = connected_components(edges, *PAIR_COLUMNS).withColumnRenamed(
        "node", "product_id"
    )
    groups = products.join(components, "product_id", "left").select(
        "product_id", F.coalesce("root", "product_id").alias("group_id")
    )
    groups_with_size = with_group_aggregates(
        groups, ["group_id"], "product_id", group_size=row_count()
    )
    return groups_with_size.select("product_id", "group_id", "group_size")
