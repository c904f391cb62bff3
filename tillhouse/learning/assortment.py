"""Product recommendations for each store using MinHash clustering (Das et al., WWW 2007).

Products sold by similar sets of stores hash to the same clusters, called product ranges. A store
that sells a large enough share of a range is similar to the other stores that sell it, so the
remaining products are recommended. There are no pairwise comparisons of stores or products, so
the cost scales linearly with the size of the assortments.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import INVENTORY_KEY
from tillhouse.learning.demand import filter_purchases
from tillhouse.operators.large_groups import (
    with_group_aggregates,
    row_count,
    spread_out,
)
from tillhouse.operators.numbering import with_global_row_number
from tillhouse.reports.joins import in_listed_stores, of_listed_products
from tillhouse.session import checkpointed

_RANGES_PER_PRODUCT = 8
_HASHES_PER_RANGE = 3
# Minimum share of a range that a store must sell to count as carrying it. A smaller share is
# not enough evidence to recommend the remaining products.
_CARRIED_SHARE = 0.3
_RANKS_PER_TASK = 10_000


def _build_product_profiles(assortments: DataFrame) -> DataFrame:
    """Compute each product's store count (``stores``) and MinHash cluster ids (``ranges``)."""

    def hash_band(band: int):
        hashes = (
            F.xxhash64(F.lit(band), F.lit(i), "store_id")
            for i in range(_HASHES_PER_RANGE)
        )
        return F.xxhash64(*map(F.min, hashes))

    range_ids = F.array(*map(hash_band, range(_RANGES_PER_PRODUCT)))
    return assortments.groupBy("product_id").agg(
        F.count("*").alias("stores"), range_ids.alias("ranges")
    )


def _compute_range_shares(assortments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the products in each range a store partly carries, with the ``share`` it sells."""
    product_ranges = profiles.select("product_id", F.explode("ranges").alias("range"))
    range_members = checkpointed(
        with_group_aggregates(product_ranges, ["range"], "product_id", size=row_count())
    )
    return (
        assortments.join(range_members, "product_id")
        .groupBy("store_id", "range")
        .agg((F.count("*") / F.max("size")).alias("share"))
        .where((F.col("share") >= _CARRIED_SHARE) & (F.col("share") < 1))
        .join(range_members, "range")
        .select(*INVENTORY_KEY, "share")
    )


def _get_popular_products(
    assortments: DataFrame, profiles: DataFrame, top_n: int
) -> DataFrame:
    """Return enough of the most widely sold products to give each store ``top_n`` new ones."""
    ranked_products = with_global_row_number(
        profiles.drop("ranges"), [F.desc("stores"), "product_id"], "rank"
    )
    max_rank = F.col("count") + top_n
    chunk_end = F.least(F.col("start") + _RANKS_PER_TASK - 1, max_rank)
    return (
        assortments.groupBy("store_id")
        .count()
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_TASK)))
        )
        .transform(spread_out, "store_id", "start")
        .withColumn("rank", F.explode(F.sequence("start", chunk_end)))
        .join(ranked_products, "rank")
        .select(*INVENTORY_KEY, F.lit(0.0).alias("share"))
    )


def recommend(assortments: DataFrame, top_n: int) -> DataFrame:
    """Return each store's ``top_n`` products among those that only other stores sell.

    A product's score is the sum of the store's shares of the carried ranges that contain it, plus
    a small popularity term. Products outside those ranges rank by popularity alone, so padding
    the candidates with the most widely sold ones gives the same result as scoring every product.
    """
    profiles = checkpointed(_build_product_profiles(assortments))
    popularity = _CARRIED_SHARE * F.col("stores") / (F.col("stores") + 1)
    score_window = Window.partitionBy("store_id").orderBy(F.desc("score"), "product_id")
    return (
        _compute_range_shares(assortments, profiles)
        .union(_get_popular_products(assortments, profiles, top_n))
        .groupBy(INVENTORY_KEY)
        .agg(F.sum(F.col("share").cast("decimal(8,6)")).alias("evidence"))
        .join(assortments, INVENTORY_KEY, "left_anti")
        .join(profiles, "product_id")
        .withColumn("score", F.col("evidence") + popularity)
        .select(
            "store_id",
            F.row_number().over(score_window).alias("place"),
            "product_id",
            "score",
        )
        .where(F.col("place") <= top_n)
    )


def recommend_and_evaluate(
    sales: DataFrame, stores: DataFrame, products: DataFrame, cutoff: date, top_n: int
) -> DataFrame:
    """Recommend products from sales before ``cutoff`` and flag those that were ``sold_later``."""
    store_products = checkpointed(
        filter_purchases(sales)
        .select(*INVENTORY_KEY, (F.col("sale_date") >= cutoff).alias("sold_later"))
        .distinct()
        .transform(in_listed_stores, stores)
        .transform(of_listed_products, products)
    )
    return (
        recommend(
            store_products.where(~F.col("sold_later")).select(INVENTORY_KEY), top_n
        )
        .join(store_products.where("sold_later"), INVENTORY_KEY, "left")
        .select("store_id", "place", "product_id", "score", "sold_later")
        .fillna(False)
    )
