"""Group sale lines into baskets of distinct products."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import is_blank
from tillhouse.operators.combine import broadcast_if_small
from tillhouse.reports.joins import of_listed_products
from tillhouse.session import checkpointed

MAX_PACKED_LINES = 256


def get_basket_lines(sales: DataFrame) -> DataFrame:
    """Return the ``basket`` key (store, date and receipt) and ``product_id`` of each purchase."""
    basket_key = F.concat_ws("|", "store_id", F.unix_date("sale_date"), "receipt")
    return (
        sales.where((F.col("units_sold") > 0) & ~is_blank("receipt"))
        .dropna(subset=["store_id", "sale_date"])
        .select(basket_key.alias("basket"), "product_id")
    )


@dataclass(frozen=True)
class Baskets:
    """Baskets that may contain a frequent pair, split by size to handle skew.

    ``per_product`` holds each product's basket count in ``baskets``, and ``total`` is the overall
    basket count. Products in fewer than ``min_baskets`` baskets cannot be part of a frequent pair,
    so they are pruned from the baskets.

    ``packed`` has one row per normal-sized basket with two or more remaining ``products``, stored
    as a sorted array. Baskets with more than ``max_packed`` lines (e.g. from a till stuck on one
    receipt number) are never collected into a single row: ``loose`` stores them as one row per
    basket and product.
    """

    packed: DataFrame
    loose: DataFrame
    has_loose: bool
    max_packed: int
    per_product: DataFrame
    total: int

    @classmethod
    def of(
        cls,
        sales: DataFrame,
        products: DataFrame,
        max_packed: int = MAX_PACKED_LINES,
        min_baskets: int = 1,
    ) -> "Baskets":
        listed_lines = of_listed_products(get_basket_lines(sales), products)
        basket_count = F.count_distinct("basket").alias("baskets")
        product_counts = checkpointed(
            listed_lines.groupBy("product_id").agg(basket_count)
        )
        frequent_products = broadcast_if_small(
            product_counts.where(F.col("baskets") >= min_baskets).drop("baskets")
        )
        # Identify oversized baskets by hash. At worst, a collision sends a normal one to `loose`.
        hash_if_oversized = F.when(
            F.col("count") > max_packed, F.xxhash64("basket")
        ).alias("hash")
        counts_by_hash = checkpointed(
            listed_lines.groupBy("basket").count().groupBy(hash_if_oversized).count()
        )
        total, oversized_count = counts_by_hash.agg(
            F.sum("count"), F.count("hash")
        ).first()
        lines = get_basket_lines(sales).join(
            frequent_products, "product_id", "left_semi"
        )
        loose = lines.limit(0)
        if oversized_count:
            oversized_hashes = broadcast_if_small(
                counts_by_hash.select("hash").dropna()
            )
            is_oversized = F.xxhash64("basket") == F.col("hash")
            loose = checkpointed(
                lines.join(oversized_hashes, is_oversized, "left_semi").distinct()
            )
            lines = lines.join(oversized_hashes, is_oversized, "left_anti")
        packed = (
            lines.groupBy("basket")
            .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
            .where(F.size("products") > 1)
        )
        return cls(
            checkpointed(packed),
            loose,
            oversized_count > 0,
            max_packed,
            product_counts,
            total or 0,
        )
