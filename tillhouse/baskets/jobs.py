"""Entry points for basket analysis, on a loaded warehouse or a source folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.baskets import pairs, sets
from tillhouse.baskets.contents import Baskets
from tillhouse.plans.warehouse import open_star_schema
from tillhouse.sources.copies import StarSchema


def _build_baskets(star: StarSchema, min_baskets: int) -> Baskets:
    return Baskets.of(star.sales, star.products, min_baskets=min_baskets)


def product_affinity(
    spark: SparkSession, folder: str, min_baskets: int = 10
) -> DataFrame:
    """Compute support, confidence and lift for pairs of products bought together."""
    return pairs.compute_affinity(
        _build_baskets(open_star_schema(spark, folder), min_baskets), min_baskets
    )


def frequent_product_sets(
    spark: SparkSession, folder: str, min_baskets: int = 20
) -> DataFrame:
    """Find frequent itemsets of two or more products as candidates for bundles."""
    return sets.find_frequent_itemsets(
        _build_baskets(open_star_schema(spark, folder), min_baskets), min_baskets
    )


def product_groups(
    spark: SparkSession, folder: str, min_baskets: int = 10, min_lift: int = 2
) -> DataFrame:
    """Group products linked by co-purchases, directly or transitively, for shelf planning."""
    star = open_star_schema(spark, folder)
    return pairs.assign_product_groups(
        _build_baskets(star, min_baskets), star.products, min_baskets, min_lift
    )
