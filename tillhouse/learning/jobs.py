"""Entry points for the models. A ``folder`` is a loaded warehouse or a source folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import PRODUCTS, SALES
from tillhouse.learning import assortment, categories, elasticity, forecast, segments
from tillhouse.learning.demand import filter_purchases
from tillhouse.plans.warehouse import open_star_schema
from tillhouse.reports.products import price_changes
from tillhouse.sources.copies import Source


def forecast_weekly_units(
    spark: SparkSession,
    folder: str,
    learn_from: date = date(2021, 1, 4),
    first_week: date = date(2022, 10, 31),
    weeks: int = 8,
) -> DataFrame:
    """Forecast weekly units per store, alongside actual units and a recent-mean baseline."""
    star = open_star_schema(spark, folder)
    return forecast.forecast_weekly_units(
        star.sales, star.stores, star.products, learn_from, first_week, weeks
    )


def segment_stores(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Cluster stores into segments with similar category mixes."""
    star = open_star_schema(spark, folder)
    mixes = segments.compute_category_mixes(star.sales, star.stores, star.products)
    return segments.segment_stores(mixes, count)


def recommend_assortment(
    spark: SparkSession, folder: str, cutoff: date = date(2022, 1, 1), places: int = 10
) -> DataFrame:
    """Recommend additional products per store, training before the cutoff and evaluating after."""
    star = open_star_schema(spark, folder)
    return assortment.recommend_and_evaluate(
        star.sales, star.stores, star.products, cutoff, places
    )


def predict_missing_categories(
    spark: SparkSession, folder: str, hold_out_one_in: int = 5
) -> DataFrame:
    """Predict categories for uncategorised products and for a holdout set used for evaluation."""
    star = open_star_schema(spark, folder)
    is_holdout = F.col("product_id") % hold_out_one_in == 0
    return categories.predict_categories(star.products, star.sales, is_holdout)


def price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate price elasticity per category from the price changes between snapshots.

    Sales dated after the latest sales snapshot are future-dated and therefore excluded.
    """
    source = Source(spark, source_dir)
    as_of_date = source.all_copies(SALES).agg(F.max(F.to_date("copied_at"))).scalar()
    sales = filter_purchases(source.newest_rows(SALES)).where(
        F.col("sale_date") <= as_of_date
    )
    changes = price_changes(source.products, source.later_copies(PRODUCTS))
    levels = elasticity.aggregate_price_levels(
        sales, changes, source.newest_rows(PRODUCTS)
    )
    return elasticity.estimate_elasticities(levels)
