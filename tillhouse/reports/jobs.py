"""Entry points for the reports.

A ``folder`` is either a loaded warehouse or a source folder, in which case its initial snapshots
are queried directly. Reports that compare successive batches take a ``source_dir``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import INVENTORY, PRODUCTS, SALES, STORES
from tillhouse.functions.text import group_label
from tillhouse.operators.versions import get_latest_versions
from tillhouse.plans.warehouse import Warehouse, open_star_schema
from tillhouse.reports import (
    estimates,
    periods,
    products,
    receipts,
    stock,
    stores,
    views,
)
from tillhouse.reports.joins import GRAINS
from tillhouse.sources.copies import Source

LAST_DAY_OF_HISTORY = date(2022, 12, 31)


def units_store_month(
    spark: SparkSession,
    folder: str,
    store_id: int = 3,
    year: int = 2021,
    month: str = "april",
) -> DataFrame:
    """Return the units sold by one store in one calendar month."""
    star = open_star_schema(spark, folder)
    lines = periods.filter_by_month(
        periods.filter_by_store(star.sales, store_id), star.calendar, year, month
    )
    return periods.units_total(lines)


def units_store(spark: SparkSession, folder: str, store_id: int = 5) -> DataFrame:
    """Return one store's total units sold, including sales with unmatched dates or products."""
    return periods.units_total(
        periods.filter_by_store(open_star_schema(spark, folder).sales, store_id)
    )


def cost_store_month(
    spark: SparkSession,
    folder: str,
    store_id: int = 2,
    year: int = 2021,
    month: str = "may",
) -> DataFrame:
    """Sum unit cost over one store's sale lines in one calendar month, ignoring quantity."""
    star = open_star_schema(spark, folder)
    lines = periods.filter_by_month(
        periods.filter_by_store(star.sales, store_id), star.calendar, year, month
    )
    return periods.unit_cost_total(lines, star.products)


def average_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean turnover per receipt at current prices."""
    star = open_star_schema(spark, folder)
    return receipts.turnover_summary(star.sales, star.products).select(
        "average_turnover"
    )


def stock_lookup(
    spark: SparkSession,
    folder: str,
    store_name: str = "wimblequill toys ostermarl 2",
    product_name: str = "clockwork otter",
) -> DataFrame:
    """Look up stock by store name and product name."""
    star = open_star_schema(spark, folder)
    return stock.stock_lookup(
        star.inventory, star.stores, star.products, store_name, product_name
    )


def units_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return units sold per store and product by year, month, week and day."""
    star = open_star_schema(spark, folder)
    return periods.sales_report(star.sales, star.calendar)


def turnover_cost_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Return turnover and cost of goods per store and product by year, month, week and day."""
    star = open_star_schema(spark, folder)
    return periods.sales_report(
        star.sales, star.calendar, star.products, measures=["turnover", "goods_cost"]
    )


def sales_breakdown(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("category",),
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Sum units, turnover and cost per period by any of store_id, product_id or their attributes."""
    star = open_star_schema(spark, folder)
    store_labels = {
        name: group_label(name) for name in STORES.attribute_names if name in by
    }
    return periods.sales_report(
        star.sales,
        star.calendar,
        star.products.withColumn("category", group_label("category")),
        star.stores.withColumns(store_labels) if store_labels else None,
        measures=["units", "turnover", "goods_cost"],
        grains=grains,
        by=by,
    )


def average_period_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's mean turnover per year, month, week and day, over periods with sales."""
    star = open_star_schema(spark, folder)
    return periods.average_period_turnover(star.sales, star.calendar, star.products)


def receipt_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line count, units and turnover of each receipt."""
    star = open_star_schema(spark, folder)
    return receipts.receipt_turnover(star.sales, star.products)


def basket_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean basket value and mean units per basket, chain-wide and per store."""
    star = open_star_schema(spark, folder)
    return receipts.basket_metrics(star.sales, star.products)


def basket_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact quartiles, 99th percentile and maximum of each store's basket values."""
    star = open_star_schema(spark, folder)
    return receipts.basket_value_percentiles(star.sales, star.stores, star.products)


def top_products(spark: SparkSession, folder: str, places: int = 5) -> DataFrame:
    """Return the top products by turnover per store and month."""
    star = open_star_schema(spark, folder)
    return products.top_products(star.sales, star.stores, star.products, places)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A (the first 80% of cumulative turnover), B (up to 95%) or C."""
    star = open_star_schema(spark, folder)
    return products.abc_classes(star.sales, star.products)


def margin_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return turnover, cost and gross margin by city, site type and category, with all subtotals."""
    star = open_star_schema(spark, folder)
    return products.margin_breakdown(star.sales, star.stores, star.products)


def price_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare turnover at current prices with turnover at prices as of each sale date."""
    source = Source(spark, source_dir)
    changes = products.price_changes(source.products, source.later_copies(PRODUCTS))
    num_rows = sum(source.all_copies(entity).count() for entity in (SALES, PRODUCTS))
    return products.price_restatement(source.newest_rows(SALES), changes, num_rows)


def same_store_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's monthly turnover year over year and against comparable stores."""
    star = open_star_schema(spark, folder)
    return stores.same_store_growth(star.sales, star.stores, star.products)


def rolling_store_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled daily turnover per store, with 7-day, 28-day and year-to-date totals."""
    star = open_star_schema(spark, folder)
    return stores.rolling_turnover(
        star.sales, star.stores, star.products, star.calendar
    )


def unusual_store_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Find outliers in each store's weekly units sold, which may indicate events or bad data."""
    star = open_star_schema(spark, folder)
    return stores.find_outlier_weeks(star.sales, star.stores)


def stock_by_store_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock per store and product, with totals per store and per product."""
    star = open_star_schema(spark, folder)
    return stock.stock_report(star.inventory, star.stores, star.products)


def stock_cover(
    spark: SparkSession, folder: str, until: date = LAST_DAY_OF_HISTORY, days: int = 90
) -> DataFrame:
    """Return stock value and days of cover per store and product, flagging stockouts and dead stock."""
    star = open_star_schema(spark, folder)
    return stock.stock_cover(
        star.inventory, star.sales, star.stores, star.products, until, days
    )


def stock_transfers(
    spark: SparkSession, folder: str, until: date = LAST_DAY_OF_HISTORY, days: int = 28
) -> DataFrame:
    """Propose transfers of surplus stock to understocked stores in the same city."""
    star = open_star_schema(spark, folder)
    return stock.stock_transfers(star.inventory, star.sales, star.stores, until, days)


def stock_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile successive inventory snapshots with sales to infer deliveries and shrinkage."""
    source = Source(spark, source_dir)
    sales = get_latest_versions(source.later_copies(SALES), "sale_id")
    return stock.stock_movements(
        source.all_copies(INVENTORY), source.batches(INVENTORY), sales
    )


def approx_receipt_counts(
    spark: SparkSession, folder: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches and use them to estimate distinct receipts per category and period."""
    star = open_star_schema(spark, folder)
    sketches = estimates.build_receipt_sketches(star.sales, star.products)
    saved_sketches = Warehouse(spark, warehouse_dir).save("receipt_sketches", sketches)
    return estimates.estimate_receipt_counts(saved_sketches)


def approx_basket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly chain-wide quantiles of basket value."""
    star = open_star_schema(spark, folder)
    return estimates.estimate_basket_quantiles(star.sales, star.products)


def approx_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with at least 0.1% of a year's sale lines, with estimated counts."""
    return estimates.estimate_best_sellers(open_star_schema(spark, folder).sales)


def query(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run Spark SQL over fact_sales, fact_inventory, dim_calendar, dim_product and dim_store."""
    views.create_views(open_star_schema(spark, folder))
    return spark.sql(statement)
