"""Approximate reports that accept a bounded error in exchange for fixed-size summaries."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import SALES
from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.text import group_label
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.staging import fill_defaults
from tillhouse.reports.receipts import aggregate_baskets

# 2^14 registers: 16 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14
# The error of a frequent-items sketch is at most this factor times the rows per counter.
_SKETCH_ERROR_FACTOR = 3.5


def build_receipt_sketches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the line count and a HyperLogLog sketch of receipts per category and month."""
    categories = products.select(
        "product_id", group_label("category").alias("category")
    )
    # Hash first: the sketch ignores empty strings, which must still count as a receipt.
    sketch = F.hll_sketch_agg(F.xxhash64("receipt"), _HLL_PRECISION)
    return (
        fill_defaults(sales.dropna(subset="sale_date"), SALES, only=["receipt"])
        .join(categories, "product_id")
        .groupBy("category", month_start("sale_date").alias("month"))
        .agg(F.count("*").alias("lines"), sketch.alias("sketch"))
    )


def estimate_receipt_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct receipts per category by month, year and 'all'."""
    periods = F.array(
        month_label("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("receipts"),
        )
    )


def estimate_basket_quantiles(
    sales: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute monthly chain-wide quantiles of basket value, each an observed value.

    The summary is a histogram of baskets per month and amount. Amounts are whole cents, so it
    stays small, and unlike a sketch of doubles it loses no precision on large amounts.
    """
    dated_sales = sales.dropna(subset="sale_date").withColumn(
        "month", month_start("sale_date")
    )
    baskets = aggregate_baskets(dated_sales, products, within=["month"])
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        exact_quantiles(baskets, "month", "turnover", percentiles)
        .select("*", F.explode(quantile_map).alias("percent", "basket_value"))
        .withColumnRenamed("count", "baskets")
        .select(
            month_label("month").alias("sale_month"),
            "percent",
            "baskets",
            "basket_value",
        )
    )


def estimate_best_sellers(
    sales: DataFrame, one_in_n: int = 1_000, tolerance: float = 0.2
) -> DataFrame:
    """Find products with at least ``1 / one_in_n`` of a year's sale lines, using yearly sketches.

    The sketch never undercounts, so there are no false negatives. It overcounts by at most
    ``tolerance`` times the threshold, so products just below the threshold may be included.
    """
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR * one_in_n / tolerance)
    max_items = math.ceil(one_in_n / (1 - tolerance))
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(max_items), F.lit(num_counters)
    )
    return (
        sales.where((F.col("units_sold") > 0) & (F.col("product_id") > 0))
        .dropna(subset="sale_date")
        .groupBy(F.year("sale_date").alias("sale_year"))
        .agg(F.count("*").alias("year_lines"), top_k.alias("top"))
        .select(
            "sale_year",
            "year_lines",
            F.inline("top").alias("product_id", "estimated_lines"),
        )
        .where(F.col("estimated_lines") * one_in_n >= F.col("year_lines"))
        .select("sale_year", "product_id", "year_lines", "estimated_lines")
    )
