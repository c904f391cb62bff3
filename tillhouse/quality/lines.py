"""Checks for data quality issues in the sales fact table that key checks cannot catch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import SALES
from tillhouse.functions import sales_rules
from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.numbers import ratio
from tillhouse.functions.text import is_blank
from tillhouse.operators.combine import broadcast_if_small
from tillhouse.operators.large_groups import (
    min_of,
    with_preceding_aggregates,
    row_count,
)
from tillhouse.operators.staging import fill_defaults
from tillhouse.reports.joins import in_listed_stores, filter_to_calendar_range
from tillhouse.session import checkpointed


def build_scorecard(sales: DataFrame) -> DataFrame:
    """Count the lines with each issue and those violating each policy, per store and month."""
    conditions = sales_rules.issue_conditions()
    violates_lenient = sales_rules.has_issue()
    violates_strict = sales_rules.has_empty_field()
    metrics = {
        "bad_store": conditions[sales_rules.INVALID_STORE],
        "bad_product": conditions[sales_rules.INVALID_PRODUCT],
        "bad_units": conditions[sales_rules.INVALID_UNITS],
        "bad_receipt": conditions[sales_rules.INVALID_RECEIPT],
        "lenient_flagged": violates_lenient,
        "strict_failed": violates_strict,
        "both_policies": violates_lenient & violates_strict,
    }
    return (
        sales.groupBy(
            F.coalesce("store_id", F.lit(0)).alias("store_id"),
            month_start("sale_date").alias("sale_month"),
        )
        .agg(
            F.count("*").alias("lines"),
            *(F.count_if(condition).alias(name) for name, condition in metrics.items()),
        )
        .withColumn("sale_month", month_label("sale_month"))
        .withColumn("flagged_share", ratio(F.col("lenient_flagged"), F.col("lines")))
    )


def find_receipt_collisions(sales: DataFrame) -> DataFrame:
    """Return receipts reused across stores or dates, which basket reports would merge.

    Cheap min/max aggregates identify candidate receipts. The expensive distinct counts are then
    computed only for those candidates.
    """
    lines = fill_defaults(sales, SALES).withColumn("fingerprint", F.xxhash64("receipt"))
    is_reused = (F.min("store_id") < F.max("store_id")) | (
        F.min("sale_date") < F.max("sale_date")
    )
    candidates = (
        lines.groupBy("fingerprint").agg(is_reused.alias("spread")).where("spread")
    )
    return (
        lines.join(
            broadcast_if_small(candidates.select("fingerprint")),
            "fingerprint",
            "left_semi",
        )
        .groupBy("receipt", "store_id", "sale_date")
        .count()
        .groupBy("receipt")
        .agg(
            F.sum("count").alias("lines"),
            F.count_distinct("store_id").alias("store_count"),
            F.count_distinct("sale_date").alias("date_count"),
            F.count("*").alias("visits"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
        .where((F.col("store_count") > 1) | (F.col("date_count") > 1))
    )


def double_posted_lines(sales: DataFrame) -> DataFrame:
    """Return lines that duplicate an earlier one under a new id, ignoring those with no receipt.

    Only an 8-byte hash of each line is shuffled to find candidates. These are then compared on
    their actual values, so hash collisions do not cause false positives.
    """
    value_cols = SALES.attribute_names
    lines = sales.where(~is_blank("receipt")).withColumn(
        "fingerprint", F.xxhash64(*value_cols)
    )
    duplicate_hashes = (
        lines.groupBy("fingerprint")
        .count()
        .where(F.col("count") > 1)
        .select("fingerprint")
    )
    candidates = checkpointed(
        lines.join(broadcast_if_small(duplicate_hashes), "fingerprint", "left_semi")
    )
    ranked = with_preceding_aggregates(
        candidates,
        group=["fingerprint", *value_cols],
        order=["sale_id"],
        earlier=row_count(),
        original_sale_id=min_of("sale_id"),
    )
    return ranked.where(F.col("earlier") > 0).select(
        "sale_id", "original_sale_id", (F.col("earlier") + 1).alias("copy_no")
    )


def find_sales_gaps(
    sales: DataFrame, stores: DataFrame, calendar: DataFrame, min_days: int = 7
) -> DataFrame:
    """Return gaps of at least ``min_days`` days between a store's consecutive sale dates."""
    active_days = (
        filter_to_calendar_range(sales, calendar)
        .select("store_id", "sale_date")
        .distinct()
    )
    next_sale_date = F.lead("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    return (
        in_listed_stores(active_days, stores)
        .select(
            "store_id",
            F.date_add("sale_date", 1).alias("first_day"),
            F.date_sub(next_sale_date, 1).alias("last_day"),
            (F.datediff(next_sale_date, "sale_date") - 1).alias("silent_days"),
        )
        .where(F.col("silent_days") >= min_days)
    )
