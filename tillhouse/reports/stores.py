"""Store performance reports: growth, rolling turnover and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start, week_start
from tillhouse.functions.numbers import zero_if_null, ratio, total
from tillhouse.operators.large_groups import with_group_aggregates, sum_of
from tillhouse.reports.joins import (
    in_listed_stores,
    with_turnover_and_cost,
    filter_to_calendar_range,
)
from tillhouse.session import checkpointed


def same_store_growth(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return year-over-year growth factors for monthly turnover, per store and for the chain.

    Only stores with sales in both months are included, so openings and closures do not show as
    growth. A factor is null unless the prior-year turnover is positive.
    """
    monthly = (
        with_turnover_and_cost(sales.dropna(subset="sale_date"), products)
        .groupBy("store_id", month_start("sale_date").alias("month"))
        .agg(F.sum("turnover").alias("turnover"))
    )
    month_index = F.year("month") * 12 + F.month("month")
    prior_year_window = (
        Window.partitionBy("store_id").orderBy(month_index).rangeBetween(-12, -12)
    )
    comparable = checkpointed(
        in_listed_stores(monthly, stores)
        .withColumn("prior_turnover", F.max("turnover").over(prior_year_window))
        .dropna(subset="prior_turnover")
    )

    def growth_factor(current_col: str, prior_col: str):
        return F.when(F.col(prior_col) > 0, ratio(F.col(current_col), F.col(prior_col)))

    return with_group_aggregates(
        comparable,
        ["month"],
        "store_id",
        chain=sum_of("turnover"),
        prior=sum_of("prior_turnover"),
    ).select(
        "store_id",
        month_label("month").alias("sale_month"),
        "turnover",
        "prior_turnover",
        growth_factor("turnover", "prior_turnover").alias("growth_factor"),
        growth_factor("chain", "prior").alias("chain_growth_factor"),
    )


def rolling_turnover(
    sales: DataFrame, stores: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return daily, rolling and year-to-date turnover for each store.

    Every day from a store's first sale to its last gets a row. The windows run over daily
    aggregates, so high-volume stores do not cause skew.
    """
    daily = (
        with_turnover_and_cost(filter_to_calendar_range(sales, calendar), products)
        .groupBy("store_id", F.col("sale_date").alias("active_day"))
        .agg(F.sum("turnover").alias("taken"))
    )
    next_active_day = F.lead("active_day").over(
        Window.partitionBy("store_id").orderBy("active_day")
    )
    gap_filled = (
        in_listed_stores(daily, stores)
        .withColumn("until", F.coalesce(F.date_sub(next_active_day, 1), "active_day"))
        .withColumn("sale_date", F.explode(F.sequence("active_day", "until")))
        .withColumn(
            "turnover",
            zero_if_null(
                F.when(F.col("sale_date") == F.col("active_day"), F.col("taken"))
            ),
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    ytd_window = Window.partitionBy("store_id", F.year("sale_date")).orderBy(
        "sale_date"
    )
    return gap_filled.withColumn("so_far", F.sum("turnover").over(store_window)).select(
        "store_id",
        "sale_date",
        "turnover",
        *(
            (
                F.col("so_far") - zero_if_null(F.lag("so_far", days).over(store_window))
            ).alias(f"turnover_{days}d")
            for days in (7, 28)
        ),
        F.sum("turnover").over(ytd_window).alias("turnover_ytd"),
    )


def find_outlier_weeks(
    sales: DataFrame, stores: DataFrame, threshold: float = 5
) -> DataFrame:
    """Return weeks whose units differ from the store's median by more than ``threshold`` MADs.

    The median absolute deviation (MAD) is used because the outliers would distort a mean.
    """
    weekly = (
        sales.dropna(subset="sale_date")
        .groupBy("store_id", week_start("sale_date").alias("week_start"))
        .agg(total("units_sold").alias("units"))
    )
    store_window = Window.partitionBy("store_id")
    deviation = F.col("units") - F.col("median_units")
    mad = F.col("median_deviation")
    return (
        in_listed_stores(weekly, stores)
        .withColumn("median_units", F.median("units").over(store_window))
        .withColumn("median_deviation", F.median(F.abs(deviation)).over(store_window))
        .where((mad > 0) & (F.abs(deviation) > threshold * mad))
        .withColumn("score", ratio(deviation, mad))
    )
