"""Forecast weekly units per store as a store level times a chain-wide seasonal index."""

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.literals import literal_dataframe
from tillhouse.learning.demand import filter_purchases
from tillhouse.reports.joins import in_listed_stores, of_listed_products
from tillhouse.session import checkpointed

_WEEKS_PER_YEAR = 52
_BASELINE_WEEKS = 8
_GROWTH_WEEKS = 26
_LEVEL_HALF_LIFE_WEEKS = 26
_FITTING_PASSES = 2
# Treat a store as closed if it would normally have sold this many units since its last sale.
_UNITS_MISSED_WHEN_CLOSED = 30


def _with_index(weekly_df: DataFrame, index: Mapping[int, float]) -> DataFrame:
    index_df = literal_dataframe(
        weekly_df.sparkSession, index.items(), "week int, index double"
    )
    return weekly_df.join(F.broadcast(index_df), "week")


def _fit_index(history: DataFrame) -> dict[int, float]:
    """Fit the chain-wide index per past week by alternately updating store levels and the index.

    Each week uses only the stores with sales in it, so openings and closures are not mistaken
    for seasonality.
    """
    index = dict(history.groupBy("week").agg(F.avg("units")).collect())
    for _ in range(_FITTING_PASSES):
        level = (F.sum("units") / F.sum("index")).alias("level")
        store_levels = _with_index(history, index).groupBy("store_id").agg(level)
        by_week = history.join(store_levels, "store_id").groupBy("week")
        index = dict(by_week.agg(F.sum("units") / F.sum("level")).collect())
    return index


def project_index(index: Mapping[int, float], weeks: int) -> dict[int, float]:
    """Project the index as last year's value times recent growth, defaulting to the recent mean."""
    past_weeks = sorted(index)
    yoy_weeks = [week for week in past_weeks if week - _WEEKS_PER_YEAR in index][
        -_GROWTH_WEEKS:
    ]
    growth = fmean(
        [index[week] / index[week - _WEEKS_PER_YEAR] for week in yoy_weeks] or [1.0]
    )
    recent_mean = fmean(
        [index[week] for week in past_weeks[-_BASELINE_WEEKS:]] or [0.0]
    )
    prior_year = {week: index.get(week - _WEEKS_PER_YEAR) for week in range(weeks)}
    return {
        week: prior * growth if prior else recent_mean
        for week, prior in prior_year.items()
    }


def forecast_weekly_units(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    train_start: date,
    first_week: date,
    weeks: int,
) -> DataFrame:
    """Return forecasts starting at ``first_week``, with actual units and a recent-mean baseline.

    Training uses only sales from ``train_start`` to the day before ``first_week``. The fact table
    is scanned once and aggregated to units per store and week; ``first_week`` is week 0.
    """
    last_day = first_week + timedelta(weeks=weeks, days=-1)
    week = F.floor(F.datediff("sale_date", F.lit(first_week)) / 7).cast("int")
    actuals = checkpointed(
        of_listed_products(filter_purchases(sales), products)
        .where(F.col("sale_date").between(train_start, last_day))
        .groupBy("store_id", week.alias("week"))
        .agg(F.sum("units_sold").alias("units"))
        .transform(in_listed_stores, stores)
    )
    history = actuals.where(F.col("week") < 0)
    index = _fit_index(history)

    recency_weight = F.pow(0.5, -F.col("week") / _LEVEL_HALF_LIFE_WEEKS)
    level = F.sum(F.col("units") * recency_weight) / F.sum(
        F.col("index") * recency_weight
    )
    is_closed = (-1 - F.max("week")) * F.avg("units") >= _UNITS_MISSED_WHEN_CLOSED
    future_weeks = (
        _with_index(history, index)
        .groupBy("store_id")
        .agg(F.when(is_closed, 0.0).otherwise(level).alias("level"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
    )
    baseline = (
        actuals.where(F.col("week").between(-_BASELINE_WEEKS, -1))
        .groupBy("store_id")
        .agg((F.sum("units") / _BASELINE_WEEKS).alias("baseline_units"))
    )
    return (
        _with_index(future_weeks, project_index(index, weeks))
        .join(baseline, "store_id", "left")
        .join(actuals, ["store_id", "week"], "left")
        .select(
            "store_id",
            F.date_add(F.lit(first_week), F.col("week") * 7).alias("week_start"),
            F.col("units").alias("actual_units"),
            "baseline_units",
            F.round(F.col("level") * F.col("index"), 3).alias("forecast_units"),
        )
        .fillna(0)
    )
