"""Units, turnover and cost by calendar period, store and product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import SALES, STORES
from tillhouse.functions.numbers import MONEY_TYPE, ratio, total
from tillhouse.functions.text import normalize_text, text_equals
from tillhouse.operators.large_groups import spread_by_size
from tillhouse.operators.staging import fill_defaults
from tillhouse.reports.joins import (
    GRAINS,
    filter_by_dates,
    with_calendar,
    with_turnover_and_cost,
    with_periods,
    year_label,
)


def filter_by_store(sales: DataFrame, store_id: int) -> DataFrame:
    return sales.where(F.col("store_id") == store_id)


def filter_by_month(
    sales: DataFrame, calendar: DataFrame, year: int, month_name: str
) -> DataFrame:
    """Return the sales lines in a calendar month, matching its name case-insensitively."""
    days = calendar.where(
        (year_label() == str(year)) & text_equals("month_name", month_name)
    )
    dates = [
        row.cal_date for row in days.select("cal_date").dropna().distinct().collect()
    ]
    return with_calendar(filter_by_dates(sales, dates), days)


def units_total(sales: DataFrame) -> DataFrame:
    """Return one row with units sold net of returns, which is null for empty input."""
    return sales.agg(total("units_sold").alias("units"))


def unit_cost_total(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the unit cost of all lines into one row. Unlike ``goods_cost``, this ignores quantity."""
    lines = fill_defaults(sales, SALES).join(products, "product_id")
    return lines.agg(total("unit_cost").cast(MONEY_TYPE).alias("unit_cost_total"))


def sales_report(
    sales: DataFrame,
    calendar: DataFrame,
    products: DataFrame | None = None,
    stores: DataFrame | None = None,
    *,
    measures: Sequence[str] = ("units",),
    grains: Sequence[str] = GRAINS,
    by: Sequence[str] = ("store_id", "product_id"),
) -> DataFrame:
    """Sum 'units', 'turnover' or 'goods_cost' per grain, period and the ``by`` columns.

    ``by`` may contain ``store_id``, ``product_id`` and the attributes of either. Monetary measures
    and product attributes require ``products``; store attributes require ``stores``. Both are
    inner-joined, so unmatched lines are dropped.

    Lines are pre-aggregated by day and then repartitioned by store and product, so rows are not
    shuffled once per grain. Prices are applied last because integers sum faster. The lines are
    counted up front so that larger inputs produce more partitions rather than larger ones.
    """
    dimensions = {"store_id": stores, "product_id": products}
    id_cols = [
        name
        for name, dimension in dimensions.items()
        if name in by or dimension is not None
    ]
    units = F.sum("units_sold").alias("units_sold")
    lines = fill_defaults(sales, SALES)
    num_rows = lines.count() if id_cols else 0

    def repartition(df: DataFrame, *keys: str) -> DataFrame:
        return spread_by_size(df, num_rows, *keys) if id_cols else df

    def copartition_dimension(dimension: DataFrame, key: str) -> DataFrame:
        """Expand the dimension to sold store-product pairs to avoid shuffling the larger report."""
        if id_cols == [key]:
            return dimension
        return repartition(
            lines.select(id_cols).distinct().join(dimension, key), *id_cols
        ).hint("shuffle_hash")

    daily = (
        repartition(lines, "sale_date", *id_cols)
        .groupBy("sale_date", *id_cols)
        .agg(units)
    )
    daily_with_periods = with_periods(repartition(daily, *id_cols), calendar, grains)
    report = daily_with_periods.groupBy("grain", "period", *id_cols).agg(units)
    if products is not None:
        report = with_turnover_and_cost(
            report, copartition_dimension(products, "product_id"), on=id_cols
        )
    if stores is not None:
        report = report.join(copartition_dimension(stores, "store_id"), id_cols)
    report = report.withColumnRenamed("units_sold", "units")
    if set(by).issuperset(id_cols):
        return report.select("grain", "period", *by, *measures)
    return report.groupBy("grain", "period", *by).agg(
        *(F.sum(m).alias(m) for m in measures)
    )


def store_attribute_report(
    sales: DataFrame, calendar: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Sum units, turnover and cost per grain, period, store ``attribute`` and ``label``.

    Labels are grouped ignoring case and trailing spaces. To limit fan-out, lines are aggregated by
    store and day before the label join, and by label and day before expanding to grains. The
    partition count of each aggregation scales with the number of lines.
    """
    aggregations = [
        F.sum("units").alias("units"),
        *(
            F.sum(name).cast(MONEY_TYPE).alias(name)
            for name in ("turnover", "goods_cost")
        ),
    ]
    labels = stores.unpivot("store_id", STORES.attribute_names, "attribute", "label")
    num_rows = sales.count()
    daily = (
        with_turnover_and_cost(fill_defaults(sales, SALES), products)
        .withColumnRenamed("units_sold", "units")
        .transform(spread_by_size, num_rows, "store_id", "sale_date")
        .groupBy("store_id", "sale_date")
        .agg(*aggregations)
        .join(labels.withColumn("label", normalize_text("label")), "store_id")
        .transform(spread_by_size, num_rows, "attribute", "label", "sale_date")
        .groupBy("attribute", "label", "sale_date")
        .agg(*aggregations)
        .transform(spread_by_size, num_rows, "attribute", "label")
    )
    daily_with_periods = with_periods(daily, calendar, GRAINS)
    return daily_with_periods.groupBy("grain", "period", "attribute", "label").agg(
        *aggregations
    )


def average_period_turnover(
    sales: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    *,
    grains: Sequence[str] = GRAINS,
    by: Sequence[str] = ("store_id",),
) -> DataFrame:
    """Return mean turnover per period for each grain, over periods in which the group has sales."""
    turnover = F.sum("turnover").alias("turnover")
    lines = with_turnover_and_cost(fill_defaults(sales, SALES), products)
    daily = lines.groupBy("sale_date", *by).agg(turnover)
    return (
        with_periods(daily, calendar, grains)
        .groupBy("grain", "period", *by)
        .agg(turnover)
        .groupBy("grain", *by)
        .agg(
            F.count("*").alias("periods"),
            ratio(F.sum("turnover"), F.count("*")).alias("average_turnover"),
        )
    )
