"""Star schema joins. Facts join to dimensions on source ids, and to the calendar on date."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import PRODUCTS, SALES
from tillhouse.functions.numbers import amount
from tillhouse.operators.staging import fill_defaults

GRAINS = ("year", "month", "week", "day")


def year_label() -> Column:
    """Return the calendar year as a string, from the padded source label or published number."""
    return F.trim(F.col("cal_year").cast("string"))


def filter_by_dates(sales: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Filter sales to the given dates, using predicate pushdown to skip most of the fact table.

    Parquet checks an IN list against each row group's dictionary. A range is checked only against
    min/max statistics, where a single line dated 2099 can prevent pruning.
    """
    return sales.where(F.col("sale_date").isin(*dates))


def with_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each line to every calendar row for its date, dropping null and unmatched dates."""
    return sales.join(calendar.withColumnRenamed("cal_date", "sale_date"), "sale_date")


def with_periods(
    sales: DataFrame, calendar: DataFrame, grains: Sequence[str]
) -> DataFrame:
    """Join as in :func:`with_calendar`, repeating each row per ``grain`` with its ``period``.

    Grains are independent rather than rolled up, because weeks cross month boundaries.
    """
    labels = {
        "year": year_label(),
        "month": F.col("yyyy_mm"),
        "week": F.col("yyyy_ww"),
        "day": F.col("cal_date").cast("string"),
    }
    periods = calendar.select(
        "cal_date", *(labels[grain].alias(grain) for grain in grains)
    )
    return with_calendar(
        sales, periods.unpivot("cal_date", list(grains), "grain", "period")
    )


def filter_to_calendar_range(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Filter sales to the calendar's date range, including dates with no calendar row."""
    min_date, max_date = (
        calendar.agg(agg_fn("cal_date")).scalar() for agg_fn in (F.min, F.max)
    )
    return sales.where(F.col("sale_date").between(min_date, max_date))


def with_turnover_and_cost(
    sales: DataFrame, products: DataFrame, on: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Inner join sales to products and add ``turnover`` and ``goods_cost``."""
    return sales.join(products, list(on)).withColumns(
        {
            "turnover": amount("units_sold", "unit_price"),
            "goods_cost": amount("units_sold", "unit_cost"),
        }
    )


def in_listed_stores(fact: DataFrame, stores: DataFrame) -> DataFrame:
    return fact.join(stores, "store_id", "left_semi")


def of_listed_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    return fact.join(products, "product_id", "left_semi")


def denormalize_sales(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Join sales, calendar and products into one wide table, filling nulls with load defaults."""
    dated_sales = with_calendar(fill_defaults(sales, SALES), calendar)
    return with_turnover_and_cost(
        dated_sales, fill_defaults(products, PRODUCTS)
    ).select(
        "sale_id",
        "datekey",
        "sale_date",
        "yyyy_mm",
        "yyyy_ww",
        "store_id",
        "product_id",
        "product_name",
        "category",
        "receipt",
        "units_sold",
        "turnover",
        "goods_cost",
    )


def denormalize_inventory(
    inventory: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Add store and product attributes to inventory rows, dropping unmatched rows."""
    return inventory.join(stores, "store_id").join(products, "product_id")
