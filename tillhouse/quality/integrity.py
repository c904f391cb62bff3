"""Referential integrity checks between facts and dimensions, which have no foreign keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import SALES, INVENTORY_KEY
from tillhouse.functions.dates import month_label
from tillhouse.functions.numbers import total
from tillhouse.functions.text import normalize_text, to_smallint
from tillhouse.operators.combine import union_all
from tillhouse.operators.staging import fill_defaults
from tillhouse.reports.joins import in_listed_stores, of_listed_products
from tillhouse.sources.copies import StarSchema


def _count_calendar_rows(calendar: DataFrame) -> DataFrame:
    """Count the ``calendar_rows`` that each ``sale_date`` would join to."""
    return (
        calendar.dropna(subset="cal_date")
        .groupBy(F.col("cal_date").alias("sale_date"))
        .agg(F.count("*").alias("calendar_rows"))
    )


def find_unmatched_values(
    fact: DataFrame, dimension: DataFrame, key: str, units_col: str
) -> DataFrame:
    """Count rows and units per fact ``key`` value missing from the dimension, including null."""
    return (
        fact.groupBy(key)
        .agg(F.count("*").alias("row_count"), total(units_col).alias("units"))
        .join(dimension, key, "left_anti")
        .select(F.col(key).cast("string").alias("missing_value"), "row_count", "units")
    )


def find_orphan_keys(star: StarSchema) -> DataFrame:
    """Return the orphan keys in each of the five fact-to-dimension relationships."""
    sales = star.sales
    inventory = star.inventory
    stores = star.stores
    products = star.products
    dates = star.calendar.select(F.col("cal_date").alias("sale_date"))
    orphans_by_relationship = {
        ("sales", "store"): find_unmatched_values(
            sales, stores, "store_id", "units_sold"
        ),
        ("sales", "product"): find_unmatched_values(
            sales, products, "product_id", "units_sold"
        ),
        ("sales", "calendar"): find_unmatched_values(
            sales, dates, "sale_date", "units_sold"
        ),
        ("inventory", "store"): find_unmatched_values(
            inventory, stores, "store_id", "in_stock"
        ),
        ("inventory", "product"): find_unmatched_values(
            inventory, products, "product_id", "in_stock"
        ),
    }
    return union_all(
        orphans.select(
            F.lit(fact).alias("fact"), F.lit(dimension).alias("dimension"), "*"
        )
        for (fact, dimension), orphans in orphans_by_relationship.items()
    )


def reconcile_units(
    sales: DataFrame, calendar: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile each store's fact table units with reports that join calendar and products.

    fact_units - off_calendar_units - unknown_product_units + doubled_units = reported_units
    """
    units = F.col("units")
    calendar_rows = F.col("calendar_rows")
    in_calendar = calendar_rows.isNotNull()
    is_known_product = F.col("listed").isNotNull()
    return (
        fill_defaults(sales, SALES)
        .join(
            products.select("product_id", F.lit(True).alias("listed")),
            "product_id",
            "left",
        )
        .groupBy("store_id", "sale_date", "listed")
        .agg(F.sum("units_sold").alias("units"))
        .join(_count_calendar_rows(calendar), "sale_date", "left")
        .groupBy("store_id")
        .agg(
            F.sum(units).alias("fact_units"),
            total(F.when(~in_calendar, units)).alias("off_calendar_units"),
            total(F.when(in_calendar & ~is_known_product, units)).alias(
                "unknown_product_units"
            ),
            total(F.when(is_known_product, units * (calendar_rows - 1))).alias(
                "doubled_units"
            ),
            total(F.when(is_known_product, units * calendar_rows)).alias(
                "reported_units"
            ),
        )
    )


def calendar_coverage(calendar: DataFrame, sales: DataFrame) -> DataFrame:
    """Return dates 'missing' from, 'outside' or 'repeated' in the calendar, with sales totals."""
    date_range = calendar.agg(
        F.sequence(F.min("cal_date"), F.max("cal_date")).alias("days")
    )
    days = (
        date_range.select(F.explode("days").alias("sale_date"))
        .join(_count_calendar_rows(calendar), "sale_date", "left")
        .fillna(0)
    )
    daily_sales = (
        sales.dropna(subset="sale_date")
        .groupBy("sale_date")
        .agg(F.count("*").alias("lines"), total("units_sold").alias("units"))
    )
    row_count = F.col("calendar_rows")
    problem = (
        F.when(row_count.isNull(), "outside")
        .when(row_count == 0, "missing")
        .when(row_count > 1, "repeated")
    )
    return (
        days.join(daily_sales, "sale_date", "full")
        .select(
            F.col("sale_date").alias("problem_date"),
            problem.alias("problem"),
            "calendar_rows",
            "lines",
            "units",
        )
        .dropna(subset="problem")
        .fillna(0)
    )


def calendar_label_faults(calendar: DataFrame) -> DataFrame:
    """Return calendar labels that are missing or inconsistent with their date, using ISO weeks.

    Labels are compared as the reports read them: numeric labels by value, the month name ignoring
    case and trailing spaces, and ``yyyy_mm`` and ``yyyy_ww`` exactly.
    """
    day = F.col("cal_date")
    numeric_labels = {
        "cal_year": F.year(day),
        "month_no": F.month(day),
        "week_no": F.weekofyear(day),
    }
    iso_week = F.format_string(
        "%04d-%02d", F.extract(F.lit("yearofweek"), day), F.weekofyear(day)
    )
    actual_and_expected = {
        **{
            name: (to_smallint(F.col(name).cast("string")), expected)
            for name, expected in numeric_labels.items()
        },
        "month_name": (
            normalize_text("month_name"),
            F.lower(F.date_format(day, "MMMM")),
        ),
        "yyyy_mm": (F.col("yyyy_mm"), month_label(day)),
        "yyyy_ww": (F.col("yyyy_ww"), iso_week),
    }
    return union_all(
        calendar.where(day.isNotNull() & ~actual.eqNullSafe(expected)).select(
            "datekey",
            "cal_date",
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("label"),
            expected.cast("string").alias("expected"),
        )
        for name, (actual, expected) in actual_and_expected.items()
    )


def find_duplicate_names(dimension: DataFrame, key: str, name_col: str) -> DataFrame:
    """Return duplicate names, ignoring case and trailing spaces as name lookups do."""
    return (
        dimension.dropna(subset=name_col)
        .groupBy(normalize_text(name_col).alias("name"))
        .agg(
            F.count("*").alias("bearers"),
            F.count_distinct(name_col).alias("spellings"),
            F.min(key).alias("least_id"),
            F.max(key).alias("greatest_id"),
        )
        .where(F.col("bearers") > 1)
    )


def find_unstocked_sales(star: StarSchema) -> DataFrame:
    """Return pairs of known stores and products that have sales but no inventory row."""
    return (
        star.sales.groupBy(INVENTORY_KEY)
        .agg(
            F.count("*").alias("lines"),
            total("units_sold").alias("units"),
            F.max("sale_date").alias("last_sale_date"),
        )
        .join(
            star.inventory.select(INVENTORY_KEY).distinct(), INVENTORY_KEY, "left_anti"
        )
        .transform(of_listed_products, star.products)
        .transform(in_listed_stores, star.stores)
    )
