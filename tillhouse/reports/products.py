"""Product reports: turnover rankings, margins and price history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.numbers import MONEY_TYPE, amount, zero_if_null, ratio, total
from tillhouse.functions.text import group_label
from tillhouse.operators.large_groups import (
    with_preceding_aggregates,
    row_count,
    spread_by_size,
    sum_of,
)
from tillhouse.operators.versions import first_per_key
from tillhouse.reports.joins import in_listed_stores, with_turnover_and_cost


def top_products(
    sales: DataFrame, stores: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by turnover per store and month, breaking ties by lowest id.

    Spark limits each partition to its top N rows per group before shuffling for the ranking.
    """
    monthly = (
        sales.dropna(subset="sale_date")
        .groupBy("store_id", month_start("sale_date").alias("month"), "product_id")
        .agg(total("units_sold").alias("units_sold"))
    )
    rank_window = Window.partitionBy("store_id", "month").orderBy(
        F.desc("turnover"), "product_id"
    )
    ranked = (
        with_turnover_and_cost(monthly, products)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
    )
    return in_listed_stores(ranked, stores).select(
        "store_id",
        month_label("month").alias("sale_month"),
        "place",
        "product_id",
        "product_name",
        F.col("units_sold").alias("units"),
        "turnover",
    )


def abc_classes(
    sales: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by turnover and classify each by the cumulative share of those above it.

    Negative turnover counts as 0 in the shares, and class thresholds are compared exactly.
    """
    product_units = sales.groupBy("product_id").agg(total("units_sold").alias("units"))
    product_turnover = (
        products.join(product_units, "product_id", "left")
        .select("product_id", amount("units", "unit_price").alias("turnover"))
        .withColumn("gain", F.greatest("turnover", F.lit(0).cast(MONEY_TYPE)))
    )
    ranked = with_preceding_aggregates(
        product_turnover,
        group=[],
        order=[F.desc("turnover"), "product_id"],
        ahead=row_count(),
        gain_ahead=sum_of("gain"),
    )
    grand_total = F.col("all_gain")
    preceding_total = F.col("gain_ahead")
    return ranked.withColumn("all_gain", ranked.agg(F.sum("gain")).scalar()).select(
        "product_id",
        "turnover",
        (F.col("ahead") + 1).alias("place"),
        ratio(preceding_total + F.col("gain"), grand_total).alias("cumulative_share"),
        F.when(preceding_total * 100 < grand_total * a_percent, "A")
        .when(preceding_total * 100 < grand_total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def margin_breakdown(
    sales: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return gross margin by city, store location and category, with all subtotals.

    ``totalled`` is the grouping id: bits 4, 2 and 1 mark which of those columns are rolled up.
    Lines are pre-aggregated by store and category so the cube does not expand the full fact table.
    """
    cube_cols = ["city", "store_location", "category"]
    aggregations = [F.sum(name).alias(name) for name in ("turnover", "goods_cost")]
    margin = F.col("turnover") - F.col("goods_cost")
    return (
        with_turnover_and_cost(sales, products)
        .groupBy("store_id", "category")
        .agg(*aggregations)
        .join(stores, "store_id")
        .withColumns({name: group_label(name) for name in cube_cols})
        .cube(cube_cols)
        .agg(F.grouping_id().cast("int").alias("totalled"), *aggregations)
        .select(
            "totalled",
            *cube_cols,
            "turnover",
            "goods_cost",
            margin.alias("margin"),
            ratio(margin, F.col("turnover")).alias("margin_rate"),
        )
    )


def price_changes(products: DataFrame, product_updates: DataFrame) -> DataFrame:
    """Return each product's latest price per extract ``day``; the initial price has a null day."""
    updates = product_updates.dropna(subset="product_id").withColumn(
        "day", F.to_date("copied_at")
    )
    latest_first = [F.desc("copied_at"), F.desc("row_no")]
    latest_per_day = first_per_key(updates, ["product_id", "day"], latest_first)
    return products.unionByName(latest_per_day, allowMissingColumns=True).select(
        "product_id", "day", zero_if_null("unit_price").alias("unit_price")
    )


def with_effective_prices(
    daily: DataFrame, changes: DataFrame, num_rows: int | None = None
) -> DataFrame:
    """Add ``price_then`` and ``price_now`` to rows that are unique by ``product_id`` and ``day``.

    This is an as-of join implemented as a union and a window: both inputs are sorted per product,
    with at most two rows a day, and prices are forward-filled. Rows before a product's first price
    are dropped. Pass ``num_rows``, an estimate for both inputs combined, to skip counting them.
    """
    combined = daily.unionByName(changes, allowMissingColumns=True)
    as_of_window = Window.partitionBy("product_id").orderBy(
        "day", F.col("unit_price").isNull()
    )
    full_window = as_of_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price = F.last("unit_price", ignorenulls=True)
    return (
        spread_by_size(
            combined, combined.count() if num_rows is None else num_rows, "product_id"
        )
        .withColumns(
            {
                "price_then": price.over(as_of_window),
                "price_now": price.over(full_window),
            }
        )
        .where(F.col("unit_price").isNull() & F.col("price_then").isNotNull())
        .drop("unit_price")
    )


def price_restatement(
    sales: DataFrame, changes: DataFrame, num_rows: int | None = None
) -> DataFrame:
    """Return monthly turnover per product at historical and current prices, and the difference.

    The partition count scales with the combined row count of both inputs. Pass an estimate as
    ``num_rows`` to skip counting them.
    """
    if num_rows is None:
        num_rows = sales.count() + changes.count()
    daily = (
        sales.dropna(subset=["product_id", "sale_date"])
        .transform(spread_by_size, num_rows, "product_id", "sale_date")
        .groupBy("product_id", F.col("sale_date").alias("day"))
        .agg(total("units_sold").alias("units"))
    )
    return (
        with_effective_prices(daily, changes, num_rows)
        .groupBy("product_id", month_label("day").alias("sale_month"))
        .agg(
            F.sum("units").alias("units"),
            F.sum(amount("units", "price_then")).alias("turnover_then"),
            F.sum(amount("units", "price_now")).alias("turnover_now"),
        )
        .withColumn("restated_by", F.col("turnover_now") - F.col("turnover_then"))
    )
