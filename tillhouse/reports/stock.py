"""Inventory reports: stock levels, valuation, days of cover, transfers and movements."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import PRODUCTS, INVENTORY_KEY, STORES, Batch
from tillhouse.functions.literals import literal_dataframe
from tillhouse.functions.numbers import amount, zero_if_null, ratio, total
from tillhouse.functions.text import normalize_text, text_equals
from tillhouse.operators.large_groups import max_of, with_preceding_aggregates, sum_of
from tillhouse.operators.staging import fill_defaults
from tillhouse.operators.versions import get_latest_versions
from tillhouse.reports.joins import (
    in_listed_stores,
    denormalize_inventory,
    filter_by_dates,
)


def stock_lookup(
    inventory: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    store_name: str,
    product_name: str,
) -> DataFrame:
    """Return inventory rows by store and product name, ignoring case and trailing spaces."""
    return (
        denormalize_inventory(inventory, stores, products)
        .where(
            text_equals("store_name", store_name)
            & text_equals("product_name", product_name)
        )
        .select("inventory_id", *INVENTORY_KEY, F.col("in_stock").cast("int"))
    )


def stock_report(
    inventory: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum stock per store-product pair, store and product. Groups are keyed by id, not name."""
    store_cols = ["store_id", "store_name"]
    product_cols = ["product_id", "product_name"]
    breakdown = (
        F.when(F.col("product_id").isNull(), "store")
        .when(F.col("store_id").isNull(), "product")
        .otherwise("store_product")
    )
    return (
        denormalize_inventory(inventory, stores, products)
        .groupingSets(
            [store_cols + product_cols, store_cols, product_cols],
            *store_cols,
            *product_cols,
        )
        .agg(F.sum("in_stock").alias("in_stock"))
        .select(
            breakdown.alias("breakdown"),
            *INVENTORY_KEY,
            "store_name",
            "product_name",
            "in_stock",
        )
    )


def stock_valuation(
    inventory: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return inventory rows with store and product attributes, valued at cost and at price."""
    return denormalize_inventory(
        inventory, stores, fill_defaults(products, PRODUCTS)
    ).select(
        "inventory_id",
        "store_id",
        *STORES.attribute_names,
        "product_id",
        "product_name",
        "category",
        F.col("in_stock").cast("int"),
        amount("in_stock", "unit_cost").alias("value_at_cost"),
        amount("in_stock", "unit_price").alias("value_at_price"),
    )


def _stock_and_demand(
    inventory: DataFrame, sales: DataFrame, end_date: date, days: int
) -> DataFrame:
    """Return ``in_stock`` and ``recent_units`` for each store-product pair in the inventory.

    ``recent_units`` covers the ``days`` days up to and including ``end_date``.
    """
    stock = (
        inventory.dropna(subset=INVENTORY_KEY)
        .groupBy(INVENTORY_KEY)
        .agg(total("in_stock").alias("in_stock"))
    )
    demand = (
        filter_by_dates(sales, (end_date - timedelta(offset) for offset in range(days)))
        .groupBy(INVENTORY_KEY)
        .agg(total("units_sold").alias("recent_units"))
    )
    return stock.join(demand, INVENTORY_KEY, "left").fillna({"recent_units": 0})


def stock_cover(
    inventory: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    end_date: date,
    days: int,
) -> DataFrame:
    """Return stock value and days of cover at the recent sales rate, per store and product."""
    has_stock = F.col("in_stock") > 0
    has_demand = F.col("recent_units") > 0
    days_of_cover = ratio(
        F.greatest("in_stock", F.lit(0)) * days, F.col("recent_units")
    )
    status = (
        F.when(has_demand & has_stock, "selling")
        .when(has_demand, "sold_out")
        .when(has_stock, "dead")
    )
    return (
        in_listed_stores(_stock_and_demand(inventory, sales, end_date, days), stores)
        .join(products, "product_id")
        .select(
            *INVENTORY_KEY,
            "in_stock",
            amount("in_stock", "unit_cost").alias("stock_value"),
            "recent_units",
            F.when(has_demand, days_of_cover).alias("days_of_cover"),
            status.otherwise("idle").alias("status"),
        )
    )


def stock_transfers(
    inventory: DataFrame, sales: DataFrame, stores: DataFrame, end_date: date, days: int
) -> DataFrame:
    """Suggest transfers within a city from stores with a surplus to stores with a shortage.

    Stock is compared with recent sales, and the largest surplus is greedily allocated to the
    largest shortage. To avoid a loop or self-join, running totals turn surpluses and shortages into
    intervals on the same axis. Each overlap between a surplus and a shortage is a transfer.
    """
    group_cols = ["city", "product_id"]
    balance = F.greatest("in_stock", F.lit(0)) - F.greatest("recent_units", F.lit(0))
    imbalances = (
        _stock_and_demand(inventory, sales, end_date, days)
        .where(balance != 0)
        .join(
            stores.select("store_id", normalize_text("city").alias("city")).dropna(),
            "store_id",
        )
        .select(
            *group_cols,
            "store_id",
            (balance > 0).alias("gives"),
            F.abs(balance).alias("size"),
        )
    )
    intervals = with_preceding_aggregates(
        imbalances,
        [*group_cols, "gives"],
        [F.desc("size"), "store_id"],
        start=sum_of("size"),
    )
    has_surplus = F.col("gives")
    interval = F.struct((F.col("start") + F.col("size")).alias("end"), "store_id")
    matched = with_preceding_aggregates(
        intervals,
        group_cols,
        ["start", "gives"],
        last_giver=max_of(F.when(has_surplus, interval)),
        last_taker=max_of(F.when(~has_surplus, interval)),
    )
    source = F.when(has_surplus, interval).otherwise(F.col("last_giver"))
    destination = F.when(~has_surplus, interval).otherwise(F.col("last_taker"))
    return (
        matched.select(
            "product_id",
            source["store_id"].alias("from_store_id"),
            destination["store_id"].alias("to_store_id"),
            (F.least(source["end"], destination["end"]) - F.col("start")).alias(
                "units"
            ),
        )
        .dropna()
        .where(F.col("units") > 0)
    )


def stock_movements(
    snapshots: DataFrame, batches: Sequence[Batch], sales: DataFrame
) -> DataFrame:
    """Return non-sales stock changes (deliveries and shrinkage) between consecutive snapshots.

    ``snapshots`` holds the inventory rows of ``batches``, each dated by the start of its load.
    Stock counts and daily sales are unioned and ordered per store and product, so sales between two
    snapshots are the difference of two running totals, which avoids a range join.
    """
    snapshot_dates = literal_dataframe(
        snapshots.sparkSession,
        [(batch.batch_id, batch.started_at.date()) for batch in batches],
        "batch_id bigint, day date",
    )
    stock_counts = (
        get_latest_versions(snapshots, "batch_id", "inventory_id")
        .dropna(subset=[*INVENTORY_KEY, "in_stock"])
        .join(F.broadcast(snapshot_dates), "batch_id")
        .select(*INVENTORY_KEY, "day", "batch_id", "in_stock")
    )
    sales_lines = sales.select(
        *INVENTORY_KEY, F.col("sale_date").alias("day"), "units_sold"
    ).dropna()
    prior_days_window = (
        Window.partitionBy(INVENTORY_KEY)
        .orderBy(F.unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def previous(name: str):
        return F.lag(name).over(Window.partitionBy(INVENTORY_KEY).orderBy("batch_id"))

    period_units = F.when(
        previous("day") < F.col("day"), F.col("sold") - previous("sold")
    )
    return (
        stock_counts.unionByName(sales_lines, allowMissingColumns=True)
        .groupBy(*INVENTORY_KEY, "day", "batch_id")
        .agg(
            F.sum("in_stock").alias("closing_stock"), F.sum("units_sold").alias("units")
        )
        .withColumn("sold", zero_if_null(F.sum("units").over(prior_days_window)))
        .dropna(subset="batch_id")
        .select(
            *INVENTORY_KEY,
            "batch_id",
            previous("batch_id").alias("previous_batch"),
            previous("closing_stock").alias("opening_stock"),
            "closing_stock",
            zero_if_null(period_units).alias("units_sold"),
        )
        .dropna(subset="previous_batch")
        .withColumn(
            "other_change",
            F.col("closing_stock") - F.col("opening_stock") + F.col("units_sold"),
        )
    )
