"""Basket reports. Receipts are matched exactly, and missing receipts default to basket '0'."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import SALES
from tillhouse.functions.numbers import ratio, total
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.staging import fill_defaults
from tillhouse.reports.joins import in_listed_stores, with_turnover_and_cost


def aggregate_baskets(
    sales: DataFrame, products: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return line count, units and turnover per receipt, excluding lines with unmatched products.

    Each receipt is a single basket unless ``within`` specifies additional grouping columns.
    """
    return (
        with_turnover_and_cost(fill_defaults(sales, SALES, only=["receipt"]), products)
        .groupBy(*within, "receipt")
        .agg(
            F.count("*").alias("lines"),
            total("units_sold").alias("units"),
            F.sum("turnover").alias("turnover"),
        )
    )


def receipt_turnover(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales into baskets after filling the same defaults as the lenient load."""
    return aggregate_baskets(fill_defaults(sales, SALES), products)


def turnover_summary(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row with line count, receipt count, turnover and mean turnover per receipt."""
    return receipt_turnover(sales, products).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.count("*").alias("receipts"),
        F.sum("turnover").alias("turnover"),
        ratio(F.sum("turnover"), F.count("*")).alias("average_turnover"),
    )


def basket_metrics(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return mean basket value and units, per store and for the whole chain.

    A receipt shared by two stores counts as one basket in each, but only once for the chain.
    """
    store_baskets = aggregate_baskets(
        fill_defaults(sales, SALES), products, within=["store_id"]
    )
    chain_baskets = store_baskets.groupBy("receipt").agg(
        F.sum("units").alias("units"), F.sum("turnover").alias("turnover")
    )
    metrics = (
        F.count("*").alias("baskets"),
        ratio(F.sum("turnover"), F.count("*")).alias("average_value"),
        ratio(F.sum("units"), F.count("*")).alias("average_units"),
    )
    store_metrics = store_baskets.groupBy(
        F.lit("store").alias("scope"), "store_id"
    ).agg(*metrics)
    chain_metrics = chain_baskets.agg(F.lit("chain").alias("scope"), *metrics)
    return store_metrics.unionByName(chain_metrics, allowMissingColumns=True)


def basket_value_percentiles(
    sales: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Return exact, non-interpolated percentiles and the maximum of basket value per store."""
    baskets = aggregate_baskets(sales, products, within=["store_id"])
    quantile_cols = [*(f"p{percentile}" for percentile in percentiles), "max_value"]
    quantiles = exact_quantiles(baskets, "store_id", "turnover", [*percentiles, 100])
    return in_listed_stores(quantiles, stores).select(
        "store_id",
        F.col("count").alias("baskets"),
        *(F.col("quantiles")[i].alias(name) for i, name in enumerate(quantile_cols)),
    )
