"""Entry points that run each streaming job on all available data and return its stored result.

Rerunning a job with the same ``warehouse_dir`` processes only the files added since its last run.
With a trigger interval such as ``every="1 minute"``, the job keeps running until it is stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.copies import Source
from tillhouse.streaming.intake import QualityMonitor, SalesRouter
from tillhouse.streaming.sales import DailyTurnover, SalesUpsert
from tillhouse.streaming.stock import StockoutAlerts, StockPosition


def stream_route_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Route each sale line to staging or quarantine exactly once, even if it is redelivered."""
    return SalesRouter(Source(spark, source_dir), Warehouse(spark, warehouse_dir)).run(
        every
    )


def stream_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor the sales stream in sliding windows, alerting when over 10% of lines are invalid."""
    return QualityMonitor(
        Source(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).run(every)


def stream_sales_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert new and corrected lines into the sales fact table, keeping the latest version."""
    return SalesUpsert(Source(spark, source_dir), Warehouse(spark, warehouse_dir)).run(
        every
    )


def stream_daily_turnover(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain units and turnover per store and day, retracting lines replaced by corrections."""
    return DailyTurnover(
        Source(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).run(every)


def stream_stockout_alerts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor stock counts and alert when an inventory item goes out of stock or is replenished."""
    return StockoutAlerts(
        Source(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).run(every)


def stream_stock_position(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Estimate on-hand stock per store and product as the latest count minus sales since then."""
    return StockPosition(
        Source(spark, source_dir), Warehouse(spark, warehouse_dir)
    ).run(every)
