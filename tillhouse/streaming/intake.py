"""Streaming validation and data quality monitoring for sale lines."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.entities import SALES
from tillhouse.functions.sales_rules import first_issue, has_issue, has_long_receipt
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.feed_job import FeedJob

MISSING_KEY = "Missing key"
RECEIPT_TOO_LONG = "Receipt too long"


def without_repeats(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``row_no``. Rows can be redelivered at any time, so state never expires.

    Spark shuffles a stream before dropping duplicates, which would send every duplicate of a row
    to one task. To limit this skew, each Arrow record batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(record_batches):
        for record_batch in record_batches:
            _, first_indices = np.unique(record_batch["row_no"], return_index=True)
            yield record_batch.take(first_indices)

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(["row_no"])


def with_route(sales: DataFrame) -> DataFrame:
    """Add each line's first ``issue`` and a ``route``: 'quarantine' if invalid, else 'staging'."""
    issue = F.coalesce(
        F.when(F.col("sale_id").isNull(), MISSING_KEY),
        first_issue(),
        F.when(has_long_receipt(), RECEIPT_TOO_LONG),
    )
    route = F.when(issue.isNull(), "staging").otherwise("quarantine")
    return sales.withColumns({"issue": issue, "route": route})


class SalesRouter(FeedJob):
    """Appends each line exactly once, whole, to ``route=staging`` or ``route=quarantine``.

    Both folders belong to one file sink, so a micro-batch is committed to both or to neither.
    """

    name = "routed_sales"
    entities = (SALES,)

    @property
    def path(self) -> str:
        return f"{self.warehouse.folder}/{self.name}"

    def _writer(self, sales: DataFrame) -> DataStreamWriter:
        writer = with_route(without_repeats(sales)).writeStream
        return writer.format("parquet").partitionBy("route").option("path", self.path)

    def result(self) -> DataFrame:
        schema = f"{SALES.batch_schema}, issue string, route string"
        routed_sales = self.source.spark.read.schema(schema).parquet(self.path)
        return routed_sales.select("row_no", "batch_id", "sale_id", "route", "issue")


class QualityMonitor(FeedJob):
    """Counts total and flagged sale lines per batch in sliding windows, and raises alerts."""

    name = "sales_quality_windows"
    entities = (SALES,)

    WINDOW = "10 minutes"
    SLIDE = "5 minutes"
    ALERT_ABOVE_ONE_IN = 10

    @property
    def _windows(self) -> StoredTable:
        schema = (
            "batch_id bigint, window_start timestamp_ntz, lines bigint, flagged bigint, "
            "alert boolean"
        )
        return self.warehouse.table(self.name, schema, "batch_id")

    def _writer(self, sales: DataFrame) -> DataStreamWriter:
        counts = (
            sales.select(
                "row_no", "batch_id", "copied_at", has_issue().alias("has_issue")
            )
            .transform(without_repeats)
            .groupBy("batch_id", F.window("copied_at", self.WINDOW, self.SLIDE))
            .agg(F.count("*").alias("lines"), F.count_if("has_issue").alias("flagged"))
            .select(
                "batch_id",
                F.col("window.start").alias("window_start"),
                "lines",
                "flagged",
            )
            .withColumn(
                "alert", F.col("flagged") * self.ALERT_ABOVE_ONE_IN > F.col("lines")
            )
        )
        return counts.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, updates: DataFrame, _epoch_id: int) -> None:
        """Upsert window counts. Updates are totals rather than deltas, so this is idempotent."""
        updates.persist()
        try:
            existing = self._windows.read(self._windows.partitions_of(updates))
            unchanged = existing.join(
                updates, ["batch_id", "window_start"], "left_anti"
            )
            merged = unchanged.unionByName(updates)
            self._windows.overwrite_partitions(self._windows.clustered(merged))
        finally:
            updates.unpersist()

    def result(self) -> DataFrame:
        return self._windows.read()
