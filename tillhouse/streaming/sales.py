"""Streaming jobs that maintain the sales fact table and its daily aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.entities import SALES
from tillhouse.functions.dates import month_label
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.functions.sales_rules import ALL_LINES, is_admitted
from tillhouse.operators.staging import fill_defaults
from tillhouse.plans.incremental import CurrentRows, IncrementalAggregate
from tillhouse.plans.recovery import get_or_create_sales_fact
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports.joins import with_turnover_and_cost
from tillhouse.sources.copies import Source
from tillhouse.streaming.feed_job import FeedJob


class SalesUpsert(FeedJob):
    """Upserts incoming lines, with defaults filled, into the sales fact table used by reports.

    A fact table that has never been loaded is bootstrapped from the initial snapshot. Lines that
    have a null key or fail the ``admission`` rule are quarantined unmodified.
    """

    name = "live_sales"
    entities = (SALES,)

    def __init__(
        self, source: Source, warehouse: Warehouse, admission: str = ALL_LINES
    ):
        super().__init__(source, warehouse)
        self.admission = admission
        self.quarantine = warehouse.table(
            f"{self.name}_quarantine", SALES.batch_schema, "batch_id"
        )

    def _writer(self, sales: DataFrame) -> DataStreamWriter:
        get_or_create_sales_fact(self.source, self.warehouse)
        return sales.writeStream.foreachBatch(self._take)

    def _take(self, batch: DataFrame, _epoch_id: int) -> None:
        is_accepted = F.col("sale_id").isNotNull() & is_admitted(self.admission)
        rejected = batch.where(~is_accepted)
        if batch_ids := self.quarantine.partitions_of(rejected):
            quarantined = (
                self.quarantine.read(batch_ids).unionByName(rejected).distinct()
            )
            self.quarantine.overwrite_partitions(self.quarantine.clustered(quarantined))
        accepted = fill_defaults(batch.where(is_accepted), SALES)
        self.warehouse.published(SALES).merge(accepted, self.admission)

    def result(self) -> DataFrame:
        fact = self.warehouse.published(SALES)
        return fact.versions().withColumnRenamed("batch_id", "last_batch")


class DailyTurnover(FeedJob):
    """Aggregates line count, units and turnover per store and day, retracting superseded lines.

    Prices come from the initial product snapshot. It is immutable, so a line is always retracted
    at the same price at which it was added.
    """

    name = "daily_turnover"
    entities = (SALES,)

    def __init__(self, source: Source, warehouse: Warehouse):
        super().__init__(source, warehouse)
        schema = (
            f"store_id bigint, sale_date date, lines bigint, units bigint, turnover {MONEY_TYPE}, "
            "sale_month string"
        )
        self._totals = IncrementalAggregate(
            CurrentRows(warehouse, f"{self.name}_sales", SALES),
            warehouse.table(self.name, schema, "sale_month"),
            ["units", "turnover"],
            self._contribute,
        )

    def _contribute(self, sales: DataFrame) -> DataFrame:
        dated_sales = fill_defaults(sales.dropna(subset="sale_date"), SALES)
        return with_turnover_and_cost(dated_sales, self.source.products).withColumns(
            {"units": F.col("units_sold"), "sale_month": month_label("sale_date")}
        )

    def _writer(self, sales: DataFrame) -> DataStreamWriter:
        return sales.writeStream.foreachBatch(
            lambda batch, _epoch_id: self._totals.merge(batch)
        )

    def result(self) -> DataFrame:
        return self._totals.table.read().drop("sale_month")
