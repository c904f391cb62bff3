"""Sales tables partitioned by month."""

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import SALES
from tillhouse.functions.dates import month_label
from tillhouse.functions.literals import literal_dataframe
from tillhouse.functions.numbers import total
from tillhouse.operators.combine import MAX_BROADCAST_NUMBERS, union_all
from tillhouse.operators.staging import fill_defaults
from tillhouse.operators.upsert import lookup_by_keys
from tillhouse.operators.versions import get_latest_versions
from tillhouse.plans.incremental import CurrentRows, IncrementalAggregate
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import checkpointed

MONTH = "sale_month"
NO_MONTH = "none"

_EVENTS = ("inserted", "replaced", "moved_in", "moved_out")
_COUNTS_SCHEMA = f"{MONTH} string, " + ", ".join(f"{event} bigint" for event in _EVENTS)
_LOG_SCHEMA = (
    f"batch_id bigint, {_COUNTS_SCHEMA}, rows_after bigint, units_after bigint"
)


def _with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn(
        MONTH, F.coalesce(month_label("sale_date"), F.lit(NO_MONTH))
    )


def with_old_month(batches_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Add ``old_month``, each sale's partition before its batch is applied; null for a new sale.

    Month partitions cannot be pruned by sale id, so this scans all of them. One scan covers
    all batches, because a repeated sale takes its old month from the previous batch that had it.
    """
    existing_df = lookup_by_keys(fact_df, batches_df, "sale_id").select(
        "sale_id", F.col(MONTH).alias("old_month")
    )
    previous_month = F.lag(MONTH).over(
        Window.partitionBy("sale_id").orderBy("batch_id")
    )
    joined_df = batches_df.join(existing_df, "sale_id", "left")
    return joined_df.withColumn("old_month", F.coalesce(previous_month, "old_month"))


def count_changes_by_month(batches_df: DataFrame) -> DataFrame:
    """Count the sales inserted, replaced, moved in and moved out per batch and month."""
    old, new = F.col("old_month"), F.col(MONTH)
    events = (
        F.when(old.isNull(), F.create_map(new, F.lit("inserted")))
        .when(old == new, F.create_map(new, F.lit("replaced")))
        .otherwise(F.create_map(new, F.lit("moved_in"), old, F.lit("moved_out")))
    )
    return (
        batches_df.select("batch_id", F.explode(events).alias(MONTH, "event"))
        .groupBy("batch_id", MONTH)
        .agg(*(F.count_if(F.col("event") == event).alias(event) for event in _EVENTS))
    )


class MonthlyFact:
    """The sales fact table partitioned by month; a batch rewrites only the affected partitions.

    A correction can change a sale's date, so its old month counts as affected too.
    """

    def __init__(self, warehouse: Warehouse):
        schema = f"{SALES.source_schema}, {MONTH} string"
        self.table = warehouse.table("sales_by_month", schema, MONTH)
        self.log = warehouse.table("sales_by_month_log", _LOG_SCHEMA, "batch_id")
        self._staging = warehouse.table(
            "sales_by_month_staging",
            f"{schema}, old_month string, batch_id bigint",
            "batch_id",
        )

    def start_from(self, sales: DataFrame) -> None:
        """Initialize the table with ``sales``, unless an earlier run already has."""
        if not self.table.version:
            self.table.overwrite(self.table.clustered(_with_month(sales)))

    def merge(self, source_df: DataFrame) -> None:
        """Apply the batches in ``source_df`` that are newer than the last applied, oldest first."""
        self._log_last_batch()
        pending_df = source_df.where(
            F.col("batch_id") > self.table.note.get("batch_id", 0)
        )
        batches_df = checkpointed(
            _with_month(get_latest_versions(pending_df, "batch_id", "sale_id"))
        )
        self._staging.overwrite(
            self._staging.clustered(with_old_month(batches_df, self.table.read()))
        )
        counts_by_batch = defaultdict(list)
        for batch_id, *month_counts in count_changes_by_month(
            self._staging.read()
        ).collect():
            counts_by_batch[batch_id].append(month_counts)
        for batch_id in sorted(counts_by_batch):
            self._merge_batch(batch_id, counts_by_batch[batch_id])
            self._log_last_batch()
        self._staging.reset()
        self.table.tidy()

    def _merge_batch(self, batch_id: int, tallies: list[list]) -> None:
        """Rewrite the affected partitions, dropping superseded sales and adding the batch's rows.

        Existing sales are already partitioned by month, so a broadcast anti join drops stale ids
        without a shuffle. Only months whose stale ids no longer fit in the broadcast are shuffled.
        """
        batch_df = self._staging.read([batch_id])
        num_stale = {
            month: replaced + moved_out for month, _, replaced, _, moved_out in tallies
        }
        months = sorted(num_stale, key=num_stale.get)
        split_idx = sum(
            n <= MAX_BROADCAST_NUMBERS for n in accumulate(map(num_stale.get, months))
        )

        def read_unchanged(partitions: list[str], join_hint: str) -> DataFrame:
            ids_df = batch_df.where(F.col("old_month").isin(partitions)).select(
                "sale_id"
            )
            return self.table.read(partitions).join(
                ids_df.hint(join_hint), "sale_id", "left_anti"
            )

        unchanged_dfs = read_unchanged(months[:split_idx], "broadcast"), read_unchanged(
            months[split_idx:], "merge"
        )
        incoming_df = self.table.clustered(batch_df.select(self.table.columns))
        metadata = {"batch_id": batch_id, "tallies": tallies}
        self.table.overwrite_partitions(
            union_all([*unchanged_dfs, incoming_df]), months, metadata
        )

    def _log_last_batch(self) -> None:
        """Log the last merge from its commit metadata and the current partition totals."""
        metadata = self.table.note
        if not metadata or self.log.holds(metadata["batch_id"]):
            return
        totals_df = (
            self.table.read(month for month, *_ in metadata["tallies"])
            .groupBy(MONTH)
            .agg(
                F.count("*").alias("rows_after"),
                total("units_sold").alias("units_after"),
            )
        )
        counts_df = literal_dataframe(
            self.table.spark, metadata["tallies"], _COUNTS_SCHEMA
        )
        log_df = counts_df.join(totals_df, MONTH, "left").fillna(0)
        self.log.overwrite_partitions(
            log_df.withColumn("batch_id", F.lit(metadata["batch_id"]))
        )


def monthly_units_summary(warehouse: Warehouse) -> IncrementalAggregate:
    """Return an incremental aggregate of current sale lines and units by store, product and month."""

    def prepare_sales(sales: DataFrame) -> DataFrame:
        dated_df = fill_defaults(sales.dropna(subset="sale_date"), SALES)
        return dated_df.withColumns(
            {MONTH: month_label("sale_date"), "units": F.col("units_sold")}
        )

    schema = f"store_id bigint, product_id bigint, {MONTH} string, lines bigint, units bigint"
    return IncrementalAggregate(
        CurrentRows(warehouse, "monthly_units_sales", SALES),
        warehouse.table("monthly_units", schema, MONTH),
        ["units"],
        prepare_sales,
    )
