"""Streaming jobs that maintain stockout alerts and on-hand stock from stock counts and sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.entities import INVENTORY, SALES, INVENTORY_KEY
from tillhouse.functions.dates import month_label
from tillhouse.functions.numbers import zero_if_null, total
from tillhouse.operators.combine import broadcast_if_small, union_all
from tillhouse.operators.large_groups import max_of, with_preceding_aggregates
from tillhouse.operators.versions import VERSION_ORDER, first_per_key
from tillhouse.plans.incremental import (
    CurrentRows,
    AppendOnlyAggregate,
    IncrementalAggregate,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import checkpointed, run_concurrently
from tillhouse.sources.copies import Source
from tillhouse.sources.ranged import KEY_RANGE, KeyRanges
from tillhouse.streaming.feed_job import FeedJob

STORES_PER_BLOCK = 16

_BLOCK = "store_block"
_KEY = INVENTORY.source_key
_ALERT_SCHEMA = (
    "row_no bigint, inventory_id bigint, batch_id bigint, store_id bigint, product_id bigint, "
    "alert string, previous_stock int, in_stock int"
)


def find_zero_crossings(counts: DataFrame) -> DataFrame:
    """Return counts where an item went 'out' of stock or came 'back' since its previous count."""
    with_previous = with_preceding_aggregates(
        counts,
        [_KEY],
        VERSION_ORDER,
        before=max_of(F.struct(*VERSION_ORDER, "in_stock")),
    )
    had_stock = F.col("previous_stock") > 0
    has_stock = F.col("in_stock") > 0
    return (
        with_previous.withColumn("previous_stock", F.col("before.in_stock"))
        .where(had_stock != has_stock)
        .withColumn("alert", F.when(has_stock, "back").otherwise("out"))
    )


class StockoutAlerts(FeedJob):
    """Emits an alert whenever an inventory item goes out of stock or is replenished.

    An in-order count is compared only with the item's latest count. A late count can add or
    invalidate subsequent alerts, so that item's alerts are recomputed from its full history.
    Counts and alerts are range-partitioned by key, and only ranges with incoming rows are read.
    """

    name = "stockout_alerts"
    entities = (INVENTORY,)

    def __init__(self, source: Source, warehouse: Warehouse):
        super().__init__(source, warehouse)

        def build_range_table(name: str, schema: str) -> KeyRanges:
            table = warehouse.table(name, f"{schema}, {KEY_RANGE} bigint", KEY_RANGE)
            return KeyRanges(table, _KEY)

        self._alerts = build_range_table(self.name, _ALERT_SCHEMA)
        self._history = build_range_table(
            f"{self.name}_history", INVENTORY.batch_schema
        )
        self._latest = CurrentRows(warehouse, f"{self.name}_latest", INVENTORY)

    def _writer(self, counts: DataFrame) -> DataStreamWriter:
        initial_counts = self.source.first_copy(INVENTORY).dropna(subset="in_stock")
        if not self._history.table.version:
            self._history.replace(initial_counts)
        self._latest.start_from(initial_counts)
        return counts.dropna(subset=[_KEY, "in_stock"]).writeStream.foreachBatch(
            self._take
        )

    def _take(self, counts: DataFrame, epoch_id: int) -> None:
        """Process a micro-batch. On replay, skip the tables that have already committed it."""
        if self._history.table.note.get("epoch") != epoch_id:
            self._history.append(counts, {"epoch": epoch_id})
        if self._alerts.table.note.get("epoch") != epoch_id:
            self._raise_alerts(counts, {"epoch": epoch_id})
        self._latest.merge(counts)

    def _raise_alerts(self, counts: DataFrame, commit_metadata: dict) -> None:
        latest = self._latest.matching(counts)
        late_ids = broadcast_if_small(self._ids_out_of_order(counts, latest))
        history = (
            self._history.near(late_ids)
            .join(late_ids, _KEY, "left_semi")
            .drop(KEY_RANGE)
        )
        new_alerts = checkpointed(
            find_zero_crossings(union_all([counts, latest, history]).distinct())
        )
        alerts = self._alerts
        new_alert_ranges = [size[KEY_RANGE] for size in alerts.sizes(new_alerts)]
        alerts.change(
            lambda existing: existing.join(late_ids, _KEY, "left_anti"),
            alerts.table.partitions_of(alerts.placed(late_ids)),
            alerts.table.clustered(alerts.placed(new_alerts)),
            new_alert_ranges,
            commit_metadata,
        )

    @staticmethod
    def _ids_out_of_order(counts: DataFrame, latest: DataFrame) -> DataFrame:
        version = F.struct(*VERSION_ORDER)
        return (
            first_per_key(counts, [_KEY], VERSION_ORDER)
            .join(latest.select(_KEY, version.alias("reached")), _KEY)
            .where(version < F.col("reached"))
            .select(_KEY)
        )

    def result(self) -> DataFrame:
        return self._alerts.table.read().drop(KEY_RANGE)


def compute_stock_positions(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Subtract ``units`` sold on or after ``count_date`` from each store-product stock count."""
    daily_sales = sales.groupBy(*INVENTORY_KEY, "sale_date").agg(
        F.sum("units").alias("units")
    )
    units_since_count = F.when(
        F.col("sale_date") >= F.col("count_date"), F.col("units")
    )
    return (
        counts.join(daily_sales, INVENTORY_KEY, "left")
        .groupBy(counts.columns)
        .agg(total(units_since_count).alias("sold_since"))
        .withColumn("on_hand", F.col("counted_stock") - F.col("sold_since"))
    )


def _with_store_block(df: DataFrame) -> DataFrame:
    block = F.col("store_id").bitwiseAND(-STORES_PER_BLOCK)
    return df.dropna(subset=INVENTORY_KEY).withColumn(_BLOCK, block)


def _with_stock_measures(counts: DataFrame) -> DataFrame:
    measures = {"count_date": F.to_date("copied_at"), "stock": zero_if_null("in_stock")}
    return _with_store_block(counts).withColumns(measures)


def _with_sales_measures(sales: DataFrame) -> DataFrame:
    measures = {
        "sale_month": month_label("sale_date"),
        "units": zero_if_null("units_sold"),
    }
    return sales.dropna(subset=[*INVENTORY_KEY, "sale_date"]).withColumns(measures)


class StockPosition(FeedJob):
    """Estimates on-hand stock from both streams, recomputing only affected store-product pairs.

    Positions and stock counts are partitioned by store block (a range of store IDs), and units
    sold by month. A micro-batch therefore reads only the affected blocks and the months since
    their counts, and overwrites only those blocks.
    """

    name = "stock_position"
    entities = (INVENTORY, SALES)

    def __init__(self, source: Source, warehouse: Warehouse):
        super().__init__(source, warehouse)
        key_ddl = "store_id bigint, product_id bigint"
        counts_ddl = (
            f"{key_ddl}, count_date date, lines bigint, stock bigint, {_BLOCK} bigint"
        )
        sales_ddl = (
            f"{key_ddl}, sale_date date, lines bigint, units bigint, sale_month string"
        )
        self._counts = IncrementalAggregate(
            CurrentRows(warehouse, f"{self.name}_counts", INVENTORY),
            warehouse.table(f"{self.name}_counted", counts_ddl, _BLOCK),
            ["stock"],
            _with_stock_measures,
        )
        self._sales = AppendOnlyAggregate(
            CurrentRows(warehouse, f"{self.name}_sales", SALES),
            warehouse.table(f"{self.name}_sold", sales_ddl, "sale_month"),
            ["units"],
            _with_sales_measures,
        )
        self._positions = warehouse.table(
            self.name,
            f"{key_ddl}, count_date date, counted_stock bigint, sold_since bigint, on_hand bigint, "
            f"{_BLOCK} bigint",
            _BLOCK,
        )

    def _writer(self, counts: DataFrame, sales: DataFrame) -> DataStreamWriter:
        combined = counts.unionByName(sales, allowMissingColumns=True)
        return combined.writeStream.foreachBatch(self._take)

    def _take(self, batch: DataFrame, _epoch_id: int) -> None:
        """Merge a micro-batch into both aggregates and refresh the stock positions.

        Each aggregate selects its own rows by key. The first refresh completes any interrupted run.
        """
        self._refresh()
        aggregates = self._counts, self._sales
        run_concurrently(self.source.spark, lambda agg: agg.merge(batch), aggregates)
        self._refresh()

    def _refresh(self) -> None:
        aggregates = {"counts": self._counts, "sales": self._sales}
        last_applied = {name: self._positions.note.get(name, 0) for name in aggregates}
        revisions = {name: agg.rows.revision for name, agg in aggregates.items()}
        if last_applied == revisions:
            return
        for agg in aggregates.values():
            agg.refresh()
        changes = [
            agg.rows.changes_since(last_applied[name])
            for name, agg in aggregates.items()
        ]
        if any(change is None for change in changes):
            self._positions.overwrite(
                self._positions.clustered(self._worked_out()), revisions
            )
            return
        keys = (
            union_all(change.select(INVENTORY_KEY) for change in changes)
            .dropna()
            .distinct()
        )
        affected_keys = broadcast_if_small(keys)
        blocks = self._positions.partitions_of(_with_store_block(affected_keys))
        unaffected = self._positions.read(blocks).join(
            affected_keys, INVENTORY_KEY, "left_anti"
        )
        merged = unaffected.unionByName(self._worked_out(blocks, affected_keys))
        self._positions.overwrite_partitions(
            self._positions.clustered(merged), blocks, revisions
        )

    def _worked_out(
        self, blocks: list[int] | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Compute all stock positions, or only those for ``keys`` within the given store blocks."""

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return df if keys is None else df.join(keys, INVENTORY_KEY, "left_semi")

        counts = checkpointed(
            filter_by_keys(self._counts.table.read(blocks))
            .groupBy(*INVENTORY_KEY, _BLOCK)
            .agg(
                F.max("count_date").alias("count_date"),
                F.sum("stock").alias("counted_stock"),
            )
        )
        first_month = counts.agg(F.min(month_label("count_date"))).first()[0]
        months = [
            m for m in self._sales.table.partitions if first_month and m >= first_month
        ]
        return compute_stock_positions(
            counts, filter_by_keys(self._sales.table.read(months))
        )

    def result(self) -> DataFrame:
        return self._positions.read().drop(_BLOCK)
