"""Tables maintained incrementally from new and corrected rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.operators.upsert import get_matched_rows
from tillhouse.operators.versions import VERSION_ORDER, get_latest_versions
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.ranged import KEY_RANGE, KeyRanges
from tillhouse.sources.stored import StoredTable

SIGN = "sign"


class CurrentRows:
    """A table of an entity's latest row per key, regardless of arrival order.

    A row replaces the stored one only if its (batch id, row number) is greater, so stale and
    duplicate rows have no effect. The last merge's change set is kept for downstream tables.
    """

    def __init__(self, warehouse: Warehouse, name: str, entity: Entity):
        schema = f"{entity.batch_schema}, {KEY_RANGE} bigint"
        self._key = entity.source_key
        self._table = warehouse.table(name, schema, KEY_RANGE)
        self._ranges = KeyRanges(self._table, self._key)
        self._changes = warehouse.table(
            f"{name}_changes", f"{schema}, {SIGN} int", KEY_RANGE
        )

    @property
    def revision(self) -> int:
        """The table version, incremented each time the rows change."""
        return self._table.version

    def read(self) -> DataFrame:
        return self._table.read().drop(KEY_RANGE)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the current versions of the keys in ``rows``, scanning only their key ranges."""
        return get_matched_rows(self._ranges.near(rows), rows, self._key).drop(
            KEY_RANGE
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        self._ranges.replace(rows)

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``, unless an earlier run already has."""
        if not self.revision:
            self.replace(rows)

    def merge(self, updates: DataFrame) -> None:
        """Upsert row versions that may be out of order, rewriting only ranges with replaced rows."""
        if not self._table.partitions:
            if not updates.dropna(subset=self._key).isEmpty():
                self.replace(get_latest_versions(updates, self._key))
            return
        metadata = {"since": self.revision}
        self._changes.overwrite(
            self._changes.clustered(self._changes_from(updates)), metadata
        )
        if affected_partitions := self._changes.partitions:
            added, removed = (
                self._changes.read().where(F.col(SIGN) == sign) for sign in (1, -1)
            )
            self._ranges.change(
                lambda stored: stored.join(removed, self._key, "left_anti"),
                self._table.partitions_of(removed),
                added,
                map(int, affected_partitions),
                metadata,
            )

    def changes_since(self, revision: int) -> DataFrame | None:
        """Return rows added (``sign`` 1) or removed (-1) since ``revision``; None if unavailable."""
        if revision == self.revision:
            return self._changes.read([])
        if self._table.note.get("since") == self._changes.note.get("since") == revision:
            return self._changes.read()
        return None

    def _changes_from(self, updates: DataFrame) -> DataFrame:
        incoming = self._ranges.placed(updates.dropna(subset=self._key)).select(
            self._table.columns
        )
        stored = get_matched_rows(self._ranges.near(incoming), incoming, self._key)
        latest = get_latest_versions(incoming, self._key)
        candidates = stored.withColumn(SIGN, F.lit(-1)).unionByName(
            latest.withColumn(SIGN, F.lit(1))
        )
        # Each key has at most two rows here. On a tie, the stored row sorts first and is kept.
        key_window = Window.partitionBy(self._key).orderBy(
            *map(F.desc, VERSION_ORDER), SIGN
        )
        return (
            candidates.withColumn("_arrival_wins", F.first(SIGN).over(key_window) > 0)
            .where("_arrival_wins")
            .drop("_arrival_wins")
        )


class IncrementalAggregate:
    """Incrementally maintained counts and sums per group over :class:`CurrentRows`.

    ``transform`` adds the grouping columns and measures to the rows, and may filter them. The
    table holds those columns and a ``lines`` count; a group is removed when its count reaches 0.
    """

    def __init__(
        self,
        rows: CurrentRows,
        table: StoredTable,
        measures: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
    ):
        self.rows = rows
        self.table = table
        self._measures = measures
        self._group = [
            name for name in table.columns if name not in ("lines", *measures)
        ]
        self._contribute = transform

    def merge(self, updates: DataFrame) -> None:
        """Merge updates into the base table and apply the resulting delta to the aggregate.

        The first refresh recovers from a run that was interrupted between the two writes.
        """
        self.refresh()
        self.rows.merge(updates)
        self.refresh()

    def refresh(self) -> None:
        """Sync with the base table, recomputing in full only if new or a change set was missed."""
        last_revision = self.table.note.get("revision", 0)
        if last_revision == self.rows.revision:
            return
        metadata = {"revision": self.rows.revision}
        changes = self.rows.changes_since(last_revision)
        if changes is None:
            all_rows = self._signed(self.rows.read().withColumn(SIGN, F.lit(1)))
            self.table.overwrite(self._summed(all_rows), metadata)
            return
        self._adjust(self._signed(changes), metadata)

    def _adjust(self, delta: DataFrame, metadata: dict) -> None:
        affected_partitions = self.table.partitions_of(delta)
        updated_totals = self._summed(
            self.table.read(affected_partitions).unionByName(delta)
        )
        self.table.overwrite_partitions(updated_totals, affected_partitions, metadata)

    def _signed(self, changes: DataFrame) -> DataFrame:
        return self._contribute(changes).select(
            *self._group,
            F.col(SIGN).alias("lines"),
            *((F.col(name) * F.col(SIGN)).alias(name) for name in self._measures),
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("lines", *self._measures)]
        return self.table.clustered(
            df.groupBy(self._group).agg(*sums).where("lines > 0")
        )


class AppendOnlyAggregate(IncrementalAggregate):
    """An :class:`IncrementalAggregate` that appends deltas, so readers must sum each group's rows.

    A partition is compacted only after many appends.
    """

    def _adjust(self, delta: DataFrame, metadata: dict) -> None:
        fragmented_partitions = self.table.fragmented(self.table.partitions_of(delta))
        compacted = self._summed(self.table.read(fragmented_partitions))
        self.table.append(
            compacted.unionByName(self.table.clustered(delta)),
            fragmented_partitions,
            metadata,
        )
