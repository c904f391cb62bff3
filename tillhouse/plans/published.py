"""The warehouse's published dimension and fact tables."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.entities import ROW_ID, Entity
from tillhouse.functions.sales_rules import ALL_LINES, is_admitted
from tillhouse.operators.large_groups import spread_by_size, estimate_num_tasks
from tillhouse.operators.numbering import number_rows_by_group
from tillhouse.operators.staging import fill_defaults
from tillhouse.operators.upsert import (
    lookup_by_keys,
    get_matched_rows,
    collapse_batches,
)
from tillhouse.operators.versions import get_latest_versions
from tillhouse.session import checkpointed
from tillhouse.sources.ranged import KEY_RANGE, KeyRanges
from tillhouse.sources.stored import StoredTable

# The batch and row number of the source row that a published row came from.
SOURCE_VERSION = ("source_batch", "source_row")
HIDDEN_COLUMNS = (*SOURCE_VERSION, KEY_RANGE)

_STAMPS = ("row_batch", "row_created", "row_modified")


class PublishedTable:
    """An entity's current rows: the latest accepted version of each key.

    Loads, streams and repairs all write to the same table, each atomically. New keys are
    appended, and only the key ranges that contain an updated row are rewritten. A key keeps its
    ``row_id`` for as long as it remains in the table.
    """

    def __init__(self, entity: Entity, table: StoredTable):
        self.entity = entity
        self.table = table
        self._ranges = KeyRanges(table, entity.key)

    def read(self) -> DataFrame:
        return self.table.read().drop(*HIDDEN_COLUMNS)

    def versions(self, of: DataFrame | None = None) -> DataFrame:
        """Return the current rows with their source key and originating ``batch_id``.

        If source rows are passed as ``of``, only rows matching their keys are read.
        """
        df = self.table.read() if of is None else self._matching(self._as_published(of))
        return df.select(
            F.col(self.entity.key).cast("bigint").alias(self.entity.source_key),
            *self.entity.attribute_names,
            F.col("source_batch").alias("batch_id"),
        )

    def has_taken(self, batch_id: int) -> bool:
        """Return whether the batch was ever included in an upsert or merge into the table."""
        return any(
            batch_id in batches
            for batches in self.table.note.get("admitted", {}).values()
        )

    def upsert(
        self,
        rows: DataFrame,
        batch_ids: Sequence[int],
        restamp: Sequence[str] = (),
        filter_rule: str = ALL_LINES,
        range_counts_df: DataFrame | None = None,
    ) -> dict[int, int]:
        """Upsert complete batches and return the number of keys inserted by each.

        ``rows`` must have the published schema without ``row_id``, with unique keys per batch. An
        existing key takes the latest batch's attributes and the audit columns named in ``restamp``.
        New keys get sequential ids in batch order. Batches that the last upsert already published
        are skipped, so a retry is idempotent. ``filter_rule`` names the rule that the caller used
        to select the rows.

        ``range_counts_df`` lets an initial load skip the scans that size its key ranges. It has the
        row ``count`` per ``row_batch`` and narrowest range, with the range start in the key column.
        """
        last_counts = dict(self.table.note.get("inserted", []))
        skipped_counts = {b: last_counts[b] for b in batch_ids if b in last_counts}
        pending_ids = [
            batch_id for batch_id in batch_ids if batch_id not in last_counts
        ]
        if not pending_ids:
            return skipped_counts
        batch = F.col("row_batch")
        is_pending = batch.isin(pending_ids) & self._not_withdrawn(batch)
        incoming_df = raw_df = rows.where(is_pending).withColumns(
            {
                "first_batch": batch,
                "source_batch": batch,
                "source_row": F.lit(-1).cast("bigint"),
            }
        )
        if len(pending_ids) > 1:
            insert_only_cols = [
                "first_batch",
                *(c for c in _STAMPS if c not in restamp),
            ]
            backlog_df = spread_by_size(raw_df, raw_df.count(), self.entity.key)
            incoming_df = collapse_batches(
                backlog_df, self.entity.key, "row_batch", insert_only_cols
            )
        base_counts = skipped_counts | dict.fromkeys(pending_ids, 0)
        sizes = None
        if (
            range_counts_df is not None
            and len(pending_ids) == 1
            and not self.table.partitions
        ):
            insert_counts_df = range_counts_df.where(is_pending).withColumn(
                "is_new", F.lit(True)
            )
            sizes = self._ranges.sizes(
                insert_counts_df, "is_new", "row_batch", weight="count"
            )
        self._apply(
            incoming_df,
            raw_df,
            restamp,
            self._admitting(filter_rule, pending_ids),
            base_counts,
            sizes,
        )
        return dict(self.table.note["inserted"])

    def merge(self, source_df: DataFrame, filter_rule: str = ALL_LINES) -> None:
        """Merge source rows from any batches in any order, ignoring stale and duplicate rows."""
        key = self.entity.source_key
        raw_df = source_df.where(
            F.col(key).isNotNull() & self._not_withdrawn(F.col("batch_id"))
        )
        batch_ids = [
            row.batch_id for row in raw_df.select("batch_id").distinct().collect()
        ]
        incoming_df = self._as_published(get_latest_versions(raw_df, key))
        note = self._admitting(filter_rule, batch_ids)
        self._apply(incoming_df, self._as_published(raw_df), (), note)

    def withdraw(self, batch_ids: Collection[int], source_df: DataFrame) -> DataFrame:
        """Roll back the batches and exclude them from future writes.

        A row from one of them reverts to its latest other accepted version in ``source_df``, with
        defaults filled, or is deleted if it has none. Returns the affected keys with their
        ``withdrawn_batch`` and the restored source row.
        """
        source_key = self.entity.source_key
        version = self.table.version
        withdrawn_ids = sorted({*self.table.note.get("withdrawn", []), *batch_ids})
        affected_df = checkpointed(
            self.versions()
            .where(F.col("batch_id").isin(withdrawn_ids))
            .select(source_key, F.col("batch_id").alias("withdrawn_batch"))
        )
        eligible_df = source_df.where(
            self._was_admitted() & ~F.col("batch_id").isin(withdrawn_ids)
        )
        fallback_df = get_latest_versions(
            lookup_by_keys(eligible_df, affected_df, source_key), source_key
        )
        changes_df = checkpointed(affected_df.join(fallback_df, source_key, "left"))
        restored_df = self._ranges.placed(
            self._as_published(fill_defaults(changes_df, self.entity))
        )
        update_cols = [*self.entity.attribute_names, *SOURCE_VERSION]
        ranges = self.table.partitions_of(restored_df)
        empty_df = self.table.read([])
        note = {"withdrawn": withdrawn_ids}
        is_deleted = F.col("source_batch").isNull()
        self._ranges.correct(
            restored_df, update_cols, ranges, empty_df, [], note, version, is_deleted
        )
        return changes_df

    def _not_withdrawn(self, batch_id: Column) -> Column:
        return ~batch_id.isin(self.table.note.get("withdrawn", []))

    def _admitting(self, filter_rule: str, batch_ids: Sequence[int]) -> dict:
        """Return commit metadata that adds the batches to those accepted under ``filter_rule``."""
        batches_by_rule = self.table.note.get("admitted", {})
        accepted_ids = sorted({*batches_by_rule.get(filter_rule, []), *batch_ids})
        return {"admitted": batches_by_rule | {filter_rule: accepted_ids}}

    def _was_admitted(self) -> Column:
        condition = F.lit(False)
        for filter_rule, batch_ids in self.table.note.get("admitted", {}).items():
            condition |= F.col("batch_id").isin(batch_ids) & is_admitted(filter_rule)
        return condition

    def _as_published(self, source_df: DataFrame) -> DataFrame:
        entity = self.entity
        return source_df.select(
            F.col(entity.source_key).cast(entity.key_type).alias(entity.key),
            *(F.col(a.name).cast(a.published_type) for a in entity.attributes),
            *(
                F.col("batch_id").alias(c)
                for c in ("row_batch", "first_batch", "source_batch")
            ),
            *(F.col("copied_at").alias(c) for c in ("row_created", "row_modified")),
            F.col("row_no").alias("source_row"),
        )

    def _matching(self, rows: DataFrame) -> DataFrame:
        return get_matched_rows(self._ranges.near(rows), rows, self.entity.key)

    def _classified(self, incoming_df: DataFrame, raw_df: DataFrame) -> DataFrame:
        """Return incoming rows that are new or newer than the stored row, with an ``is_new`` flag.

        ``raw_df``, the input before deduplication, has the same keys and is cheaper to read. Keys
        that fit in one task are broadcast to avoid sorting the stored rows, which may be the whole
        table. Larger inputs are repartitioned for an explicit shuffle hash join: keys compress so
        well that Spark would otherwise broadcast millions of them.
        """
        if not self.table.partitions:
            return incoming_df.withColumn("is_new", F.lit(True))
        key = self.entity.key
        version = F.struct(*SOURCE_VERSION)
        sizes = self._ranges.sizes(raw_df)
        row_count = sum(size["count"] for size in sizes)
        existing_df = self.table.read(size[KEY_RANGE] for size in sizes)
        if estimate_num_tasks(self.table.spark, row_count) == 1:
            existing_df = get_matched_rows(existing_df, F.broadcast(raw_df), key)
        else:
            existing_df = spread_by_size(existing_df, row_count, key)
            incoming_df = spread_by_size(incoming_df, row_count, key).hint(
                "shuffle_hash"
            )
        return checkpointed(
            incoming_df.join(
                existing_df.select(key, version.alias("stored")), key, "left"
            )
            .withColumn("is_new", F.col("stored").isNull())
            .where(F.col("is_new") | (version > F.col("stored")))
            .drop("stored")
        )

    def _apply(
        self,
        incoming_df: DataFrame,
        raw_df: DataFrame,
        restamp: Sequence[str],
        note: dict,
        base_counts: dict[int, int] | None = None,
        sizes: list[Row] | None = None,
    ) -> None:
        """Write the inserts and updates in ``incoming_df``, which must have one row per key.

        If given, ``base_counts`` is merged with the insert counts per batch and saved in the commit
        metadata. ``sizes``, the row counts per ``is_new``, batch and range, is computed if omitted.
        """
        key, version = self.entity.key, self.table.version
        classified_df = self._classified(incoming_df, raw_df)
        if sizes is None:
            sizes = self._ranges.sizes(classified_df, "is_new", "first_batch")
        insert_sizes = [size[1:] for size in sizes if size.is_new]
        ranged_df = self._ranges.placed(classified_df)
        last_id = self.table.note.get("last_id", 0)
        insert_counts = Counter()
        for batch_id, _, count in insert_sizes:
            insert_counts[batch_id] += count
        note = note | {"last_id": last_id + insert_counts.total()}
        if base_counts is not None:
            note["inserted"] = list((base_counts | dict(insert_counts)).items())
        update_cols = [*self.entity.attribute_names, *restamp, *SOURCE_VERSION]
        group_cols = ["first_batch", KEY_RANGE]
        self._ranges.correct(
            ranged_df.where("NOT is_new"),
            update_cols,
            [size[KEY_RANGE] for size in sizes if not size.is_new],
            number_rows_by_group(
                ranged_df.where("is_new"),
                group_cols,
                insert_sizes,
                key,
                ROW_ID,
                after=last_id,
            ),
            [start for _, start, _ in insert_sizes],
            note,
            based_on=version,
        )
