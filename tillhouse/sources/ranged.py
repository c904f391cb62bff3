"""Stored tables partitioned into equal-width ranges of an integer key."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.functions.keys import hash_bucket
from tillhouse.functions.literals import literal_dataframe
from tillhouse.operators.large_groups import estimate_num_tasks
from tillhouse.operators.upsert import update_matched_rows
from tillhouse.sources.stored import StoredTable

KEY_RANGE = "key_range"
TASK = "_task"

NARROWEST_BITS = 17
MAX_RANGES = 1 << 17

_RANGE_COUNT_THRESHOLD = 256
_MIN_ROWS_PER_RANGE = 4_096


def range_start(key: str, bits: int | None = None) -> Column:
    """Return the lower bound of the key's range of width ``2 ** bits`` (default: minimum width)."""
    return F.col(key).cast("bigint").bitwiseAND(-1 << (bits or NARROWEST_BITS))


def repartition_by_key_range(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Repartition ``rows`` for a row count of ``size``, without splitting minimum-width ranges.

    DataFrames repartitioned with the same ``size`` join on the key and ``TASK`` without another
    shuffle. Ranges are assigned round-robin, with a hashed offset per round so that evenly spaced
    ranges do not cause skew.
    """
    num_tasks = estimate_num_tasks(rows.sparkSession, size)
    range_index = F.shiftright(F.col(key).cast("bigint"), NARROWEST_BITS)
    task_id = F.pmod(
        range_index + F.hash(range_index - F.pmod(range_index, num_tasks)), num_tasks
    ).cast("int")
    return rows.withColumn(TASK, task_id).repartitionById(num_tasks, F.col(TASK))


def _repartition_by_row_count(
    rows: DataFrame, key: str, row_counts: Mapping[int, int]
) -> DataFrame:
    """Like :func:`repartition_by_key_range`, for ranges of any width with known ``row_counts``.

    Ranges are assigned by cumulative row count to give each task an equal share. A range goes to
    the task containing its start offset. Ranges larger than one share are split by key hash.
    """
    *offsets, total_rows = accumulate(row_counts.values(), initial=0)
    num_tasks = estimate_num_tasks(rows.sparkSession, total_rows)
    layout = literal_dataframe(
        rows.sparkSession,
        list(zip(row_counts, row_counts.values(), offsets, strict=True)),
        f"{KEY_RANGE} bigint, _size bigint, _offset bigint",
    )
    range_size = F.col("_size")
    hash_offset = F.when(
        range_size > total_rows / num_tasks, hash_bucket(key, range_size)
    ).otherwise(0)
    task_id = ((F.col("_offset") + hash_offset) / total_rows * num_tasks).cast("int")
    return (
        rows.join(F.broadcast(layout), KEY_RANGE)
        .select(*rows.columns, task_id.alias(TASK))
        .repartitionById(num_tasks, F.col(TASK))
    )


class KeyRanges:
    """Reads and updates a table partitioned by key range.

    The range width is chosen on the first write and stored in the table's metadata. Updating a row
    rewrites only its range, regardless of table size or where the ids start.
    """

    def __init__(self, table: StoredTable, key: str):
        self.table = table
        self._key = key
        self._bits_if_empty = NARROWEST_BITS

    @property
    def _bits(self) -> int:
        return (
            self.table.note["range_bits"]
            if self.table.partitions
            else self._bits_if_empty
        )

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the ``KEY_RANGE`` partition column, the lower bound of each row's range."""
        return rows.withColumn(KEY_RANGE, range_start(self._key, self._bits))

    def near(self, rows: DataFrame) -> DataFrame:
        """Read only the stored ranges that cover the keys in ``rows``."""
        ranges = (
            self.table.partitions_of(self.placed(rows)) if self.table.partitions else []
        )
        return self.table.read(ranges)

    def sizes(self, rows: DataFrame, *by: str, weight: str | None = None) -> list[Row]:
        """Return the row count or sum of ``weight`` as ``count``, per ``by`` columns and range.

        For an empty table, this also selects the smallest width that keeps the number of ranges
        manageable, so that sparse keys do not each get their own partition.
        """
        count_expr = F.sum(weight) if weight else F.count("*")
        while True:
            counts = (
                self.placed(rows).groupBy(*by, KEY_RANGE).agg(count_expr.alias("count"))
            )
            if self.table.partitions or self._bits > 60:
                return counts.collect()
            range_sizes = counts.take(MAX_RANGES + 1)
            target_num_ranges = (
                sum(row["count"] for row in range_sizes) / _MIN_ROWS_PER_RANGE
            )
            if len(range_sizes) <= min(
                max(target_num_ranges, _RANGE_COUNT_THRESHOLD), MAX_RANGES
            ):
                return range_sizes
            self._bits_if_empty += 3

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        if not self.table.partitions:
            self.sizes(rows)
        clustered = self.table.clustered(self.placed(rows), self._key)
        self.table.overwrite(clustered, {"range_bits": self._bits})

    def change(
        self,
        transform: Callable[[DataFrame], DataFrame],
        rewrite_ranges: Iterable[int],
        inserts: DataFrame,
        insert_ranges: Iterable[int],
        note: dict | None = None,
        based_on: int | None = None,
    ) -> None:
        """Apply ``transform`` to ``rewrite_ranges`` and append ``inserts`` in a single commit.

        ``inserts`` must already have the ``KEY_RANGE`` column. Fragmented ``insert_ranges`` are
        compacted; no other files are touched. ``note`` is merged into the table's metadata.
        """
        ranges = {*rewrite_ranges, *self.table.fragmented(insert_ranges)}
        rewritten = self.table.clustered(transform(self.table.read(ranges)), self._key)
        self._store(rewritten, inserts, ranges, note, based_on)

    def correct(
        self,
        updates: DataFrame,
        columns: Sequence[str],
        update_ranges: Iterable[int],
        inserts: DataFrame,
        insert_ranges: Iterable[int],
        note: dict | None = None,
        based_on: int | None = None,
        delete_condition: Column | None = None,
    ) -> None:
        """Like :meth:`change`, but set ``columns`` from ``updates``, whose keys must be unique.

        Each range is joined to its updates in the task that writes it, so it is shuffled only once.
        Rows matching ``delete_condition`` after the update are deleted.
        """
        key = self._key
        ranges = {*update_ranges, *self.table.fragmented(insert_ranges)}
        rows = self.table.read(ranges)
        if ranges:
            target, source = self._dealt_alike(rows, updates, len(ranges))
            rows = update_matched_rows(
                target, source.hint("shuffle_hash"), key, columns, TASK
            ).drop(TASK)
        if delete_condition is not None:
            rows = rows.where(~delete_condition)
        self._store(rows, inserts, ranges, note, based_on)

    def append(self, rows: DataFrame, note: dict | None = None) -> None:
        """Append ``rows`` to their key ranges."""
        ranges = [row[KEY_RANGE] for row in self.sizes(rows)]
        clustered = self.table.clustered(self.placed(rows))
        self.change(lambda df: df, [], clustered, ranges, note)

    def _dealt_alike(
        self, existing: DataFrame, incoming: DataFrame, num_ranges: int
    ) -> list[DataFrame]:
        """Co-partition ``existing`` rows, which span ``num_ranges`` ranges, with ``incoming`` rows.

        At the minimum width, the width is a useful upper bound on rows per range. For wider ranges
        it is not, so the rows are counted.
        """
        join_sides = existing, incoming
        if self._bits <= NARROWEST_BITS:
            return [
                repartition_by_key_range(df, self._key, num_ranges << self._bits)
                for df in join_sides
            ]
        row_counts = dict(sorted(existing.groupBy(KEY_RANGE).count().collect()))
        return [
            _repartition_by_row_count(self.placed(df), self._key, row_counts)
            for df in join_sides
        ]

    def _store(
        self,
        kept: DataFrame,
        inserts: DataFrame,
        overwrite_ranges: set[int],
        note: dict | None,
        based_on: int | None,
    ) -> None:
        note = self.table.note | (note or {}) | {"range_bits": self._bits}
        # A union, even with an empty DataFrame, loses the inserts' sort order and forces a re-sort.
        rows = (
            kept.unionByName(inserts.select(kept.columns))
            if overwrite_ranges
            else inserts
        )
        self.table.append(rows, overwrite_ranges, note, based_on)
