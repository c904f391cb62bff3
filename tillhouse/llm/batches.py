"""Running array functions over a DataFrame, in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 19

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_ROW = 64
_SIZED_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def text_or_empty(column: str) -> Column:
    """The text, with null as empty and bytes that are no UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The two columns that operators read. Leaving out the rest means that no name can clash."""
    return docs.select(
        F.col(id_column).cast("long").alias(id_column),
        text_or_empty("text").alias("text"),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have the session hand Python 4 MB at a time, unless it has a limit of its own.

    Spark's default suits short rows. With texts, both sides would hold tens of megabytes per task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(4 << 20))


def split_batch(batch: pa.RecordBatch, batch_bytes: int) -> Iterator[pa.RecordBatch]:
    """Slices of about ``batch_bytes``. No row is split, and no slice is empty."""
    sizes = np.full(batch.num_rows, _BYTES_PER_ROW)
    for column in batch.columns:
        if column.type in _SIZED_TYPES:
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
        else:
            sizes += column.nbytes // max(batch.num_rows, 1)
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // batch_bytes, prepend=-1)
    )
    for start, stop in pairwise([*firsts, batch.num_rows]):
        yield batch.slice(start, stop - start)


def map_partitions(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Give ``function`` each partition's batches. It yields columns in the order of ``schema``."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in split_batch(batch, batch_bytes))
        for columns in function(parts):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, schema)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Give ``function`` one batch at a time. It returns columns in the order of ``schema``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterable[Sequence]:
        return map(function, batches)

    each.__name__ = getattr(function, "func", function).__name__
    return map_partitions(rows, each, schema, batch_bytes)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.Table], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Give ``function`` all rows of one key at a time, for keys whose rows have a bounded size.

    It yields columns in the order of ``schema``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(group: pa.Table) -> pa.Table:
        parts = (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in function(group)
        )
        return pa.Table.from_batches(parts, arrow_schema)

    run.__name__ = getattr(function, "func", function).__name__
    return rows.groupBy(key).applyInArrow(run, schema)


def rows_to_columns(rows: Sequence[tuple], width: int) -> list[list]:
    """Rows turned into ``width`` columns, also when there are none."""
    return [[row[column] for row in rows] for column in range(width)]
