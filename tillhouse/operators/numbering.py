"""Parallel assignment of gapless sequential ids.

A ``row_number`` over a whole table runs in one task. Both numbering functions here instead number
buckets of rows in parallel and offset each bucket by the row count of the preceding buckets.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import hash_bucket
from tillhouse.functions.literals import literal_dataframe
from tillhouse.operators.large_groups import estimate_num_tasks
from tillhouse.session import checkpointed

MIN_ROWS_PER_PART = 250_000
MAX_BUCKETS = 65_536


def estimate_num_buckets(rows: int, total_rows: int) -> int:
    """Estimate the bucket count for a group of ``rows`` rows out of ``total_rows`` to number."""
    return math.ceil(rows / max(MIN_ROWS_PER_PART, total_rows / MAX_BUCKETS))


def _number_rows_by_bucket(
    rows: DataFrame,
    bucket_keys: Sequence[str],
    sizes: Sequence[tuple],
    key: str,
    name: str,
    after: int,
) -> DataFrame:
    sizes = sorted(sizes)
    *offsets, total_rows = accumulate((size[-1] for size in sizes), initial=0)
    offsets_df = literal_dataframe(
        rows.sparkSession,
        [(*size[:-1], offset) for size, offset in zip(sizes, offsets, strict=False)],
        ", ".join(f"{column} bigint" for column in (*bucket_keys, "_offset")),
    )
    # Put the finest-grained key first so that a write partitioned by it avoids another sort.
    joined = rows.join(F.broadcast(offsets_df), list(bucket_keys))
    window_keys = [*reversed(bucket_keys)]
    if (num_tasks := estimate_num_tasks(rows.sparkSession, total_rows)) > 1:
        # Give each task a contiguous range of whole buckets so its size does not grow with the table.
        task_id = (F.col("_offset") / total_rows * num_tasks).cast("int")
        joined = joined.withColumn("_task", task_id).repartitionById(
            num_tasks, F.col("_task")
        )
        window_keys.append("_task")
    row_number = F.row_number().over(Window.partitionBy(*window_keys).orderBy(key))
    return joined.select(
        *rows.columns, (F.col("_offset") + row_number + after).alias(name)
    )


def number_rows_by_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    group_sizes: Sequence[tuple],
    key: str,
    name: str,
    after: int = 0,
) -> DataFrame:
    """Number ``rows`` from ``after + 1`` in ascending order of the integer ``group_cols``.

    ``group_sizes`` holds each group's key values and row count. A group is split by the hash of the
    unique ``key`` only if it is too large for one task, which requires an extra count. Numbering is
    deterministic, so task retries and reruns produce the same ids.
    """
    total_rows = sum(size[-1] for size in group_sizes)
    splits = [
        (*size[:-1], estimate_num_buckets(size[-1], total_rows)) for size in group_sizes
    ]
    if all(split[-1] <= 1 for split in splits):
        return _number_rows_by_bucket(rows, group_cols, group_sizes, key, name, after)
    schema = ", ".join(f"{column} bigint" for column in (*group_cols, "_parts"))
    bucketed = rows.join(
        F.broadcast(literal_dataframe(rows.sparkSession, splits, schema)),
        list(group_cols),
    )
    bucketed = bucketed.withColumn("_part", hash_bucket(key, F.col("_parts")))
    bucket_keys = [*group_cols, "_part"]
    bucket_sizes = bucketed.groupBy(bucket_keys).count().collect()
    return _number_rows_by_bucket(
        bucketed, bucket_keys, bucket_sizes, key, name, after
    ).select(*rows.columns, name)


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number ``rows`` from 1 in the given order, using a single distributed sort.

    The sorted rows are checkpointed with their positions, because re-evaluating them would
    sample different range bounds.
    """
    sorted_df = checkpointed(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_at"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets_df = literal_dataframe(
        rows.sparkSession,
        [
            (partition_id, start - min_id)
            for (partition_id, min_id, _), start in zip(
                partition_stats, starts, strict=False
            )
        ],
        "_slice int, _shift bigint",
    )
    return sorted_df.join(F.broadcast(offsets_df), "_slice").select(
        *rows.columns, (F.col("_at") + F.col("_shift")).alias(name)
    )
