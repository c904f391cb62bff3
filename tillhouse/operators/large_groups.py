"""Skew-resistant window aggregations.

A window processes each group in one task, which fails when a single store, product or receipt has
a large share of the rows. These operators split each group into buckets, aggregate the buckets in
parallel and exchange only one partial aggregate row per bucket.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import hash_bucket
from tillhouse.functions.numbers import zero_if_null
from tillhouse.session import checkpointed, get_shuffle_partitions

ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that supports partial aggregation, with a function to merge two partials."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def row_count() -> MergeableAggregate:
    return sum_of(F.lit(1))


def min_of(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, F.least)


def max_of(value: Column | str) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, F.greatest)


def _aggregate_partials(
    rows: DataFrame, bucket_keys: Sequence[str], folds: dict[str, MergeableAggregate]
) -> DataFrame:
    return rows.groupBy(*bucket_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in folds.items())
    )


def with_group_aggregates(
    rows: DataFrame, group: Sequence[str], salt_by: str, **folds: MergeableAggregate
) -> DataFrame:
    """Add a column for each aggregate in ``folds``, computed over the row's entire group.

    Groups are salted by the hash of ``salt_by``, which should vary within a group. Group
    columns must not be null. ``rows`` is evaluated twice.
    """
    bucket_keys = [*group, "_salt"]
    salted = rows.withColumn(
        "_salt", hash_bucket(salt_by, get_shuffle_partitions(rows.sparkSession))
    )
    group_window = Window.partitionBy(*group)
    aggregates = _aggregate_partials(salted, bucket_keys, folds).withColumns(
        {name: agg.aggregate(name).over(group_window) for name, agg in folds.items()}
    )
    return salted.join(aggregates, bucket_keys).drop("_salt")


def with_preceding_aggregates(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    **folds: MergeableAggregate,
) -> DataFrame:
    """Add a column for each aggregate in ``folds``, computed over the group's preceding rows.

    For a group's first row a sum is 0, and a minimum or maximum is null. Rows are range-partitioned
    by ``group`` and ``order``, so a large group is distributed across many tasks. If ``group`` is
    empty, all rows form one group.
    """
    helper_cols = {"_slice": F.spark_partition_id(), "_everything": F.lit(True)}
    partitioned = checkpointed(
        rows.repartitionByRange(*group, *order).withColumns(helper_cols)
    )
    group = group or ["_everything"]
    bucket_keys = ["_slice", *group]
    frame = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*group).orderBy("_slice").rowsBetween(*frame)
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys).orderBy(*order).rowsBetween(*frame)
    )
    carryover = (
        _aggregate_partials(partitioned, bucket_keys, folds)
        .select(
            F.struct(*bucket_keys).alias("_piece"),
            F.count("*").over(preceding_partitions).alias("_earlier_slices"),
            *(
                agg.aggregate(name).over(preceding_partitions).alias(name)
                for name, agg in folds.items()
            ),
        )
        .where(F.col("_earlier_slices") > 0)
    )
    # Only a partition's first group can start earlier, so at most one row per partition is broadcast.
    joined = partitioned.join(
        F.broadcast(carryover), F.struct(*bucket_keys) == F.col("_piece"), "left"
    )
    return joined.select(
        *rows.columns,
        *(
            agg.combine(
                F.col(name), agg.aggregate(agg.value).over(preceding_rows)
            ).alias(name)
            for name, agg in folds.items()
        ),
    )


def spread_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` across all shuffle partitions before a step with high fan-out.

    Spark sizes tasks by their input, so it would otherwise process a small input in a single task.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def estimate_num_tasks(spark: SparkSession, size: int) -> int:
    """Estimate the task count for ``size`` rows: one if they fit, otherwise at least one per core."""
    if size <= ROWS_PER_TASK:
        return 1
    return max(math.ceil(size / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def spread_by_size(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated row count ``size``.

    Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count,
    so by default the memory each task needs to sort or aggregate grows with the table.
    """
    num_tasks = estimate_num_tasks(rows.sparkSession, size)
    return (
        rows.repartition(num_tasks, *keys) if num_tasks > 1 else rows.repartition(*keys)
    )
