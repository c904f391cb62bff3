"""Exact discrete quantiles per group, without interpolation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.large_groups import (
    with_preceding_aggregates,
    with_group_aggregates,
    sum_of,
)


def exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """For each percentile p, return the smallest value with at least p% of the group at or below it.

    The result has ``group_col``, the group's row ``count`` and an array of ``quantiles``.
    Spark's built-in exact percentile holds a group's values in one task's memory. This counts the
    rows below each distinct value instead, which distributes a large group across many tasks.
    """
    value_counts = df.groupBy(group_col, value_col).agg(F.count("*").alias("equal"))
    cumulative_counts = with_preceding_aggregates(
        value_counts, [group_col], [value_col], below=sum_of("equal")
    )
    quantiles = [
        F.max(F.when(F.col("below") * 100 < F.col("count") * p, F.col(value_col)))
        for p in percentiles
    ]
    return (
        with_group_aggregates(
            cumulative_counts, [group_col], value_col, count=sum_of("equal")
        )
        .groupBy(group_col, "count")
        .agg(F.array(quantiles).alias("quantiles"))
    )
