"""Sweep-line algorithms over half-open intervals, for groups no larger than one document."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import RaggedArray, is_run_start


def assign_island_ids(
    df: DataFrame,
    group_cols: Sequence[str],
    start: Column,
    stop: Column,
    output_col: str,
) -> DataFrame:
    """Add an island id shared by intervals that overlap or touch, directly or transitively."""
    window = Window.partitionBy(*group_cols).orderBy("_start", "_stop")
    prev_max_stop = F.max("_stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumns({"_start": start, "_stop": stop})
        .withColumn("_opens", F.col("_start") > prev_max_stop)
        .withColumn(output_col, F.count_if("_opens").over(window))
        .drop("_start", "_stop", "_opens")
    )


def compute_island_ids(
    groups: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """NumPy version of :func:`assign_island_ids`. Needs zero-based groups and 32-bit endpoints."""
    starts = (groups << 33) + starts
    stops = (groups << 33) + stops
    order = np.argsort(starts)
    island_ids = np.zeros(len(order), np.int64)
    island_ids[order[1:]] = np.cumsum(
        starts[order[1:]] > np.maximum.accumulate(stops[order[:-1]])
    )
    return island_ids


def find_covered_ranges(
    groups: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    weights: np.ndarray,
    min_depth: int,
) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    """Find the maximal ranges where a group's interval weights sum to at least ``min_depth``.

    Returns their starts and stops, and the intervals with an endpoint in each, bounds included.
    """
    endpoints = np.concatenate([groups << 32 | starts, groups << 32 | stops])
    order = np.argsort(endpoints)
    endpoints = endpoints[order]
    deltas = np.concatenate([weights, -weights])[order]
    is_new_point = is_run_start(endpoints)
    depth = np.cumsum(deltas)
    point_idx = np.cumsum(is_new_point) - 1
    before = (depth - deltas)[is_new_point][point_idx]
    after = depth[np.roll(is_new_point, -1)][point_idx]
    is_covered = np.maximum(before, after) >= min_depth
    endpoints = endpoints[is_covered] & 0xFFFFFFFF
    is_start = (is_new_point & (before < min_depth))[is_covered]
    members = RaggedArray(
        order[is_covered] % len(groups),
        np.append(np.flatnonzero(is_start), len(is_start)),
    )
    return endpoints[is_start], endpoints[np.roll(is_start, -1)], members
