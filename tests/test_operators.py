"""Tests that distributed operators match their single-task equivalents."""

import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tillhouse.functions.literals import literal_dataframe
from tillhouse.operators import combine, numbering
from tillhouse.operators.components import connected_components
from tillhouse.operators.large_groups import (
    max_of,
    min_of,
    with_preceding_aggregates,
    with_group_aggregates,
    row_count,
    sum_of,
)
from tillhouse.operators.numbering import (
    MAX_BUCKETS,
    number_rows_by_group,
    with_global_row_number,
    estimate_num_buckets,
)
from tillhouse.operators.upsert import (
    build_key_range_filter,
    collapse_batches,
    get_new_rows,
    update_matched_rows,
)


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return skewed data with half the rows in one group, plus null keys and null values.

    Disables AQE partition coalescing so that shuffles keep multiple partitions.
    """
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(0, 3_000, 1, 5).selectExpr(
        "id * 7919 % 3001 AS id",
        "CASE WHEN id % 2 = 0 THEN 4 WHEN id % 3 > 0 THEN id % 11 END AS team",
        "nullif(xxhash64(id) % 5, 2) AS score",
    )


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt to simulate executor loss."""

    def raise_on_first_attempt(_value):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")
        return True

    return df.where(
        F.udf(raise_on_first_attempt, "boolean").asNondeterministic()(df.columns[-1])
    )


@pytest.mark.parametrize("group", [["team"], []])
def test_preceding_aggregates_match_window_functions(skewed, group):
    aggregates = {
        "n": row_count(),
        "s": sum_of("score"),
        "lo": min_of("score"),
        "hi": max_of("score"),
    }
    preceding_window = (
        Window.partitionBy(*group).orderBy(F.desc("id")).rowsBetween(-(2**63), -1)
    )
    expected_df = skewed.select(
        "*",
        F.count("*").over(preceding_window),
        F.coalesce(F.sum("score").over(preceding_window), F.lit(0)),
        F.min("score").over(preceding_window),
        F.max("score").over(preceding_window),
    )
    assert collect_sorted_rows(
        with_preceding_aggregates(skewed, group, [F.desc("id")], **aggregates)
    ) == collect_sorted_rows(expected_df)


def test_group_aggregates_match_window_functions(skewed):
    df = skewed.dropna(subset="team")
    group_window = Window.partitionBy("team")
    actual_df = with_group_aggregates(
        df, ["team"], "id", n=row_count(), lo=min_of("score")
    )
    expected_df = df.select(
        "id", F.count("*").over(group_window), F.min("score").over(group_window)
    )
    assert collect_sorted_rows(actual_df, "id", "n", "lo") == collect_sorted_rows(
        expected_df
    )


def test_hot_key_is_distributed_across_tasks(skewed):
    ranked_df = with_preceding_aggregates(skewed, ["team"], ["id"], n=row_count())
    task_assignments = collect_sorted_rows(
        ranked_df.withColumn("task", F.spark_partition_id()), "team", "task", "n"
    )
    hot_rows_per_task = Counter(task for team, task, _ in task_assignments if team == 4)
    assert len(hot_rows_per_task) >= 3


def test_global_row_numbers_follow_sort_order(skewed):
    keys_df = skewed.select(F.col("id").cast("string"))
    numbered_rows = collect_sorted_rows(
        fail_first_attempt(with_global_row_number(keys_df, ["id"], "number"))
    )
    assert numbered_rows == [
        (key, n) for n, (key,) in enumerate(collect_sorted_rows(keys_df), start=1)
    ]


@pytest.mark.parametrize("rows_per_part", [200, 2_000])
def test_row_numbers_are_consecutive_and_stable_across_retries_and_repartitioning(
    skewed, monkeypatch, rows_per_part
):
    monkeypatch.setattr(numbering, "MIN_ROWS_PER_PART", rows_per_part)
    df = skewed.selectExpr("id", "id % 3 AS batch")
    batch_counts = dict(df.groupBy("batch").count().collect())
    numbered_df, repartitioned_df = (
        number_rows_by_group(
            input_df, ["batch"], [*batch_counts.items()], "id", "number", after=100
        )
        for input_df in (df, df.repartition(3))
    )

    row_numbers, batch_ids = zip(
        *collect_sorted_rows(numbered_df, "number", "batch"), strict=True
    )
    assert row_numbers == tuple(range(101, 3_101))
    assert list(batch_ids) == sorted(batch_ids)
    assert batch_counts == Counter(batch_ids)
    assert collect_sorted_rows(
        fail_first_attempt(repartitioned_df)
    ) == collect_sorted_rows(numbered_df)


def test_bucket_count_is_bounded():
    assert estimate_num_buckets(1, 1) == 1
    assert estimate_num_buckets(10**13, 10**13) == MAX_BUCKETS


def test_upsert_overwrites_with_nulls_and_preserves_unmatched_rows(spark):
    schema = "id bigint, name string, stamp int"
    target_df = literal_dataframe(spark, [(1, "kite", 0), (2, "drum", 0)], schema)
    batch_df = literal_dataframe(spark, [(2, None, 1), (3, "ball", 1)], schema)
    updated_df = update_matched_rows(target_df, batch_df, "id", ["name"])
    assert collect_sorted_rows(updated_df) == [(1, "kite", 0), (2, None, 0)]
    assert collect_sorted_rows(get_new_rows(target_df, batch_df, "id")) == [
        (3, "ball", 1)
    ]


def test_key_range_filter_keeps_batch_keys_and_excludes_largest_gaps(spark):
    keys = [-(2**63), *(4**power for power in range(30)), 2**50 - 1, 2**63 - 1]
    batch_df = literal_dataframe(spark, [(key,) for key in [*keys, None]], "id bigint")
    gap_keys_df = literal_dataframe(
        spark, [(-(2**62),), (2**62,), (3 * 4**28,)], "id bigint"
    )
    filtered_df = batch_df.union(gap_keys_df).where(
        build_key_range_filter(batch_df, "id")
    )
    assert collect_sorted_rows(filtered_df) == [(key,) for key in sorted(keys)]
    assert batch_df.where(build_key_range_filter(batch_df.limit(0), "id")).isEmpty()


def test_collapse_batches_keeps_latest_values_and_earliest_audit_columns(spark):
    versions = [
        (1, 5, "old", 50),
        (1, 9, None, 90),
        (1, 7, "mid", 70),
        (2, 7, "only", 70),
    ]
    batches_df = literal_dataframe(
        spark, versions, "id bigint, batch int, name string, created int"
    )
    assert collect_sorted_rows(
        collapse_batches(batches_df, "id", "batch", ["created"])
    ) == [
        (1, 9, None, 50),
        (2, 7, "only", 70),
    ]


@pytest.mark.parametrize(("keys", "is_broadcast"), [(10, True), (11, False)])
def test_keys_are_broadcast_only_within_threshold(
    spark, monkeypatch, capsys, keys, is_broadcast
):
    monkeypatch.setattr(combine, "MAX_BROADCAST_NUMBERS", 10)
    joined_df = spark.range(100).join(
        combine.broadcast_if_small(spark.range(keys)), "id", "left_semi"
    )
    joined_df.explain(extended=True)
    assert ("strategy=broadcast" in capsys.readouterr().out) == is_broadcast
    assert joined_df.count() == keys


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(-50, 250), 300)
    star_edges = [(1_500, leaf) for leaf in range(1_000, 1_100)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *star_edges,
        *star_edges,
        (2_000, 2_000),
    ]
    components_df = connected_components(
        literal_dataframe(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == [
        *((node, -50) for node in range(-49, 250)),
        *((node, 1_000) for node in [*range(1_001, 1_100), 1_500]),
    ]
