"""Partition sizes and the data shuffled per change stay small as the tables grow."""

import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import (
    assert_table_equal,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import write_source
from tillhouse.catalog import JOBS
from tillhouse.entities import FIRST_BATCH, SALES, Batch
from tillhouse.functions.literals import literal_dataframe
from tillhouse.operators import large_groups
from tillhouse.operators.numbering import number_rows_by_group
from tillhouse.operators.staging import to_published_schema, to_staging_schema
from tillhouse.operators.validation import (
    compute_validation_counts,
    collect_validation_results,
)
from tillhouse.plain_sql import plain_sql
from tillhouse.plans import monthly, published
from tillhouse.quality.batches import count_unpublished_versions
from tillhouse.reports.periods import sales_report
from tillhouse.sources import ranged
from tillhouse.sources.copies import Source

NUM_LINES = 12_000
NUM_TASKS = 24
DAYS = [date(2021, 3, 1) + timedelta(days) for days in range(61)]
COPIED_AT = datetime(2023, 2, 1)


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> Source:
    date_formats = ("%Y", "%m", "%B", "%Y-%m", "%V", "%G-%V")
    folder = write_source(
        tmp_path_factory.mktemp("shop"),
        receipt_lines=[
            (n, DAYS[n % 61], n % 3, n % 1_000, 1, "R") for n in range(NUM_LINES)
        ],
        calendar_days=[
            (n, day, *map(day.strftime, date_formats)) for n, day in enumerate(DAYS)
        ],
        products=[
            (n, "Kite", f"kind {n % 7}", Decimal(1), Decimal(n)) for n in range(990)
        ],
    )
    return Source(spark, folder)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, configure):
    """Shrink tasks and key ranges so a few rows fill them, and set too few shuffle partitions."""
    monkeypatch.setattr(
        large_groups, "ROWS_PER_TASK", NUM_LINES // NUM_TASKS, raising=False
    )
    monkeypatch.setattr(ranged, "NARROWEST_BITS", 9)
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def writes(monkeypatch) -> list[tuple[str, str, str | None]]:
    """Record the path, physical plan and partition column of every Parquet write."""
    calls = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, path: str, **options) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        calls.append((path, plan, options.get("partitionBy")))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return calls


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    ("limit", "shuffles_months"), [(3, False), (1, True), (0, True)]
)
def test_month_partitions_are_shuffled_only_if_stale_ids_exceed_broadcast_limit(
    spark, shop, warehouse, configure, monkeypatch, writes, limit, shuffles_months
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(monthly, "MAX_BROADCAST_NUMBERS", limit, raising=False)
    fact = monthly.MonthlyFact(warehouse)
    fact.start_from(shop.sales.where("sale_id < 61"))
    batch = [(n, 1, COPIED_AT, n, DAYS[-1], 1, 1, 10, "R") for n in (0, 1, 60, 99)]
    fact.merge(literal_dataframe(spark, batch, SALES.batch_schema))

    plan = [plan for path, plan, _ in writes if "/sales_by_month/" in path][-1]
    assert plan.index("Union") < plan.index("Exchange")
    assert bool(re.search(r"hashpartitioning\(sale_id", plan)) == shuffles_months
    assert collect_sorted_rows(fact.log.read()) == [
        (1, "2021-03", 0, 0, 0, 2, 29, 29),
        (1, "2021-04", 1, 1, 2, 0, 33, 69),
    ]


def test_units_by_period_aggregates_in_small_tasks(spark, shop):
    report = JOBS["units_by_period"](spark, shop.folder)
    assert max_partition_share(report) < 2 / NUM_TASKS
    assert_table_equal(report, run_sql(plain_sql()["units_by_period"], shop.folder))


def test_updates_and_rollback_shuffle_each_side_once(
    spark, shop, warehouse, configure, writes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    fact = warehouse.published(SALES)
    initial_snapshot = shop.first_copy(SALES)
    fact.merge(initial_snapshot)
    before = collect_sorted_rows(fact.read())
    batch = [
        (n, 1, COPIED_AT, n, None, 1, 1, 9, "R") for n in range(0, NUM_LINES, 1_000)
    ]
    fact.merge(literal_dataframe(spark, batch, SALES.batch_schema))
    assert fact.read().where("units_sold = 9 AND sale_date IS NULL").count() == len(
        batch
    )
    fact.withdraw([1], initial_snapshot)

    assert collect_sorted_rows(fact.read()) == before
    (_, update_plan, _), (_, rollback_plan, _) = writes[1:]
    assert "REBALANCE" not in update_plan and "SortMergeJoin" not in update_plan
    assert rollback_plan.count("Exchange") == 2


def test_sales_breakdown_aggregates_products_in_small_tasks(spark, shop):
    report = JOBS["sales_breakdown"](spark, shop.folder)
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*product_id#\d+L, (\d+)\)", get_executed_plan(report)
    )
    assert min(map(int, partition_counts)) >= NUM_TASKS
    assert_table_equal(report, run_sql(plain_sql()["sales_breakdown"], shop.folder))


def test_reconciliation_colocates_adjacent_keys_and_reads_zstd_files(shop, warehouse):
    fact = warehouse.published(SALES)
    latest_df = shop.first_copy(SALES)
    stale_df = latest_df.withColumn(
        "units_sold", F.expr("if(sale_id < 150, 7, units_sold)")
    )
    fact.merge(stale_df.where("sale_id >= 100"))
    lag = count_unpublished_versions(latest_df, warehouse.sales.hint("merge"), SALES)

    assert "hashpartitioning(sale_id" not in get_executed_plan(lag)
    assert collect_sorted_rows(lag) == [(0, NUM_LINES, 100, 50, NUM_LINES - 150)]
    files = Path(warehouse.folder).rglob("*.parquet")
    assert {pq.read_metadata(f).row_group(0).column(0).compression for f in files} == {
        "ZSTD"
    }


def test_prices_are_restated_in_small_tasks(spark, shop):
    report = JOBS["price_restatement"](spark, shop.folder)
    assert max_partition_share(report) < 2 / NUM_TASKS
    assert_table_equal(report, run_sql(plain_sql()["price_restatement"], shop.folder))


def test_initial_snapshot_is_staged_without_sorting_by_batch(spark, shop, writes):
    assert JOBS["load_sales_quarantine"](spark, shop.folder).count() == NUM_LINES
    assert [
        partition_by for path, _, partition_by in writes if "/staging_sales/" in path
    ] == [None]


def test_duplicate_keys_are_counted_exactly_without_grouping_by_key(spark):
    keys = [*range(-130, 130), -(2**63), 2**63 - 1, 2**32, 2**40 + 63]
    duplicate_keys = [-(2**63), -65, -64, -1, 0, 0, 63, 64, 2**63 - 1]
    lines = [
        (0, 0, COPIED_AT, key, None, 1, 1, 1, "R")
        for key in [*keys, *duplicate_keys, None, None]
    ]
    staged = to_staging_schema(
        literal_dataframe(spark, lines, SALES.batch_schema), SALES, [FIRST_BATCH]
    )
    validation_counts = compute_validation_counts(staged.repartition(3), SALES)

    error = "row_key missing in 2 row(s); row_key repeated in 9 row(s)"
    assert collect_validation_results(validation_counts)[0].error == error
    assert "distinct" not in get_executed_plan(validation_counts)


def test_row_numbering_parallelism_scales_with_row_count(shop):
    df = shop.sales.selectExpr("sale_id", "sale_id DIV 100 AS hundred")
    group_sizes = [(bucket, 100) for bucket in range(NUM_LINES // 100)]
    numbered = number_rows_by_group(
        df, ["hundred"], group_sizes, "sale_id", "number", after=7
    )
    assert max_partition_share(numbered) < 2 / NUM_TASKS
    assert collect_sorted_rows(numbered, "sale_id", "number") == [
        (n, n + 8) for n in range(NUM_LINES)
    ]


@pytest.fixture(scope="module")
def backlog(spark, shop, tmp_path_factory) -> Source:
    """Extend `shop` with two overlapping batches of new and updated sales, many of them returns."""
    start_id_by_batch = {1: NUM_LINES // 2, 2: NUM_LINES * 3 // 4}
    folder = write_source(
        tmp_path_factory.mktemp("backlog"),
        receipt_lines=collect_sorted_rows(shop.sales),
        calendar_days=collect_sorted_rows(shop.calendar),
        products=collect_sorted_rows(shop.products),
        stores=[
            (n, f"Shop {n}", f"Town {n % 500}", f"Site {n % 400}") for n in range(1_000)
        ],
        receipt_line_batches=[
            (
                batch * 2 * NUM_LINES + n,
                batch,
                COPIED_AT,
                n,
                DAYS[n % 61],
                n % 997,
                7,
                n % 4 - batch,
                "R",
            )
            for batch, start_id in start_id_by_batch.items()
            for n in range(start_id, start_id + NUM_LINES // 2)
        ],
        load_batches=[(batch, "sales", COPIED_AT) for batch in start_id_by_batch],
    )
    return Source(spark, folder)


@pytest.fixture
def merges(monkeypatch) -> list[tuple[str, float]]:
    """Record the physical plan and largest partition share of each merge into the target table."""
    calls = []
    original_checkpointed = published.checkpointed

    def record_merge(df: DataFrame) -> DataFrame:
        checkpointed_df = original_checkpointed(df)
        calls.append((get_executed_plan(df), max_partition_share(checkpointed_df)))
        return checkpointed_df

    monkeypatch.setattr(published, "checkpointed", record_merge)
    return calls


def assert_merged_in_small_tasks(merges: list[tuple[str, float]]) -> None:
    ((plan, share),) = merges
    assert "Broadcast" not in plan
    assert (
        re.findall(r"hashpartitioning\(row_key#\d+, (\d+)\)", plan)
        == [str(NUM_TASKS)] * 2
    )
    assert share < 2 / NUM_TASKS


def test_large_batch_is_upserted_in_small_tasks(shop, warehouse, merges):
    fact = warehouse.published(SALES)
    next_batch = Batch(1, COPIED_AT)
    fact.merge(shop.first_copy(SALES))
    overrides = {
        "sale_id": F.col("sale_id") + 100,
        "units_sold": F.lit(9),
        "batch_id": F.lit(1),
    }
    updates_df = to_published_schema(
        to_staging_schema(shop.sales.withColumns(overrides), SALES, [next_batch]), SALES
    )

    assert fact.upsert(updates_df, [1]) == {1: 100}
    assert collect_sorted_rows(fact.read().groupBy("units_sold").count()) == [
        (1, 100),
        (9, NUM_LINES),
    ]
    assert_merged_in_small_tasks(merges)


def test_lenient_load_merges_net_backlog_changes_in_small_tasks(spark, backlog, merges):
    fact = JOBS["load_sales_lenient"](spark, backlog.folder).drop("row_id")
    assert_table_equal(
        fact, run_sql(plain_sql()["published_sales_lenient"], backlog.folder)
    )
    assert_merged_in_small_tasks(merges)


def test_audit_counts_are_correct_when_backlog_is_merged_in_small_tasks(
    spark, backlog, merges
):
    audit = JOBS["load_warehouse"](spark, backlog.folder).drop("error")
    assert_table_equal(audit, run_sql(plain_sql()["load_outcomes"], backlog.folder))
    assert_merged_in_small_tasks(merges)


def test_star_report_aggregates_by_store_labels_in_small_tasks(spark, backlog):
    report = JOBS["report_published_star"](spark, backlog.folder)
    assert_table_equal(
        report, run_sql(plain_sql()["report_published_star"], backlog.folder)
    )
    assert max_partition_share(report) < 2 / NUM_TASKS


def test_scheduled_run_merges_due_batches_in_small_tasks(spark, backlog, merges):
    runs = JOBS["run_scheduled_loads"](spark, backlog.folder)
    assert_table_equal(
        runs, run_sql(plain_sql()["run_scheduled_loads"], backlog.folder)
    )
    assert_merged_in_small_tasks(merges)


@pytest.mark.parametrize(("step", "is_divided"), [(1, False), (1_000, True)])
def test_validation_repartitions_only_sparse_keys(shop, step, is_divided):
    lines = shop.first_copy(SALES).withColumn(
        "sale_id", F.expr(f"nullif(sale_id, 5) * {step}")
    )
    staged = to_staging_schema(
        lines.union(lines.where(f"sale_id < 3 * {step}")), SALES, [FIRST_BATCH]
    )
    validation_counts = compute_validation_counts(staged, SALES)

    error = "row_key missing in 1 row(s); row_key repeated in 3 row(s)"
    assert collect_validation_results(validation_counts)[0].error == error
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*, (\d+)\)", get_executed_plan(validation_counts)
    )
    assert (max(map(int, partition_counts)) > NUM_TASKS / 2) == is_divided


def test_many_flagged_sales_are_joined_to_their_versions_in_small_tasks(
    spark, tmp_path
):
    lines = [(n, DAYS[0], 1, 1, n % 2 - 1, "R") for n in range(NUM_LINES)]
    updates = [
        (n, 1, COPIED_AT, n, DAYS[0], n % 4 - 1, 1, 1, "R")
        for n in range(0, NUM_LINES, 3)
    ]
    load_batches = [(1, "sales", COPIED_AT)]
    folder = write_source(
        tmp_path,
        receipt_lines=lines,
        receipt_line_batches=updates,
        load_batches=load_batches,
    )
    issues = JOBS["sales_issue_resolution"](spark, folder)

    assert_table_equal(issues, run_sql(plain_sql()["sales_issue_resolution"], folder))
    plan = get_executed_plan(issues)
    assert "Broadcast" not in plan and "hashpartitioning(sale_id" not in plan


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory) -> str:
    """Write uneven batches: 1 and 5 each exceed a task, 2-4 fit in one, 5 has a duplicate key."""
    batch_sizes = {1: 900, 2: 200, 3: 0, 4: 300, 5: 700, 6: 100}
    lines = [
        (
            batch * 1_000 + n,
            batch,
            COPIED_AT,
            batch * 50 + n,
            DAYS[0],
            1,
            1,
            n % 9 - batch,
            "R",
        )
        for n in range(900)
        for batch, size in batch_sizes.items()
        if n < size
    ]
    return write_source(
        tmp_path_factory.mktemp("uneven"),
        receipt_lines=[(n, DAYS[0], 1, 1, 1, "R") for n in range(300)],
        receipt_line_batches=[*lines, next(line for line in lines if line[1] == 5)],
        load_batches=[
            (batch, "sales", datetime(2023, 1, 4 * batch)) for batch in batch_sizes
        ],
    )


def get_staged_batch_ids(writes: list[tuple[str, str, str | None]]) -> list[int | None]:
    """Return each sales staging write's batch ID, or None for a partitioned multi-batch write."""
    return [
        None if partition_by else int(path.rpartition("=")[2])
        for path, _, partition_by in writes
        if "/staging_sales/" in path
    ]


def test_batches_are_staged_together_only_if_they_fit_in_one_task(
    spark, uneven_dir, writes
):
    audit = JOBS["load_warehouse"](spark, uneven_dir).drop("error")
    assert_table_equal(audit, run_sql(plain_sql()["load_outcomes"], uneven_dir))
    assert get_staged_batch_ids(writes) == [0, 1, None, 5, 6]


def test_scheduled_runs_stage_large_batches_without_sorting(spark, uneven_dir, writes):
    runs = JOBS["run_scheduled_loads"](spark, uneven_dir)
    assert_table_equal(runs, run_sql(plain_sql()["run_scheduled_loads"], uneven_dir))
    assert get_staged_batch_ids(writes) == [0, 1, None, 5, 6]


def test_small_scheduled_batch_matches_existing_sales_with_broadcast_semi_join(
    spark, shop, tmp_path, configure, merges
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    updates = [
        (n, 1, COPIED_AT, n, DAYS[0], 1, 1, 9, "R")
        for n in range(0, NUM_LINES + 500, 50)
    ]
    folder = write_source(
        tmp_path,
        receipt_lines=collect_sorted_rows(shop.sales),
        receipt_line_batches=updates,
        load_batches=[(1, "sales", COPIED_AT)],
    )
    runs = JOBS["run_scheduled_loads"](spark, folder)

    assert_table_equal(runs, run_sql(plain_sql()["run_scheduled_loads"], folder))
    ((plan, _),) = merges
    assert re.findall(r"(\w+Join) .*LeftSemi", plan) == ["BroadcastHashJoin"]
