"""Test jobs with exact results against reference SQL on sample, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.comparing import assert_table_equal, collect_sorted_rows, run_sql
from tests.documented import ROOT, assert_has_documented_columns
from tillhouse.catalog import JOBS
from tillhouse.plain_sql import plain_sql

SQL = plain_sql()


def ids_are_dense_by_batch(rows: DataFrame) -> None:
    """Assert that ids run from 1 to n and each batch's inserted rows form a contiguous id range."""
    sorted_rows = collect_sorted_rows(rows, "row_id", "row_created")
    assert [row_id for row_id, _ in sorted_rows] == list(range(1, len(sorted_rows) + 1))
    timestamps = [created_at for _, created_at in sorted_rows]
    assert sum(
        a != b for a, b in zip([None, *timestamps], timestamps, strict=False)
    ) == len(set(timestamps))


def log_ids_rise_with_batches(rows: DataFrame) -> None:
    ids = [log_id for _, log_id in collect_sorted_rows(rows, "batch_id", "log_id")]
    assert ids == list(range(1, len(ids) + 1))


def only_failures_have_errors(rows: DataFrame) -> None:
    for status, error in collect_sorted_rows(rows, "status", "error"):
        assert error if status == "failed" else error is None


# Jobs with one nondeterministic column, mapped to (reference query name, column, validator).
NONDETERMINISTIC_JOBS = {
    "load_products": ("published_products", "row_id", ids_are_dense_by_batch),
    "load_stores": ("published_stores", "row_id", ids_are_dense_by_batch),
    "load_inventory": ("published_inventory", "row_id", ids_are_dense_by_batch),
    "load_sales_lenient": ("published_sales_lenient", "row_id", ids_are_dense_by_batch),
    "load_sales_plain": ("published_sales_plain", "row_id", ids_are_dense_by_batch),
    "load_sales_strict": ("published_sales_strict", "row_id", ids_are_dense_by_batch),
    "load_warehouse": ("load_outcomes", "error", only_failures_have_errors),
    "sales_issue_log": ("logged_issues", "log_id", log_ids_rise_with_batches),
}

# Matches Python UDFs, Cartesian and nested loop joins, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = r"EvalPython|CartesianProduct|BroadcastNestedLoopJoin|Window.*\n.*\n?.*SinglePartition"


def check_plan_scalability(rows: DataFrame) -> DataFrame:
    assert not re.search(
        UNSCALABLE_PLAN_PATTERN, rows._jdf.queryExecution().executedPlan().toString()
    )
    return rows


def assert_equals_its_sql(
    spark: SparkSession, job: str, folder: str, has_rows: bool
) -> None:
    result_df = check_plan_scalability(JOBS[job](spark, folder))
    assert_has_documented_columns(job, result_df)
    query_name = job
    if job in NONDETERMINISTIC_JOBS:
        query_name, nondeterministic_col, validate_column = NONDETERMINISTIC_JOBS[job]
        validate_column(result_df)
        result_df = result_df.drop(nondeterministic_col)
    expected = run_sql(SQL[query_name], folder)
    assert expected.num_rows or not has_rows
    assert_table_equal(result_df, expected)


@pytest.fixture(scope="module")
def guarded_steps(spark):
    """Apply the plan scalability check to every DataFrame that a job writes or checkpoints."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def check_and_write_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        check_plan_scalability(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls,
            "checkpoint",
            lambda rows: original_checkpoint(check_plan_scalability(rows)),
        )
        patch.setattr(DataFrameWriter, "parquet", check_and_write_parquet)
        yield


@pytest.fixture(scope="module")
def comparisons(spark, request, guarded_steps):
    """Run the selected comparisons in a thread pool, as one small Spark job leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for item in selected_tests:
        job = item.callspec.params["job"]
        source_fixture = item.callspec.params["tables"]
        args = (
            spark,
            job,
            request.getfixturevalue(source_fixture),
            source_fixture != "empty_dir",
        )
        futures[job, source_fixture] = pool.submit(assert_equals_its_sql, *args)
    yield futures
    pool.shutdown(cancel_futures=True)


def test_readme_lists_every_job():
    assert JOBS.keys() <= set(re.findall(r"`(\w+)`", (ROOT / "README.md").read_text()))
