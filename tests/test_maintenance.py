"""Tests for the tables and files that maintenance jobs write to storage."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.comparing import collect_sorted_rows, run_sql_as_tuples
from tests.tables import write_source
from tillhouse.entities import SALES
from tillhouse.functions.literals import literal_dataframe
from tillhouse.plans import jobs
from tillhouse.plans.monthly import MonthlyFact, monthly_units_summary
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports.jobs import units_store
from tillhouse.streaming.jobs import stream_sales_upsert

MARCH, APRIL, MAY = (date(2021, month, 15) for month in (3, 4, 5))
COPIED_AT = datetime(2023, 2, 1)
INITIAL_SALES = [
    (1, MARCH, 2, 1, 1, "A"),
    (2, APRIL, 2, 1, 2, "B"),
    (3, None, 2, 1, 3, "C"),
]
MOVE_TO_MAY = (1, 5, COPIED_AT, 2, MAY, 2, 1, 7, "B")


def test_merge_moves_sale_between_partitions_without_rewriting_others(spark, warehouse):
    fact = MonthlyFact(warehouse)
    fact.start_from(literal_dataframe(spark, INITIAL_SALES, SALES.source_schema))
    unaffected_mtimes = {
        file: file.stat().st_mtime_ns
        for folder in fact.table.paths(["2021-03", "none"])
        for file in Path(folder).glob("*.parquet")
    }
    for _ in range(2):
        fact.merge(literal_dataframe(spark, [MOVE_TO_MAY], SALES.batch_schema))

    assert fact.table.partitions == ["2021-03", "2021-05", "none"]
    assert {file.as_uri().replace("%3D", "=") for file in unaffected_mtimes} < set(
        fact.table.read().inputFiles()
    )
    assert unaffected_mtimes == {
        file: file.stat().st_mtime_ns for file in unaffected_mtimes
    }
    assert collect_sorted_rows(fact.log.read()) == [
        (5, "2021-04", 0, 0, 0, 1, 0, 0),
        (5, "2021-05", 0, 0, 1, 0, 1, 7),
    ]


def test_merge_rerun_restores_missing_log_entries(spark, warehouse):
    fact = MonthlyFact(warehouse)
    batch_df = literal_dataframe(spark, [MOVE_TO_MAY], SALES.batch_schema)
    fact.merge(batch_df)
    expected_log = collect_sorted_rows(fact.log.read())
    fact.log.reset()
    MonthlyFact(Warehouse(spark, warehouse.folder)).merge(batch_df)
    assert collect_sorted_rows(fact.log.read()) == expected_log


@pytest.fixture
def summary(spark, warehouse):
    units_summary = monthly_units_summary(warehouse)
    units_summary.merge(
        literal_dataframe(
            spark,
            [(0, 0, COPIED_AT, *row) for row in INITIAL_SALES],
            SALES.batch_schema,
        )
    )
    return units_summary


def test_summary_merge_is_incremental_and_idempotent(spark, summary):
    march_paths = summary.table.paths(["2021-03"])
    updates = [MOVE_TO_MAY]
    summary.merge(literal_dataframe(spark, updates, SALES.batch_schema))
    version = summary.table.version
    stale_row = (9, 4, COPIED_AT, 2, APRIL, 2, 1, 99, "B")
    summary.merge(literal_dataframe(spark, [*updates, stale_row], SALES.batch_schema))

    assert collect_sorted_rows(summary.table.read()) == [
        (2, 1, "2021-03", 1, 1),
        (2, 1, "2021-05", 1, 7),
    ]
    assert summary.table.paths(["2021-03"]) == march_paths
    assert summary.table.version == version


@pytest.mark.parametrize("missed", [1, 2])
def test_summary_refresh_applies_missed_changes(spark, summary, missed):
    for batch_id in range(1, missed + 1):
        updated_row = (
            batch_id,
            batch_id,
            COPIED_AT,
            1,
            APRIL,
            2,
            1,
            10 * batch_id,
            "A",
        )
        summary.rows.merge(literal_dataframe(spark, [updated_row], SALES.batch_schema))
    summary.refresh()
    assert collect_sorted_rows(summary.table.read()) == [
        (2, 1, "2021-04", 2, 2 + 10 * missed)
    ]


def test_summary_is_rebuilt_after_base_rows_are_replaced(spark, summary):
    summary.merge(literal_dataframe(spark, [], SALES.batch_schema))
    summary.rows.replace(literal_dataframe(spark, [MOVE_TO_MAY], SALES.batch_schema))
    summary.refresh()
    assert collect_sorted_rows(summary.table.read()) == [(2, 1, "2021-05", 1, 7)]


def test_export_is_partitioned_by_month_and_overwrites_previous_export(
    spark, warehouse, tmp_path
):
    days = [(key, day, *[None] * 6) for key, day in enumerate([MARCH, APRIL])]
    dimensions = {"calendar_days": days, "products": [(1, "Kite", None, None, None)]}
    for run_index, sales in enumerate([INITIAL_SALES, INITIAL_SALES[1:]]):
        source_dir = write_source(
            tmp_path / str(run_index), receipt_lines=sales, **dimensions
        )
        export_df = jobs.export_sales_star(spark, source_dir, warehouse.folder)
    assert collect_sorted_rows(export_df, "sale_id") == [(2,)]
    assert [Path(file).parent.name for file in export_df.inputFiles()] == [
        "sale_month=2021-04"
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse.folder}/sales_star"), "sale_id"
    ) == [(2,)]


def test_merged_parquet_has_no_duplicates_and_one_directory_per_month(
    spark, odd_dir, warehouse
):
    jobs.merge_monthly_partitions(spark, odd_dir, warehouse.folder)
    fact = MonthlyFact(warehouse).table
    table_dir = Path(warehouse.folder, "sales_by_month")
    assert collect_sorted_rows(
        spark.read.parquet(str(table_dir)), *fact.columns
    ) == collect_sorted_rows(fact.read())
    assert len(list(table_dir.rglob("sale_month=*"))) == len(fact.partitions)


def test_resume_keeps_only_failed_batches_in_staging_and_reset_deletes_all_data_files(
    spark, odd_dir, warehouse
):
    outcomes_df = jobs.resume_stopped_load(spark, odd_dir, warehouse.folder)
    staged_df = (
        spark.read.parquet(f"{warehouse.folder}/staging_sales")
        .select("row_batch")
        .distinct()
    )
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(
        outcomes_df.where("status = 'failed'"), "batch_id"
    )
    jobs.reset_entity(spark, warehouse.folder, SALES)
    assert not list(Path(warehouse.folder).rglob("*.parquet"))


def test_replay_rollback_and_streaming_update_reports_and_preserve_surrogate_keys(
    spark, warehouse, tmp_path
):
    lines = [
        (1, 1, MAY, 2, 1, 10, "A"),
        (1, 2, MAY, 2, 1, 900, "x" * 201),
        (2, 2, MAY, 2, 1, 20, "B"),
        (2, 4, MAY, 2, 1, 40, "D"),
        (3, 3, MAY, 2, 1, 30, "C"),
    ]
    source_dir = write_source(
        tmp_path / "source",
        receipt_lines=INITIAL_SALES,
        receipt_line_batches=[
            (n, batch_id, COPIED_AT, *line) for n, (batch_id, *line) in enumerate(lines)
        ],
        load_batches=[(1, "sales", datetime(2023, 1, 9)), (2, "sales", COPIED_AT)],
    )
    expected_ids = [("1", 1), ("2", 2), ("3", 3), ("4", 4)]
    # The rollback skips the row that was never loaded, and the stream does not undo the rollback.
    for job, expected_units, num_sales in [
        (jobs.load_sales_lenient, 1 + 20 + 3 + 40, 4),
        (jobs.replay_rejected_batches, 10 + 20 + 3 + 40, 4),
        (jobs.back_out_sales_batches, 10 + 2 + 3, 3),
        (stream_sales_upsert, 10 + 900 + 30, 3),
    ]:
        job(spark, source_dir, warehouse.folder)
        assert collect_sorted_rows(units_store(spark, warehouse.folder, 2)) == [
            (expected_units,)
        ]
        assert (
            collect_sorted_rows(warehouse.published(SALES).read(), "row_key", "row_id")
            == expected_ids[:num_sales]
        )


def latest_versions_sql(batch_filter: str) -> str:
    return f"""
        SELECT sale_id, sale_date, coalesce(store_id, 0), coalesce(product_id, 0),
               coalesce(units_sold, 0), coalesce(receipt, '0')
        FROM (FROM receipt_lines UNION ALL BY NAME
              FROM receipt_line_batches LEFT JOIN load_batches USING (batch_id)
              WHERE sale_id IS NOT NULL AND {batch_filter})
        QUALIFY row_number() OVER (
            PARTITION BY sale_id ORDER BY batch_id DESC NULLS LAST, row_no DESC) = 1
        ORDER BY sale_id"""


def test_rollback_reverts_batch_changes_in_fact_table(spark, odd_dir, warehouse):
    jobs.back_out_sales_batches(spark, odd_dir, warehouse.folder)
    fact_df = warehouse.sales
    expected_sql = latest_versions_sql(
        "(entity = 'sales' AND month(started_at) = 2) IS NOT TRUE"
    )
    assert collect_sorted_rows(
        fact_df, "sale_id", *SALES.attribute_names
    ) == run_sql_as_tuples(expected_sql, odd_dir)


def test_replay_loads_latest_valid_versions_and_quarantines_invalid_rows(
    spark, odd_dir, warehouse
):
    outcomes_df = jobs.replay_rejected_batches(spark, odd_dir, warehouse.folder)
    fact_df = warehouse.sales
    expected_sql = latest_versions_sql(
        "entity = 'sales' AND coalesce(length(receipt), 0) <= 200"
    )
    assert collect_sorted_rows(
        fact_df, "sale_id", *SALES.attribute_names
    ) == run_sql_as_tuples(expected_sql, odd_dir)

    quarantine_df = jobs.read_table(spark, warehouse.folder, "sales_replay_quarantine")
    invalid_df = outcomes_df.where("outcome IN ('no_key', 'too_long')")
    assert (
        collect_sorted_rows(quarantine_df, *outcomes_df.columns)
        == collect_sorted_rows(invalid_df)
        != []
    )


@pytest.mark.parametrize(
    ("table", "key"), [("stores", "store_key"), ("products", "product_key")]
)
def test_each_rekeyed_sale_matches_exactly_one_dimension_row(
    spark, odd_dir, warehouse, table, key
):
    sales_df = jobs.resolve_dimension_keys(spark, odd_dir, warehouse.folder)
    dimension_df = jobs.read_table(spark, warehouse.folder, f"keyed_{table}")
    assert collect_sorted_rows(dimension_df, key) == [
        (n,) for n in range(dimension_df.count())
    ]
    assert sales_df.join(dimension_df, key).count() == sales_df.count()
