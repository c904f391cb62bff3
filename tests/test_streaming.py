"""Tests that streaming jobs match batch results regardless of arrival order, restarts or crashes."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import (
    assert_table_equal,
    collect_sorted_rows,
    run_sql,
    run_sql_as_tuples,
)
from tests.odd_tables import generate_edge_case_tables
from tests.tables import write_rows, write_source
from tillhouse.plain_sql import plain_sql
from tillhouse.sources.copies import Source
from tillhouse.sources.files import Folder
from tillhouse.streaming import jobs
from tillhouse.streaming.intake import SalesRouter
from tillhouse.streaming.sales import SalesUpsert

FEEDS = ["receipt_line_batches", "inventory_batches"]
TABLES = generate_edge_case_tables(seed=2)


def write_source_without_feeds(base_dir: Path) -> str:
    return write_source(base_dir / "source", **TABLES | dict.fromkeys(FEEDS))


def write_feed_files(source_dir: str, chunk_index: int) -> None:
    """Write the oldest, middle or newest third of each feed, overlapping with the next third.

    Modification times increase by one year per chunk index, regardless of delivery order.
    """
    for feed in FEEDS:
        rows = sorted(TABLES[feed], key=lambda row: (row[1], row[0]))
        chunk = rows[
            chunk_index * len(rows) // 3 : (chunk_index + 1) * len(rows) // 3 + 20
        ]
        file = Path(source_dir, f"{feed}.parquet", f"{chunk_index}.parquet")
        temp_file = file.with_name("_draft")
        write_rows(temp_file, feed, chunk)
        os.utime(temp_file, (0, datetime(2021 + chunk_index, 1, 1).timestamp()))
        temp_file.rename(file)


def assert_caught_up(spark, job_name: str, source_dir: str, warehouse_dir: str) -> None:
    result_df = getattr(jobs, job_name)(spark, source_dir, warehouse_dir)
    assert_table_equal(result_df, run_sql(plain_sql()[job_name], source_dir))


def test_streams_handle_in_order_late_and_duplicate_rows_across_restarts(
    spark, tmp_path, side_by_side
):
    def assert_matches_batch(job_name: str) -> None:
        source_dir = write_source_without_feeds(tmp_path / job_name)
        for chunk_index in (1, 2, 0):
            write_feed_files(source_dir, chunk_index)
            assert_caught_up(
                spark, job_name, source_dir, f"{tmp_path}/{job_name}/warehouse"
            )

    side_by_side(
        assert_matches_batch,
        [name for name in vars(jobs) if name.startswith("stream_")],
    )


def test_micro_batch_crash_causes_no_data_loss_or_duplicates(
    spark, tmp_path, side_by_side, monkeypatch
):
    original_add_text = Folder.add_text
    planned_crashes = {}

    def add_text_or_crash(folder: Folder, name: str, text: str) -> None:
        crash_point = planned_crashes.pop(folder.path, None)
        if crash_point != "before":
            original_add_text(folder, name, text)
        if crash_point:
            raise OSError("made-up crash")

    def assert_recovers(case: tuple[str, str, str]) -> None:
        job_name, crash_point, table_name = case
        base_dir = tmp_path / f"{crash_point}-{table_name}"
        source_dir = write_source_without_feeds(base_dir)
        warehouse_dir = f"{base_dir}/warehouse"
        write_feed_files(source_dir, 0)
        getattr(jobs, job_name)(spark, source_dir, warehouse_dir)
        write_feed_files(source_dir, 2)
        planned_crashes[f"{warehouse_dir}/{table_name}"] = crash_point
        with pytest.raises(StreamingQueryException, match="made-up"):
            getattr(jobs, job_name)(spark, source_dir, warehouse_dir)
        assert_caught_up(spark, job_name, source_dir, warehouse_dir)

    monkeypatch.setattr(Folder, "add_text", add_text_or_crash)
    side_by_side(
        assert_recovers,
        [
            ("stream_quality_monitor", "after", "sales_quality_windows"),
            ("stream_sales_upsert", "before", "fact_sales"),
            ("stream_daily_turnover", "before", "daily_turnover_sales"),
            ("stream_daily_turnover", "before", "daily_turnover"),
            ("stream_daily_turnover", "after", "daily_turnover"),
            ("stream_stockout_alerts", "after", "stockout_alerts"),
            ("stream_stockout_alerts", "after", "stockout_alerts_latest"),
            ("stream_stock_position", "after", "stock_position_counts"),
            ("stream_stock_position", "after", "stock_position_sold"),
        ],
    )


def test_null_key_rows_are_quarantined_once_across_micro_batches(
    spark, tmp_path, warehouse
):
    source_dir = write_source(tmp_path / "source", receipt_line_batches=None)
    feed_dir = Path(source_dir, "receipt_line_batches.parquet")
    for file_stem in ("first", "again"):
        write_rows(feed_dir / f"{file_stem}.parquet", FEEDS[0], TABLES[FEEDS[0]])
    job = SalesUpsert(Source(spark, source_dir), warehouse)
    query = job.start(bytes_per_trigger=1)
    query.awaitTermination()
    null_key_sql = (
        "SELECT DISTINCT * FROM receipt_line_batches WHERE sale_id IS NULL ORDER BY ALL"
    )
    assert query.lastProgress.batchId == 1
    assert (
        collect_sorted_rows(job.quarantine.read())
        == run_sql_as_tuples(null_key_sql, source_dir)
        != []
    )


def test_running_stream_routes_new_rows_to_staging_and_quarantine(
    spark, tmp_path, warehouse
):
    source_dir = write_source_without_feeds(tmp_path)
    write_feed_files(source_dir, 0)
    job = SalesRouter(Source(spark, source_dir), warehouse)
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        write_feed_files(source_dir, 1)
        query.processAllAvailable()
        state_metrics = query.recentProgress[0].stateOperators[0].customMetrics
    finally:
        query.stop()

    assert_table_equal(
        job.result(), run_sql(plain_sql()["stream_route_sales"], source_dir)
    )
    assert {path.name for path in Path(job.path).glob("route=*")} == {
        "route=staging",
        "route=quarantine",
    }
    assert any(metric.startswith("rocksdb") for metric in state_metrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
