"""Tests that stored tables commit atomically and delete only files written by the current run."""

from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tillhouse.functions.literals import literal_dataframe
from tillhouse.sources.files import Folder
from tillhouse.sources.stored import StoredTable

SCHEMA = "item string, shelf bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: literal_dataframe(spark, values, SCHEMA)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path), SCHEMA, "shelf")


@pytest.fixture
def table(reopen, rows) -> StoredTable:
    seeded_table = reopen()
    seeded_table.overwrite(
        rows(("kite", 1), ("drum", 2), ("ball", 3)), note={"step": 1}
    )
    return seeded_table


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("*.parquet"))


def test_unwritten_table_reads_as_empty_with_declared_schema(reopen):
    empty_df = reopen().read()
    assert empty_df.dtypes == [("item", "string"), ("shelf", "bigint")]
    assert empty_df.count() == 0


def test_overwrite_partitions_preserves_other_partitions(table, rows):
    unaffected_paths = table.paths([1])
    table.overwrite_partitions(rows(("horn", 2), ("yoyo", 4)), partitions=[2, 3])
    assert collect_sorted_rows(table.read()) == [("horn", 2), ("kite", 1), ("yoyo", 4)]
    assert table.paths([1]) == unaffected_paths


def test_overwrite_can_read_from_same_table(table):
    table.overwrite(table.read().withColumn("item", F.upper("item")))
    assert collect_sorted_rows(table.read([1])) == [("KITE", 1)]


def test_failed_write_leaves_table_unchanged(table, reopen):
    original_rows = collect_sorted_rows(table.read())
    failing_expr = F.when(F.col("shelf") == 3, F.raise_error("disk full")).otherwise(
        "new"
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.overwrite(table.read().withColumn("item", failing_expr), note={"step": 2})
    assert collect_sorted_rows(reopen().read()) == original_rows
    assert reopen().note == {"step": 1}


def test_read_started_before_overwrite_sees_old_snapshot(table, reopen, rows):
    reader = reopen()
    snapshot_df = reader.read()
    table.overwrite(rows(("horn", 1)))
    assert snapshot_df.count() == 3
    assert reader.read().count() == 1


def test_drop_partitions_deletes_files_written_by_current_run(table, tmp_path):
    table.drop_partitions([2])
    assert table.partitions == ["1", "3"]
    assert {path.parent.name for path in list_data_files(tmp_path)} == {
        "shelf=1",
        "shelf=3",
    }


def test_reset_deletes_only_files_written_by_current_run(table, reopen, tmp_path):
    external_file = tmp_path / "write=0-foreign" / "kept.parquet"
    external_file.parent.mkdir()
    external_file.touch()
    reopen().reset()
    assert list_data_files(tmp_path) == {external_file}


def test_append_adds_rows_to_partitions_without_rewriting_files(table, rows, tmp_path):
    original_files = list_data_files(tmp_path)
    table.append(rows(("horn", 1), ("yoyo", 4)))
    assert collect_sorted_rows(table.read([1, 4])) == [
        ("horn", 1),
        ("kite", 1),
        ("yoyo", 4),
    ]
    assert original_files < {
        file for path in table.paths() for file in list_data_files(Path(path))
    }


def test_files_from_earlier_run_are_listed_as_unused_but_not_deleted(
    table, reopen, rows, tmp_path, monkeypatch
):
    earlier_files = list_data_files(tmp_path)
    earlier_paths = table.paths()
    monkeypatch.setattr(SparkContext, "applicationId", "a-later-run")
    reopened_table = reopen()
    reopened_table.overwrite_partitions(rows(("horn", 1)))
    assert reopened_table.unused_paths() == earlier_paths[:1]
    reopened_table.reset()
    assert reopened_table.read().count() == 0
    assert list_data_files(tmp_path) == earlier_files
    assert reopened_table.unused_paths() == [str(Path(earlier_paths[0]).parent)]


def test_schema_mismatch_raises_until_table_is_reset(spark, table, tmp_path):
    widened_table = StoredTable(
        spark, str(tmp_path), f"{SCHEMA}, colour string", "shelf"
    )
    with pytest.raises(ValueError, match="another schema"):
        widened_table.read()
    widened_table.reset()
    assert StoredTable.open(spark, str(tmp_path)).read().columns == [
        "item",
        "shelf",
        "colour",
    ]


def test_write_based_on_stale_version_is_rejected(table, reopen, rows):
    stale_version = table.version
    reopen().drop_partitions([1])
    with pytest.raises(FileExistsError, match="another job"):
        table.append(rows(("horn", 1)), based_on=stale_version)
    assert table.partitions == ["2", "3"]


def test_opening_missing_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable.open(spark, str(tmp_path))


def test_control_file_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "second")
    assert folder.read_text("1.json") == "first"
