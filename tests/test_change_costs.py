"""Small changes rewrite few files, regardless of the starting ID or table size."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparing import assert_table_equal, collect_sorted_rows, run_sql
from tests.tables import write_rows, write_source
from tillhouse.entities import SALES, Batch
from tillhouse.plain_sql import plain_sql
from tillhouse.plans.incremental import CurrentRows
from tillhouse.plans.loading import QUARANTINE, EntityLoader
from tillhouse.sources import ranged, stored
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming import jobs

FIRST_ID = 10**12
NOW = datetime(2023, 2, 1)


def list_table_files(table: StoredTable) -> set[Path]:
    return {file for folder in table.paths() for file in Path(folder).glob("*.parquet")}


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def sales(ids: DataFrame, batch_id: int) -> DataFrame:
    values = {"sale_date": NOW.date(), "store_id": 1, "product_id": 1, "receipt": "R"}
    values |= {
        "units_sold": batch_id,
        "batch_id": batch_id,
        "row_no": 0,
        "copied_at": NOW,
    }
    return ids.toDF("sale_id").withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )


@pytest.mark.parametrize("name", ["fact_sales", "current_sales"])
def test_inserts_rewrite_no_files_and_update_rewrites_one_key_range_at_any_table_size(
    spark, warehouse, monkeypatch, name
):
    monkeypatch.setattr(ranged, "NARROWEST_BITS", 10)

    def load_batch(batch_id: int, start: int, stop: int) -> set[Path]:
        batch = sales(spark.range(FIRST_ID + start, FIRST_ID + stop), batch_id)
        if name == "fact_sales":
            EntityLoader(warehouse, SALES).run(batch, [Batch(batch_id, NOW)])
        else:
            CurrentRows(warehouse, name, SALES).merge(batch)
        return list_table_files(StoredTable.open(spark, f"{warehouse.folder}/{name}"))

    small = load_batch(1, 0, 2_500)
    small_updated = load_batch(2, 1_500, 1_501)
    large = load_batch(3, 2_500, 25_000)
    large_updated = load_batch(4, 20_000, 20_001)
    assert small_updated < large and count_parquet_rows(large) == 25_000
    assert (
        count_parquet_rows(small_updated - small)
        == count_parquet_rows(large_updated - large)
        == 1_024
    )


def test_sparse_keys_use_wider_ranges_to_bound_partition_count(spark, warehouse):
    sparse_ids = spark.range(2_000).select(F.xxhash64("id"))
    fact = warehouse.published(SALES)
    for batch_id in (1, 2):
        fact.merge(sales(sparse_ids, batch_id))
    assert 1 < len(fact.table.partitions) <= 256
    assert collect_sorted_rows(fact.read().groupBy("units_sold").count()) == [
        (2, 2_000)
    ]


@pytest.mark.parametrize("spacing", [1, 10**9])
def test_initial_load_assigns_contiguous_row_ids_despite_quarantined_lines(
    spark, warehouse, monkeypatch, spacing
):
    monkeypatch.setattr(ranged, "NARROWEST_BITS", 8)
    is_invalid = f"sale_id < {600 * spacing} OR sale_id % 7 = 0"
    lines = sales(spark.range(0, 2_000 * spacing, spacing), 1)
    dirty_lines = lines.withColumn("units_sold", F.expr(f"if({is_invalid}, -1, 1)"))
    EntityLoader(warehouse, SALES, QUARANTINE).run(dirty_lines, [Batch(1, NOW)])
    fact = warehouse.published(SALES)
    assert collect_sorted_rows(fact.read(), "row_id") == [
        (row_id,) for row_id in range(1, 1_201)
    ]
    assert 1 < len(fact.table.partitions) <= 256


def test_small_appends_keep_folder_count_bounded(spark, warehouse, monkeypatch):
    monkeypatch.setattr(stored, "MAX_FOLDERS_PER_PARTITION", 2)
    table = warehouse.table("counts", "id bigint, key_range bigint", "key_range")
    for key in range(5):
        ranged.KeyRanges(table, "id").append(spark.range(key, key + 1))
        assert len(table.paths()) <= 2
    assert collect_sorted_rows(table.read(), "id") == [(key,) for key in range(5)]


def test_inventory_update_does_not_rewrite_files_of_other_stores(
    spark, tmp_path, side_by_side
):
    def check_job(name: str) -> None:
        job, folder = f"stream_{name}", tmp_path / name
        sales_rows = [(1, 1, NOW, 1, date(2023, 2, 2), 1, 1, 2, "R")]
        initial_inventory = [(1, 1, 1, 5), (FIRST_ID, 900, 1, 5)]
        source = write_source(
            folder,
            inventory=initial_inventory,
            receipt_line_batches=sales_rows,
            inventory_batches=None,
        )

        def process_batch(inventory_rows: list[tuple]) -> set[Path]:
            input_dir = folder / "inventory_batches.parquet"
            write_rows(
                input_dir / f"{inventory_rows[0][0]}.parquet",
                "inventory_batches",
                inventory_rows,
            )
            result = getattr(jobs, job)(spark, source, f"{folder}/warehouse")
            assert_table_equal(result, run_sql(plain_sql()[job], source))
            tables = [
                t for t in folder.glob(f"warehouse/{name}*") if "changes" not in t.name
            ]
            return {
                f
                for table in tables
                for f in list_table_files(StoredTable.open(spark, str(table)))
            }

        before = process_batch(
            [(n, 1, NOW, *row[:3], 0) for n, row in enumerate(initial_inventory)]
        )
        after = process_batch([(5, 2, NOW, 1, 1, 1, 7)])
        assert {file.parent.name for file in before ^ after} <= {
            "key_range=0",
            "store_block=0",
        }
        assert before & after

    side_by_side(check_job, ["stock_position", "stockout_alerts"])
