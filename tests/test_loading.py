"""Tests for entity loading: policies, rejections, surrogate keys, staging, audit and restarts."""

from datetime import date, datetime
from decimal import Decimal
from itertools import islice

import pytest
from pyspark.sql import DataFrame

from tests.comparing import collect_sorted_rows
from tillhouse.entities import CALENDAR, PRODUCTS, SALES, STORES, Batch, Entity
from tillhouse.functions.literals import literal_dataframe
from tillhouse.plans import jobs, loading
from tillhouse.plans.audit import LoadAudit
from tillhouse.plans.loading import EntityLoader
from tillhouse.plans.published import PublishedTable
from tillhouse.plans.warehouse import Warehouse

DAY = date(2021, 4, 1)
KITE = (1, "Kite", "Outdoor", "4.00", "10.00")
DIRTY_SALES = [
    (20, DAY, 2, 1, 1, "T20"),
    (21, DAY, None, 1, 1, "T21"),
    (22, DAY, -1, None, -1, None),
    (23, DAY, 2, -5, 1, "T23"),
    (24, DAY, 2, 1, -1, "  "),
    (25, None, 2, 1, None, "T25"),
    (26, DAY, 0, 1, 0, "T26"),
]
SALES_BATCHES = {
    0: DIRTY_SALES[:4],
    1: [(21, DAY, 2, 1, 5, "mended"), (30, DAY, 2, 1, -1, "T30")],
    2: [DIRTY_SALES[0], DIRTY_SALES[0]],
    3: [],
    4: [(30, None, None, 1, 2, None), (2**20, DAY, 2, 1, 1, "far")],
}


def batch_timestamp(batch_id: int) -> datetime:
    return datetime(2023, 1, 1 + batch_id)


def make_load_input(
    spark, entity: Entity, batches: dict
) -> tuple[DataFrame, list[Batch]]:
    rows = [(batch_id, *row) for batch_id, batch in batches.items() for row in batch]
    source_df = literal_dataframe(
        spark, rows, f"batch_id bigint, {entity.source_schema}"
    )
    return source_df, [
        Batch(batch_id, batch_timestamp(batch_id)) for batch_id in batches
    ]


def load(
    warehouse: Warehouse, entity: Entity, batches: dict, *loader_args
) -> DataFrame:
    EntityLoader(warehouse, entity, *loader_args).run(
        *make_load_input(warehouse.spark, entity, batches)
    )
    return warehouse.published(entity).read()


def snapshot_warehouse(warehouse: Warehouse) -> list[list[tuple]]:
    tables = [warehouse.published(SALES), warehouse.staging(SALES), warehouse.issue_log]
    return [
        *(collect_sorted_rows(table.read()) for table in tables),
        collect_sorted_rows(warehouse.audit.outcomes()),
    ]


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory) -> list[list[tuple]]:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("undisturbed")))
    load(warehouse, SALES, SALES_BATCHES)
    return snapshot_warehouse(warehouse)


def test_incremental_load_overwrites_attributes_and_preserves_surrogate_keys(
    spark, warehouse
):
    first_batch = [
        KITE,
        (2, "Puzzle", "Games", "2.50", "5.25"),
        (3, "Marbles", None, None, None),
    ]
    second_batch = [
        (2, None, "Games", "2.50", "6.00"),
        (0, "Drum", None, "3.00", "8.00"),
    ]
    load(warehouse, PRODUCTS, {1: first_batch})
    products_df = load(
        Warehouse(spark, warehouse.folder), PRODUCTS, {1: first_batch, 2: second_batch}
    )
    assert collect_sorted_rows(products_df) == [
        ("0", 4, "Drum", "n/a", 3, 8, 2, batch_timestamp(2), batch_timestamp(2)),
        ("1", 1, "Kite", "Outdoor", 4, 10, 1, batch_timestamp(1), batch_timestamp(1)),
        (
            "2",
            2,
            None,
            "Games",
            Decimal("2.50"),
            6,
            1,
            batch_timestamp(1),
            batch_timestamp(2),
        ),
        ("3", 3, "Marbles", "n/a", 0, 0, 1, batch_timestamp(1), batch_timestamp(1)),
    ]
    assert collect_sorted_rows(
        warehouse.audit.events(), "batch_id", "status", "inserted", "updated"
    ) == [
        (1, "started", 0, 0),
        (1, "succeeded", 3, 0),
        (2, "started", 0, 0),
        (2, "succeeded", 1, 1),
    ]


@pytest.mark.parametrize(
    ("entity", "rows", "error"),
    [
        (PRODUCTS, [KITE, KITE], "row_key repeated"),
        (PRODUCTS, [KITE, (None, *KITE[1:])], "row_key missing"),
        (PRODUCTS, [KITE, (2, "x" * 51, *KITE[2:])], "product_name too_long"),
        (STORES, [(2, "Harbour Toys", None, "")], "city missing"),
        (
            CALENDAR,
            [(1, DAY, "20x1", None, None, None, None, None)],
            "cal_year not_smallint",
        ),
    ],
)
def test_rejected_batch_is_not_published_and_stays_in_staging(
    warehouse, entity, rows, error
):
    assert load(warehouse, entity, {1: rows}).count() == 0
    assert warehouse.staging(entity).read().count() == len(rows)
    assert collect_sorted_rows(warehouse.audit.outcomes()) == [
        (entity.name, 1, "failed", len(rows), 0, 0, 0, f"{error} in 1 row(s)")
    ]


def test_lenient_policy_logs_invalid_rows_and_loads_them_with_defaults(warehouse):
    fact_df = load(warehouse, SALES, {1: DIRTY_SALES}, loading.LENIENT)
    assert collect_sorted_rows(fact_df, "row_key", *SALES.attribute_names)[1:6] == [
        ("21", DAY, 0, 1, 1, "T21"),
        ("22", DAY, -1, 0, -1, "0"),
        ("23", DAY, 2, -5, 1, "T23"),
        ("24", DAY, 2, 1, -1, "  "),
        ("25", None, 2, 1, 0, "T25"),
    ]
    assert collect_sorted_rows(warehouse.issue_log.read(), "row_key", "issue") == [
        ("21", "Invalid idStore"),
        ("22", "Invalid idStore"),
        ("23", "Invalid idProduct"),
        ("24", "Invalid receipt"),
        ("25", "Possible return or invalid unitsSold"),
    ]
    assert not warehouse.staging(SALES).partitions


def test_quarantine_policy_quarantines_invalid_rows_unchanged(warehouse):
    fact_df = load(warehouse, SALES, {1: DIRTY_SALES}, loading.QUARANTINE)
    quarantined_rows = collect_sorted_rows(
        warehouse.quarantine.read(), "row_key", *SALES.attribute_names
    )
    assert quarantined_rows == [
        (str(key), *values) for key, *values in DIRTY_SALES[1:6]
    ]
    assert collect_sorted_rows(fact_df, "row_key") == [("20",), ("26",)]
    assert collect_sorted_rows(
        warehouse.audit.outcomes(), "inserted", "updated", "flagged"
    ) == [(2, 0, 5)]


def test_strict_policy_logs_passed_and_failed_checks(warehouse):
    complete_rows = [DIRTY_SALES[0], DIRTY_SALES[3]]
    fact_df = load(
        warehouse,
        SALES,
        {1: DIRTY_SALES, 2: [], 3: complete_rows * 2, 4: complete_rows},
        loading.STRICT,
    )
    check_log_df = warehouse.check_log.read()
    assert collect_sorted_rows(
        check_log_df, "log_id", "batch_id", "check_type", "check_result"
    ) == [
        (1, 1, "Records Existence", "Pass"),
        (2, 1, "Field Emptiness Check", "Fail"),
        (3, 2, "Records Existence", "Fail"),
        (4, 4, "Records Existence", "Pass"),
        (5, 4, "Field Emptiness Check", "Pass"),
    ]
    assert collect_sorted_rows(fact_df, "row_key", "row_batch") == [
        ("20", 4),
        ("23", 4),
    ]
    assert warehouse.staging(SALES).partitions == ["1", "3"]


def test_strict_policy_loads_history_in_warehouse_and_standalone_jobs(
    spark, odd_dir, warehouse
):
    jobs.load_warehouse(spark, odd_dir, warehouse.folder, loading.STRICT)
    standalone_df = jobs.load_sales_strict(spark, odd_dir)
    assert collect_sorted_rows(
        warehouse.published(SALES).read()
    ) == collect_sorted_rows(standalone_df)
    assert not standalone_df.where("row_batch = 0").isEmpty()


def test_bulk_load_matches_batch_by_batch_load(warehouse, undisturbed):
    load(warehouse, SALES, SALES_BATCHES, loading.LENIENT, 1)
    assert snapshot_warehouse(warehouse) == undisturbed


def test_upsert_rewrites_only_affected_key_ranges(warehouse):
    load(warehouse, SALES, {1: SALES_BATCHES[4]})
    table = warehouse.published(SALES).table
    affected_paths = table.paths([0])
    unaffected_paths = table.paths([2**20])
    load(warehouse, SALES, {2: SALES_BATCHES[1]})
    assert table.paths([2**20]) == unaffected_paths
    assert table.paths([0]) != affected_paths


def test_load_resumes_after_interruption_at_any_step(
    spark, tmp_path, side_by_side, undisturbed
):
    def assert_resumes(steps_done: int) -> None:
        stopped, restarted = (
            Warehouse(spark, f"{tmp_path}/{steps_done}") for _ in range(2)
        )
        steps = EntityLoader(stopped, SALES).steps(
            *make_load_input(spark, SALES, SALES_BATCHES)
        )
        assert len(list(islice(steps, steps_done))) == steps_done
        assert len(stopped.audit.finished_batches(SALES)) < len(SALES_BATCHES)
        load(restarted, SALES, SALES_BATCHES)
        assert snapshot_warehouse(restarted) == undisturbed

    side_by_side(assert_resumes, range(1, 13))


def test_upsert_failure_is_audited_and_raised_without_data_loss(
    warehouse, undisturbed, monkeypatch
):
    def raise_storage_error(*_args):
        raise OSError("storage is away")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(PublishedTable, "upsert", raise_storage_error)
        load(warehouse, SALES, SALES_BATCHES)
    events = collect_sorted_rows(
        warehouse.audit.events(), "batch_id", "status", "error"
    )
    assert (0, "interrupted", "storage is away") in events
    assert warehouse.staging(SALES).partitions == ["0", "1", "2", "4"]

    load(warehouse, SALES, SALES_BATCHES)
    assert snapshot_warehouse(warehouse) == undisturbed


def test_retry_records_correct_counts_when_audit_write_fails_after_staging_cleanup(
    warehouse, undisturbed, monkeypatch
):
    original_record = LoadAudit.record

    def fail_on_success_event(audit, entity, batch_id, status, **details):
        if (batch_id, status) == (1, "succeeded"):
            raise OSError("storage is away")
        original_record(audit, entity, batch_id, status, **details)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(LoadAudit, "record", fail_on_success_event)
        load(warehouse, SALES, SALES_BATCHES)
    load(warehouse, SALES, SALES_BATCHES)
    assert snapshot_warehouse(warehouse) == undisturbed


def test_clear_staging_removes_one_or_all_rejected_batches(spark, warehouse):
    load(warehouse, PRODUCTS, {1: [KITE, KITE], 2: [KITE, KITE]})
    remaining_df = jobs.clear_staging(spark, warehouse.folder, PRODUCTS, batch_id=1)
    assert collect_sorted_rows(remaining_df, "row_batch") == [(2,), (2,)]
    assert jobs.clear_staging(spark, warehouse.folder, PRODUCTS).isEmpty()


def test_reset_entity_allows_full_reload_without_affecting_other_entities(
    spark, warehouse, undisturbed
):
    load(warehouse, PRODUCTS, {1: [KITE]})
    load(warehouse, SALES, {1: DIRTY_SALES})
    for _ in range(2):
        assert jobs.reset_entity(spark, warehouse.folder, SALES).isEmpty()
    assert warehouse.products.count() == 1
    load(warehouse, SALES, SALES_BATCHES)
    assert snapshot_warehouse(warehouse)[:3] == undisturbed[:3]
