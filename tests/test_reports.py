"""Tests for reports on a loaded warehouse, using a dataset small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparing import collect_sorted_rows
from tests.tables import write_source
from tillhouse import cli
from tillhouse.catalog import JOBS
from tillhouse.plans.jobs import load_warehouse
from tillhouse.plans.warehouse import Warehouse
from tillhouse.reports import jobs, periods

DAYS = [
    date(2021, 1, 1),
    date(2021, 4, 1),
    date(2021, 4, 2),
    date(2021, 5, 3),
    date(2022, 4, 1),
]
DATE_FORMATS = ["%Y", "%m", "%B", "%Y-%m", "%V", "%G-%V"]
SOURCE_TABLES = {
    "calendar_days": [
        (int(f"{day:%Y%m%d}"), day, *map(day.strftime, DATE_FORMATS)) for day in DAYS
    ],
    "products": [
        (1, "Kite", "Outdoor", Decimal("4.00"), Decimal("10.00")),
        (2, "Puzzle", "Games", Decimal("2.50"), Decimal("5.25")),
        (3, "Marbles", None, None, None),
    ],
    # The gaps in these IDs would expose an accidental join on the surrogate key.
    "stores": [
        (2, "Harbour Toys", "Northport", "Downtown"),
        (3, "Hill Toys", "Northport", "Residential"),
        (5, "Gate Toys", "Southby", "Airport"),
    ],
    "receipt_lines": [
        (1, DAYS[1], 3, 1, 2, "T1"),
        (2, DAYS[1], 3, 2, 1, "T1"),
        (3, DAYS[2], 3, 2, 4, "T2"),
        (4, DAYS[3], 2, 1, 3, "T3"),
        (5, DAYS[3], 2, 2, 2, "T3"),
        (6, DAYS[4], 3, 1, 1, "T4"),
        (7, DAYS[0], 5, 3, 6, "T5"),
        (8, date(2023, 1, 1), 5, 1, 1, "T6"),
        (9, DAYS[2], 5, 99, 2, "T7"),
    ],
    "inventory": [(1, 2, 1, 12), (2, 2, 2, 0), (3, 3, 1, 7)],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("loaded"))
    load_warehouse(
        spark,
        write_source(tmp_path_factory.mktemp("shop"), **SOURCE_TABLES),
        warehouse_dir,
    )
    return warehouse_dir


def test_month_name_filter_is_case_insensitive(spark, loaded):
    assert collect_sorted_rows(
        jobs.units_store_month(spark, loaded, 3, 2021, "APRIL")
    ) == [(7,)]


def test_store_units_include_orphan_rows_and_are_null_without_sales(spark, loaded):
    assert collect_sorted_rows(jobs.units_store(spark, loaded, 5)) == [(9,)]
    assert collect_sorted_rows(jobs.units_store(spark, loaded, 4)) == [(None,)]


def test_quantity_affects_cost_of_goods_but_not_unit_cost(spark, loaded):
    assert collect_sorted_rows(
        jobs.cost_store_month(spark, loaded, 2, 2021, "may")
    ) == [(Decimal("6.50"),)]
    by_store_df = jobs.sales_breakdown(spark, loaded, by=["store_id"], grains=["month"])
    assert ("2021-05", 2, 17) in collect_sorted_rows(
        by_store_df, "period", "store_id", "goods_cost"
    )


def test_baskets_exclude_unknown_products_but_include_zero_price_products(
    spark, loaded
):
    assert collect_sorted_rows(jobs.average_turnover(spark, loaded)) == [(106.75 / 6,)]
    assert collect_sorted_rows(jobs.basket_metrics(spark, loaded))[0] == (
        "chain",
        None,
        6,
        106.75 / 6,
        20 / 6,
    )


def test_units_report_requires_calendar_match_but_not_product_match(spark, loaded):
    warehouse = Warehouse(spark, loaded)
    by_year_df = periods.sales_report(
        warehouse.sales, warehouse.calendar, grains=["year"], by=[]
    )
    assert collect_sorted_rows(by_year_df) == [
        ("year", "2021", 20),
        ("year", "2022", 1),
    ]


def test_stock_lookup_joins_on_natural_keys(spark, loaded):
    assert collect_sorted_rows(
        jobs.stock_lookup(spark, loaded, "harbour toys", "kite")
    ) == [(1, 2, 1, 12)]


def test_sql_views_compare_names_consistently_with_reports(spark, loaded):
    units_sql = """
        SELECT sum(units_sold) FROM fact_sales JOIN dim_calendar ON sale_date = cal_date
        WHERE store_id = 3 AND cal_year = 2021 AND month_name = 'april'"""
    stock_sql = """
        SELECT store_name, in_stock
        FROM fact_inventory JOIN dim_store USING (store_id) JOIN dim_product USING (product_id)
        WHERE store_name = 'HARBOUR TOYS ' AND product_name = 'kite'"""
    assert collect_sorted_rows(jobs.query(spark, loaded, units_sql)) == [(7,)]
    assert collect_sorted_rows(jobs.query(spark, loaded, stock_sql)) == [
        ("Harbour Toys", 12)
    ]


def test_published_numeric_calendar_labels_are_valid(spark, loaded):
    assert JOBS["calendar_label_faults"](spark, loaded).count() == 0


def test_reconciliation_detects_unloaded_source_changes(spark, loaded, tmp_path):
    renamed_store = (2, "Quay Toys", "Northport", "Downtown")
    new_store = (6, "New Toys", "Southby", "Mall")
    batch_rows = [
        (row_no, 4, datetime(2023, 1, 8), *row)
        for row_no, row in enumerate([renamed_store, new_store])
    ]
    source_dir = write_source(tmp_path, **SOURCE_TABLES, store_batches=batch_rows)
    assert collect_sorted_rows(
        JOBS["reconcile_warehouse"](spark, source_dir, loaded)
    ) == [
        ("calendar", 0, 5, 0, 0, 5),
        ("inventory", 0, 3, 0, 0, 3),
        ("products", 0, 3, 0, 0, 3),
        ("sales", 0, 9, 0, 0, 9),
        ("stores", 0, 2, 0, 0, 2),
        ("stores", 4, 2, 1, 1, 0),
    ]


def test_cli_prints_report(loaded, capsys):
    cli.main(["units_store_month", loaded, "--store-id", "3", "--year", "2022"])
    assert "|1    |" in capsys.readouterr().out


def test_cli_writes_result_to_parquet(spark, loaded, tmp_path):
    output_dir = str(tmp_path / "report")
    cli.main(
        ["sales_breakdown", loaded, "--grains", "year", "--by", "--output", output_dir]
    )
    assert collect_sorted_rows(spark.read.parquet(output_dir), "period", "units") == [
        ("2021", 18),
        ("2022", 1),
    ]


def test_cli_prints_stored_tables_and_audit_log(loaded, capsys):
    cli.main(["read_table", loaded, "dim_store"])
    cli.main(["load_audit", loaded])
    cli.main(["unused_folders", loaded, "dim_store"])
    stdout = capsys.readouterr().out
    assert "Harbour Toys" in stdout
    assert stdout.count("succeeded") == 5


def test_sales_breakdown_groups_by_store_attributes(spark, loaded):
    report_df = jobs.sales_breakdown(spark, loaded, by=["city"], grains=["year"])
    assert collect_sorted_rows(report_df, "period", "city", "units", "turnover") == [
        ("2021", "northport", 12, Decimal("86.75")),
        ("2021", "southby", 6, 0),
        ("2022", "northport", 1, 10),
    ]


def test_cli_fails_on_rejected_batch_after_loading_later_batches(spark, tmp_path):
    now = datetime(2023, 1, 8)
    warehouse_dir = f"{tmp_path}/warehouse"
    batch_rows = [
        (1, 1, now, 6, "New", None, "Mall"),
        (2, 2, now, 7, "Bay", "Southby", "Mall"),
    ]
    batch_metadata = [(batch_id, "stores", now) for batch_id in (1, 2)]
    source_dir = write_source(
        tmp_path / "source", store_batches=batch_rows, load_batches=batch_metadata
    )
    command = ["load_stores", source_dir, "--warehouse-dir", warehouse_dir]
    with pytest.raises(SystemExit, match="stores batch 1"):
        cli.main(command)
    assert collect_sorted_rows(Warehouse(spark, warehouse_dir).stores, "store_id") == [
        (7,)
    ]
    cli.main(command)
    with pytest.raises(FileNotFoundError, match="fact_sales was never loaded"):
        jobs.average_turnover(spark, warehouse_dir)


def test_cli_rejects_unknown_policy(capsys):
    with pytest.raises(SystemExit):
        cli.main(["load_warehouse", "anywhere", "--sales-policy", "careless"])
    assert "careless" in capsys.readouterr().err
