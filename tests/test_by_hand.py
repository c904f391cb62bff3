"""Test the more complex reports on small inputs with hand-calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparing import collect_sorted_rows
from tests.tables import write_source
from tillhouse.catalog import JOBS

KITE = (1, "Kite", "Outdoor", 4, 10)
STORES = [(store_id, "Toys", "Northport", "Mall") for store_id in (1, 2, 3)]


def december(day: int) -> date:
    return date(2022, 12, day)


def january(day: int) -> datetime:
    return datetime(2023, 1, day, 6)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        JOBS[job](spark, write_source(tmp_path, **tables))
    )


def test_stock_transfers_allocate_largest_surplus_to_largest_shortfall_first(run):
    stores = [
        *STORES,
        (4, "Toys", "NORTHPORT ", "Mall"),
        (5, "Toys", "Southby", "Mall"),
    ]
    stock_by_store = {1: 7, 2: 4, 3: 1, 4: -3, 5: 50}
    sales = [(4, 2, 1), (31, 3, 6), (9, 4, 9), (3, 1, 99)]
    # Stores 1 and 2 have surpluses of 7 and 3 units. Stores 4 and 3 have shortfalls of 9 and 5.
    assert run(
        "stock_transfers",
        stores=stores,
        inventory=[
            (store_id, store_id, 1, units) for store_id, units in stock_by_store.items()
        ],
        receipt_lines=[
            (day, december(day), store_id, 1, units, "R")
            for day, store_id, units in sales
        ],
    ) == [(1, 1, 4, 7), (1, 2, 3, 1), (1, 2, 4, 2)]


def test_stock_movements_compare_against_previous_non_null_count(run):
    sales = [(1, 1, 2), (2, 14, 9), (2, 14, 3), (3, 15, 50)]
    # Going from 10 to 12 with 2 + 3 sold implies 7 delivered. Count-day sales fall in the next period.
    assert run(
        "stock_movements",
        inventory=[(1, 1, 1, 10)],
        load_batches=[(1, "inventory", january(8)), (2, "inventory", january(15))],
        inventory_batches=[
            (1, 1, january(8), 1, 1, 1, None),
            (2, 2, january(15), 1, 1, 1, 12),
        ],
        receipt_line_batches=[
            (row_number, 3, january(20), sale_id, january(day).date(), 1, 1, units, "R")
            for row_number, (sale_id, day, units) in enumerate(sales)
        ],
    ) == [(1, 1, 2, 0, 10, 12, 5, 7)]


def test_return_matches_latest_sale_with_sufficient_quantity(run):
    lines = [
        (1, 1, 5),
        (2, 10, 2),
        (3, 10, 2),
        (4, 12, 1),
        (5, 12, -2),
        (6, 31, -5),
        (7, 31, -6),
    ]
    assert run(
        "match_returns",
        receipt_lines=[
            (sale_id, december(day), 1, 1, units, "R") for sale_id, day, units in lines
        ],
    ) == [(5, 2, 3, 2), (6, 5, 1, 30), (7, 6, None, None)]


def test_new_price_is_effective_from_ingestion_date(run):
    sales = [
        (1, december(31), 1),
        (2, january(9).date(), 2),
        (3, january(10).date(), 3),
    ]
    # January sales are 2 units at 10 and 3 units at 12; the current price is 15.
    assert run(
        "price_restatement",
        products=[KITE],
        product_batches=[
            (1, 1, january(10), *KITE[:4], 12),
            (2, 2, january(20), *KITE[:4], 15),
        ],
        receipt_lines=[
            (sale_id, day, 1, 1, units, "R") for sale_id, day, units in sales
        ],
    ) == [(1, "2022-12", 1, 10, 15, 5), (1, "2023-01", 5, 56, 75, 19)]


def test_abc_class_uses_cumulative_share_of_preceding_products(run):
    units_by_product = {1: 5, 2: 70, 3: 10, 4: 10, 5: 5, 6: -4}
    assert run(
        "product_abc_classes",
        products=[(product_id, "Toy", None, 0, 1) for product_id in range(1, 8)],
        receipt_lines=[
            (product_id, None, 1, product_id, units_sold, "R")
            for product_id, units_sold in units_by_product.items()
        ],
    ) == [
        (1, 5, 4, 0.95, "B"),
        (2, 70, 1, 0.7, "A"),
        (3, 10, 2, 0.8, "A"),
        (4, 10, 3, 0.9, "B"),
        (5, 5, 5, 1.0, "C"),
        (6, -4, 7, 1.0, "C"),
        (7, 0, 6, 1.0, "C"),
    ]


def test_basket_value_percentiles_use_nearest_rank(run):
    lines = [("A", -1), ("B", 2), ("b", 2), (None, 1), ("0", 2), ("C", 9)]
    # The five basket values are -10, 20, 20, 30 and 90; the percentiles fall at ranks 2, 3, 4 and 5.
    assert run(
        "basket_value_percentiles",
        stores=STORES,
        products=[KITE],
        receipt_lines=[
            (n, None, 1, 1, units, receipt) for n, (receipt, units) in enumerate(lines)
        ],
    ) == [(1, 5, 20, 20, 30, 90, 90)]


def test_product_history_adds_versions_only_for_changes_including_reverts(run):
    prices = [(1, 1, 10), (2, 2, 99), (3, 2, Decimal("12.50")), (4, 4, 10)]
    assert run(
        "product_history",
        products=[KITE],
        product_batches=[
            (*row_and_batch_ids, january(9), *KITE[:4], price)
            for *row_and_batch_ids, price in prices
        ],
    ) == [
        (1, 1, *KITE[1:], 0, 2, False),
        (1, 2, *KITE[1:4], Decimal("12.50"), 2, 4, False),
        (1, 3, *KITE[1:], 4, None, True),
    ]
