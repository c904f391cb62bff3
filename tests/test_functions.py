"""Edge-case tests for column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.dates import week_start
from tillhouse.functions.keys import key_range_start
from tillhouse.functions.numbers import amount, ratio
from tillhouse.functions.sales_rules import first_issue, has_empty_field
from tillhouse.functions.text import is_blank, is_longer_than, text_equals, to_smallint


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each input row."""

    def assert_results(schema: str, expression, expected: dict) -> None:
        rows = [key if isinstance(key, tuple) else (key,) for key in expected]
        results = spark.createDataFrame(rows, schema).select(expression).collect()
        assert dict(zip(expected, (row[0] for row in results), strict=True)) == expected

    return assert_results


def test_text_equals_ignores_case_and_trailing_spaces(check):
    expected = {
        "CRÈME  ": True,
        "crème": True,
        " crème": False,
        "creme": False,
        "crème\t": False,
    }
    check("name string", text_equals("name", "Crème "), expected | {None: None})


def test_is_blank_matches_only_null_empty_or_spaces(check):
    expected = {
        None: True,
        "": True,
        "  ": True,
        "\t": False,
        "\N{NO-BREAK SPACE}": False,
    }
    check("text string", is_blank("text"), expected)


def test_length_counts_code_points_and_spaces(check):
    expected = {
        "\N{TEDDY BEAR}" * 2: False,
        "e\N{COMBINING ACUTE ACCENT}e": True,
        "ab ": True,
    }
    check("text string", is_longer_than("text", 2), expected | {None: False})


def test_to_smallint_accepts_spaces_sign_and_ascii_digits(check):
    valid = {"04": 4, " +7 ": 7, "-32768": -32768, "0" * 40 + "1": 1}
    invalid = [
        "",
        " ",
        "+",
        "32768",
        "1.0",
        "1 2",
        "5\n",
        "\t5",
        "\N{FULLWIDTH DIGIT ONE}",
        None,
    ]
    check("label string", to_smallint(F.col("label")), valid | dict.fromkeys(invalid))


def test_weeks_start_on_monday(check):
    monday = date(2020, 12, 28)
    expected = {
        monday: monday,
        date(2021, 1, 3): monday,
        date(1969, 12, 28): date(1969, 12, 22),
    }
    check("day date", week_start("day"), expected)


def test_amounts_are_exact_at_type_limits(check):
    max_price = Decimal("9999999999999999.99")
    expected = {
        (-32768, max_price): -32768 * max_price,
        (None, max_price): 0,
        (3, None): 0,
    }
    check("units smallint, price decimal(18,2)", amount("units", "price"), expected)


def test_ratios_are_not_truncated(check):
    check(
        "a bigint, b bigint",
        ratio(F.col("a"), F.col("b")),
        {(1, 3): 1 / 3, (1, 0): None},
    )


def test_validation_policies_differ_on_zero_and_negative_values(check):
    units_issue = "Possible return or invalid unitsSold"
    check(
        "store_id bigint, product_id bigint, units_sold smallint, receipt string",
        F.struct(first_issue(), has_empty_field()),
        {
            (2, 1, 1, "T"): (None, False),
            (2, 1, 1, "\t"): (None, False),
            (None, 1, 1, "T"): ("Invalid idStore", True),
            (-1, None, -1, None): ("Invalid idStore", True),
            (2, -5, 1, "T"): ("Invalid idProduct", False),
            (2, 1, -1, "  "): ("Invalid receipt", True),
            (2, 1, 1, None): ("Invalid receipt", True),
            (2, 1, -2, "T"): (units_issue, False),
            (2, 1, None, "T"): (units_issue, True),
            (2, 1, 0, "T"): (None, True),
            (0, 1, 1, "T"): (None, True),
        },
    )


def test_key_ranges_widen_with_key_magnitude(check):
    expected = {0: 0, 2**17 - 1: 0, 2**17: 2**17, -1: -(2**17), -(2**63): -(2**63)}
    large_key_cases = {2**40 + 2**34 - 1: 2**40, 2**40 + 2**34: 2**40 + 2**34}
    check("id bigint", key_range_start(F.col("id")), expected | large_key_cases)


def test_key_range_count_is_bounded_for_sparse_keys(spark):
    keys = spark.range(500_000).select(
        F.expr("shiftright(xxhash64(id), int(id % 64))").alias("id")
    )
    assert keys.select(key_range_start(F.col("id"))).distinct().count() < 5_400
