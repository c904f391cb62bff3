"""Approximate results stay within their error bounds of the exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows, run_sql_as_tuples
from tillhouse.reports import estimates, jobs


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_receipt_counts_are_within_five_percent(spark, folder):
    expected = run_sql_as_tuples(
        """
        SELECT category, period, count(*), count(DISTINCT coalesce(receipt, '0'))
        FROM (SELECT coalesce(lower(rtrim(category, ' ')), 'n/a') AS category, receipt,
                     unnest([strftime(sale_date, '%Y-%m'), year(sale_date)::TEXT, 'all']) AS period
              FROM receipt_lines JOIN products USING (product_id) WHERE sale_date IS NOT NULL)
        GROUP BY ALL ORDER BY ALL""",
        folder,
    )
    actual = collect_sorted_rows(jobs.approx_receipt_counts(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected, strict=True):
        assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_basket_quantile_rank_error_is_within_half_a_percent(spark, folder):
    values_by_month = run_sql_as_tuples(
        """
        SELECT sale_month, list(turnover ORDER BY turnover)
        FROM (SELECT strftime(sale_date, '%Y-%m') AS sale_month,
                     coalesce(sum(units_sold * unit_price::DECIMAL(38, 2)), 0) AS turnover
              FROM receipt_lines JOIN products USING (product_id) WHERE sale_date IS NOT NULL
              GROUP BY sale_month, coalesce(receipt, '0'))
        GROUP BY ALL""",
        folder,
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(jobs.approx_basket_quantiles(spark, folder))
    }
    assert len(actual) == 5 * len(values_by_month)
    for month, values in values_by_month:
        for percentile in (25, 50, 75, 90, 99):
            basket_count, estimate = actual[month, percentile]
            min_rank = max(math.floor(basket_count * (percentile - 0.5) / 100), 1)
            max_rank = min(
                math.ceil(basket_count * (percentile + 0.5) / 100), basket_count
            )
            assert basket_count == len(values)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def assert_finds_best_sellers(actual: list[tuple], line_counts: Counter) -> None:
    yearly_counts = Counter()
    for (year, _), count in line_counts.items():
        yearly_counts[year] += count
    required_keys = {
        key
        for key, count in line_counts.items()
        if count * 1_000 >= yearly_counts[key[0]]
    }
    assert required_keys <= {row[:2] for row in actual}
    for year, product, total, estimate in actual:
        assert total == yearly_counts[year]
        assert line_counts[year, product] >= 0.0008 * total
        assert abs(estimate - line_counts[year, product]) <= 0.0002 * total


def test_finds_all_best_sellers(spark, folder):
    lines = run_sql_as_tuples(
        """
        SELECT year(sale_date), product_id FROM receipt_lines
        WHERE units_sold > 0 AND product_id > 0 AND sale_date IS NOT NULL""",
        folder,
    )
    assert_finds_best_sellers(
        collect_sorted_rows(jobs.approx_best_sellers(spark, folder)), Counter(lines)
    )


def test_finds_best_sellers_when_product_cardinality_exceeds_sketch_size(spark):
    sales = spark.range(0, 300_000, 1, 3).select(
        F.expr(
            "CASE WHEN id % 10 = 0 THEN 1 + id DIV 10 % 100 ELSE 1000 + id END AS product_id"
        ),
        F.lit(1).alias("units_sold"),
        F.lit("2021-06-01").cast("date").alias("sale_date"),
    )
    line_counts = Counter(
        (2021, product) for (product,) in sales.select("product_id").collect()
    )
    actual = collect_sorted_rows(estimates.estimate_best_sellers(sales))
    assert len(actual) == 100
    assert_finds_best_sellers(actual, line_counts)
