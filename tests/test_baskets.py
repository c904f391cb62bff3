"""Test market basket analysis against brute force with packed, unpacked and mixed baskets."""

import random
from collections import Counter
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tillhouse.baskets.contents import Baskets
from tillhouse.baskets.pairs import (
    compute_affinity,
    find_frequent_pairs,
    generate_packed_pairs,
)
from tillhouse.baskets.sets import find_frequent_itemsets
from tillhouse.functions.literals import literal_dataframe

_rng = random.Random(5)
BASKET_CONTENTS = [set(_rng.sample(range(14), _rng.randint(1, 11))) for _ in range(40)]


def create_sales_df(spark, basket_contents: list[set[int]]):
    lines = [
        (str(receipt), product_id)
        for receipt, basket in enumerate(basket_contents)
        for product_id in basket
    ]
    return literal_dataframe(
        spark, lines + lines[::3], "receipt string, product_id bigint"
    ).withColumns(
        {
            "store_id": F.lit(3),
            "sale_date": F.lit(date(2021, 4, 1)),
            "units_sold": F.lit(1),
        }
    )


def brute_force_itemsets(size: int, min_baskets: int) -> dict[tuple, int]:
    counts = Counter(
        itemset
        for basket in BASKET_CONTENTS
        for itemset in combinations(sorted(basket), size)
    )
    return {
        itemset: basket_count
        for itemset, basket_count in counts.items()
        if basket_count >= min_baskets
    }


@pytest.fixture(scope="module", params=[2, 8, 100], ids=["loose", "mixed", "packed"])
def baskets(spark, request) -> Baskets:
    return Baskets.of(
        create_sales_df(spark, BASKET_CONTENTS),
        spark.range(14).toDF("product_id"),
        request.param,
    )


def test_baskets_are_counted_once(baskets):
    assert baskets.total == len(BASKET_CONTENTS)
    assert {
        (product_id,): n for product_id, n in baskets.per_product.collect()
    } == brute_force_itemsets(1, 1)


@pytest.mark.parametrize("min_baskets", [1, 8])
def test_frequent_pairs_match_brute_force(baskets, min_baskets):
    expected = sorted(
        (*pair, count) for pair, count in brute_force_itemsets(2, min_baskets).items()
    )
    assert (
        collect_sorted_rows(find_frequent_pairs(baskets, min_baskets)) == expected != []
    )


def test_frequent_itemsets_of_every_size_match_brute_force(baskets):
    expected = sorted(
        (",".join(map(str, itemset)), size, count)
        for size in range(2, 12)
        for itemset, count in brute_force_itemsets(size, 4).items()
    )
    assert max(size for _, size, _ in expected) >= 5
    assert collect_sorted_rows(find_frequent_itemsets(baskets, 4)) == expected


def test_products_below_min_support_generate_no_pairs(spark):
    basket_contents = [{1, 2, *range(10 * i, 10 * i + 10)} for i in range(1, 6)] + [
        {1, 7},
        {8},
    ]
    baskets = Baskets.of(
        create_sales_df(spark, basket_contents),
        spark.range(60).toDF("product_id"),
        256,
        5,
    )
    assert (
        collect_sorted_rows(generate_packed_pairs(baskets), "product_a", "product_b")
        == [(1, 2)] * 5
    )
    assert baskets.packed.count() == 5
    assert collect_sorted_rows(
        compute_affinity(baskets, 5), "pair_baskets", "baskets_a", "support"
    ) == [(5, 6, 5 / 7)]


def test_oversized_basket_is_counted_without_generating_all_pairs(spark):
    products_df = spark.range(100_000).toDF("product_id")
    basket_contents = [set(range(100_000)), *[{1, 2, 3}] * 9, *[{4, 5}] * 8]
    baskets = Baskets.of(create_sales_df(spark, basket_contents), products_df)
    assert collect_sorted_rows(
        compute_affinity(baskets, 10), "product_a", "product_b", "pair_baskets"
    ) == [
        (1, 2, 10),
        (1, 3, 10),
        (2, 3, 10),
    ]
    assert ("1,2,3", 3, 10) in collect_sorted_rows(find_frequent_itemsets(baskets, 10))
