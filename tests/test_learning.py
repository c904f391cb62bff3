"""Models beat their baselines on held-out data, avoid data leakage, and handle edge cases."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows, run_sql, run_sql_as_tuples
from tests.tables import write_source
from tillhouse.functions.literals import literal_dataframe
from tillhouse.learning import (
    assortment,
    categories,
    elasticity,
    forecast,
    jobs,
    segments,
)
from tillhouse.sources.copies import Source

PURCHASES_SQL = """
    WITH purchases AS (
        FROM receipt_lines JOIN stores USING (store_id) JOIN products USING (product_id)
        WHERE units_sold > 0
    )"""


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def sample(spark, sample_dir) -> Source:
    return Source(spark, sample_dir)


def test_forecasts_include_exact_actuals_and_baselines(spark, folder):
    expected_sql = f"""{PURCHASES_SQL}
        SELECT store_id, monday::DATE,
            coalesce(sum(units_sold) FILTER (date_trunc('week', sale_date) = monday), 0),
            sum(if(sale_date BETWEEN '2022-09-05' AND '2022-10-30', units_sold, 0)) / 8
        FROM purchases, range(DATE '2022-10-31', DATE '2022-12-26', INTERVAL 7 DAY) weeks (monday)
        GROUP BY ALL HAVING bool_or(sale_date BETWEEN '2021-01-04' AND '2022-10-30') ORDER BY ALL"""
    actual = collect_sorted_rows(jobs.forecast_weekly_units(spark, folder))
    assert [row[:4] for row in actual] == run_sql_as_tuples(expected_sql, folder)
    assert all(0 <= row[4] < np.inf for row in actual)


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_forecasts_beat_trailing_mean_baseline(spark, request, tables):
    forecasts = jobs.forecast_weekly_units(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    errors = (
        forecasts[["forecast_units", "baseline_units"]]
        .sub(forecasts.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units <= 0.8 * errors.baseline_units


def test_forecasts_ignore_sales_outside_training_window(sample):
    start = date(2021, 1, 4)
    cutoff = date(2022, 10, 31)
    training_sales = sample.sales.where(
        F.col("sale_date").between(start, cutoff - timedelta(1))
    )
    full_result, training_result = (
        collect_sorted_rows(
            forecast.forecast_weekly_units(
                s, sample.stores, sample.products, start, cutoff, 8
            )
        )
        for s in (sample.sales, training_sales)
    )
    assert [row[4] for row in full_result] == pytest.approx(
        [row[4] for row in training_result], rel=1e-12
    )


def test_projected_index_scales_prior_year_by_growth_or_stays_flat():
    assert forecast.project_index({-53: 1.0, -52: 3.0, -1: 2.0}, 2) == {0: 6.0, 1: 2.0}


def test_segments_have_low_inertia_and_report_distance_to_centroid(spark, large_dir):
    category_sales = run_sql(
        f"""{PURCHASES_SQL}
        SELECT store_id, coalesce(lower(rtrim(category, ' ')), 'n/a') AS category,
               sum(units_sold)::BIGINT AS units
        FROM purchases GROUP BY ALL""",
        large_dir,
    ).to_pandas()
    units = category_sales.pivot(
        index="store_id", columns="category", values="units"
    ).fillna(0)
    mixes = units.div(units.sum(axis=1), axis=0)
    actual = (
        jobs.segment_stores(spark, large_dir)
        .toPandas()
        .set_index("store_id")
        .sort_index()
    )
    centroids = mixes.groupby(actual.segment).mean()
    distances = np.linalg.norm(mixes.to_numpy()[:, None] - centroids.to_numpy(), axis=2)

    assert list(actual.units) == list(units.sum(axis=1))
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(actual.segment) == list(distances.argmin(axis=1))
    assert actual.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (actual.distance**2).sum() <= 0.2 * (
        (mixes - mixes.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(
    "shares", [[], [0.5], [0.1, 0.7, 0.9], [0.0, 1e-7, 2e-7, 3e-7, 1.0]]
)
def test_assigns_one_segment_per_distinct_mix_up_to_five(spark, shares):
    stores = [(store, 1, [share, 1 - share]) for store, share in enumerate(shares * 3)]
    mixes = literal_dataframe(
        spark, stores, "store_id bigint, units bigint, mix array<double>"
    )
    actual = [
        segment
        for _, _, segment, _ in collect_sorted_rows(segments.segment_stores(mixes, 5))
    ]
    assert actual == actual[: len(shares)] * 3
    assert set(actual) == set(range(len(shares)))


def test_recommends_expected_number_of_products_new_to_each_store(spark, folder):
    base_sql = f"{PURCHASES_SQL} SELECT store_id, product_id FROM purchases WHERE year(sale_date) "
    train_pairs, test_pairs = (
        set(run_sql_as_tuples(base_sql + year_filter, folder))
        for year_filter in ("< 2022", ">= 2022")
    )
    actual = collect_sorted_rows(jobs.recommend_assortment(spark, folder))
    stores = {store for store, _ in train_pairs}
    assert {row[0] for row in actual} <= stores
    for store in stores:
        candidates = {
            product for _, product in train_pairs if (store, product) not in train_pairs
        }
        store_rows = [row for row in actual if row[0] == store]
        assert [row[1] for row in store_rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row[2] for row in store_rows} & candidates) == len(store_rows)
        assert [row[3] for row in store_rows] == sorted(
            (row[3] for row in store_rows), reverse=True
        )
        assert [row[4] for row in store_rows] == [
            (store, row[2]) in test_pairs for row in store_rows
        ]


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    [(baseline,)] = run_sql_as_tuples(
        f"""{PURCHASES_SQL}, shelves AS (
            SELECT DISTINCT store_id, product_id, year(sale_date) >= 2022 AS later FROM purchases
        ), earlier AS (FROM shelves WHERE NOT later), chosen AS (
            FROM (SELECT DISTINCT store_id FROM earlier)
            CROSS JOIN (SELECT product_id, count(*) AS reach FROM earlier GROUP BY ALL)
            ANTI JOIN earlier USING (store_id, product_id)
            QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY reach DESC, product_id) <= 10
        )
        SELECT count(later) / count(*)
        FROM chosen LEFT JOIN (FROM shelves WHERE later) USING (store_id, product_id)""",
        large_dir,
    )
    assert (
        jobs.recommend_assortment(spark, large_dir).toPandas().sold_later.mean()
        > 3 * baseline
    )


def test_recommendations_use_only_sales_before_cutoff(sample):
    cutoff = date(2022, 1, 1)
    full_result, training_result = (
        assortment.recommend_and_evaluate(
            sales, sample.stores, sample.products, cutoff, 10
        )
        for sales in (sample.sales, sample.sales.where(F.col("sale_date") < cutoff))
    )
    assert collect_sorted_rows(full_result.drop("sold_later")) == collect_sorted_rows(
        training_result.drop("sold_later")
    )


def test_every_unlabelled_or_held_out_product_gets_a_training_label(spark, folder):
    product_labels = run_sql_as_tuples(
        """SELECT product_id, nullif(nullif(lower(rtrim(category, ' ')), ''), 'n/a')
           FROM products ORDER BY ALL""",
        folder,
    )
    actual = collect_sorted_rows(jobs.predict_missing_categories(spark, folder))
    assert [row[:2] for row in actual] == [
        row for row in product_labels if not row[1] or row[0] % 5 == 0
    ]
    assert {row[2] for row in actual} <= {
        label for key, label in product_labels if label and key % 5
    }


def test_held_out_category_accuracy_is_at_least_ninety_percent(spark, large_dir):
    held_out = jobs.predict_missing_categories(spark, large_dir).toPandas().dropna()
    assert (held_out.known_category == held_out.predicted_category).mean() >= 0.9


def test_held_out_labels_do_not_affect_predictions(sample):
    is_held_out = F.col("product_id") % 5 == 0
    masked = F.when(is_held_out, "secret").otherwise(F.col("category"))
    full_result, masked_result = (
        categories.predict_categories(products, sample.sales, is_held_out).drop(
            "known_category"
        )
        for products in (
            sample.products,
            sample.products.withColumn("category", masked),
        )
    )
    assert collect_sorted_rows(full_result) == collect_sorted_rows(masked_result)


@pytest.mark.parametrize("only_label", [None, "plush"])
def test_predictions_are_constant_with_at_most_one_training_label(sample, only_label):
    products = sample.products.withColumn("category", F.lit(only_label).cast("string"))
    actual = categories.predict_categories(
        products, sample.sales.limit(0), F.col("product_id") < 9
    )
    assert set(collect_sorted_rows(actual, "predicted_category")) == {(only_label,)}


def test_recovers_true_elasticities_despite_seasonality(spark):
    first_day = date(2023, 1, 1)
    change_day = date(2023, 1, 31)
    true_elasticities = {"plush": -1.6, "games": -0.3}
    rng = np.random.default_rng(7)
    products, price_changes, sales = [], [], []
    for product in range(300):
        category, price_factor = list(true_elasticities)[product % 2], rng.choice(
            [0.7, 1.0, 1.3]
        )
        products.append((product, category))
        price_changes += [
            (product, None, 10.0),
            (product, change_day, 10.0 * price_factor),
        ]
        base_demand = rng.uniform(20, 200)
        high_season_demand = (
            3 * base_demand * price_factor ** true_elasticities[category]
        )
        sales.append((product, first_day, int(rng.poisson(base_demand))))
        sales.append((product, change_day, int(rng.poisson(high_season_demand))))
    levels = elasticity.aggregate_price_levels(
        literal_dataframe(
            spark, sales, "product_id bigint, sale_date date, units_sold int"
        ),
        literal_dataframe(
            spark,
            price_changes,
            "product_id bigint, day date, unit_price decimal(18,2)",
        ),
        literal_dataframe(spark, products, "product_id bigint, category string"),
    )
    actual = collect_sorted_rows(
        elasticity.estimate_elasticities(levels),
        "category",
        "elasticity",
        "standard_error",
    )
    assert [category for category, *_ in actual] == sorted(true_elasticities)
    for category, estimate, standard_error in actual:
        assert abs(estimate - true_elasticities[category]) < 3 * standard_error < 0.2


def test_elasticity_is_null_when_only_lowest_price_has_sales(spark):
    levels = literal_dataframe(
        spark,
        [("plush", 1, 5, 4, 10), ("plush", 1, 9, 0, 10)],
        "category string, product_id bigint, price double, units double, traffic double",
    )
    assert collect_sorted_rows(elasticity.estimate_elasticities(levels)) == [
        ("plush", 1, 2, 4, None, None)
    ]


def test_finds_optimum_far_outside_initial_search_grid(spark):
    true_elasticities = {"games": -0.5, "plush": -37.3, "puzzles": 612.0}
    levels = [
        (category, product, price, 1_000 * (price / 100) ** exponent, 10)
        for product, (category, exponent) in enumerate(true_elasticities.items())
        for price in (100, 101)
    ]
    schema = (
        "category string, product_id bigint, price double, units double, traffic double"
    )
    actual = elasticity.estimate_elasticities(literal_dataframe(spark, levels, schema))
    assert dict(collect_sorted_rows(actual, "category", "elasticity")) == pytest.approx(
        true_elasticities, abs=0.01
    )


def test_bulk_order_is_not_clipped_in_forecast_or_elasticity(spark, tmp_path):
    price_cut_at = datetime(2022, 10, 1)
    days = [date(2022, 9, 5), date(2022, 10, 24)]
    lines = [(day, 1, product, 1) for day in days for product in (1, 2)] * 100

    def compute_forecast_and_elasticity(bulk_units: int) -> tuple[float, float]:
        source = write_source(
            tmp_path / str(bulk_units),
            stores=[(1, "Hill Toys", "Northport", "Mall")],
            products=[(product, "Kite", "Outdoor", 1, 10) for product in (1, 2)],
            product_batches=[(1, 1, price_cut_at, 1, "Kite", "Outdoor", 1, 5)],
            receipt_lines=[
                (n, *x, "R")
                for n, x in enumerate([*lines, (days[1], 1, 1, bulk_units)])
            ],
        )
        forecast_row = jobs.forecast_weekly_units(spark, source).first()
        return (
            forecast_row.forecast_units,
            jobs.price_elasticity(spark, source).first().elasticity,
        )

    # With the bulk order, half-price product 1 sells 400 of 500 units: 1.6 times its 50% share.
    assert compute_forecast_and_elasticity(0) == pytest.approx((200, 0), abs=0.001)
    assert compute_forecast_and_elasticity(300) == pytest.approx(
        (350, -np.log2(1.6)), abs=0.005
    )


def test_segmentation_raises_if_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segments, "_MAX_PASSES", 0)
    mixes = literal_dataframe(
        spark, [(1, 1, [1.0])], "store_id bigint, units bigint, mix array<double>"
    )
    with pytest.raises(RuntimeError, match="still move"):
        segments.segment_stores(mixes, 5)


def test_elasticities_and_segments_are_finite_on_all_datasets(spark, folder):
    for job in (jobs.price_elasticity, jobs.segment_stores):
        values = [
            v
            for row in job(spark, folder).collect()
            for v in row
            if isinstance(v, float)
        ]
        assert np.isfinite(values).all()
