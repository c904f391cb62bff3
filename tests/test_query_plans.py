"""Tests that physical plans use the optimizations that keep jobs fast on large, skewed tables."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from tests.comparing import get_executed_plan
from tillhouse.baskets.contents import get_basket_lines
from tillhouse.catalog import JOBS
from tillhouse.entities import SALES
from tillhouse.learning import categories, forecast, segments
from tillhouse.operators.upsert import classify_changes
from tillhouse.operators.versions import get_latest_versions
from tillhouse.plans import dimensions
from tillhouse.quality import integrity
from tillhouse.reports import estimates, joins, periods, products, receipts
from tillhouse.sources.copies import Source


@pytest.fixture
def sample(spark, sample_dir) -> Source:
    return Source(spark, sample_dir)


@pytest.fixture
def flooded(sample, configure) -> DataFrame:
    """Return skewed sales where a third of the rows share one product ID and one sale ID.

    Disables automatic broadcast joins and lowers the AQE skew thresholds.
    """
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        }
    )
    return sample.sales.repartition(8).selectExpr(
        "if(sale_id % 3 = 0, 7, sale_id) AS sale_id",
        "if(sale_id % 3 = 0, 1, product_id) AS product_id",
        "if(sale_id % 3 = 0, sale_id, store_id) AS store_id",
        "sale_date",
        "units_sold",
        "receipt",
    )


def test_store_report_uses_predicate_pushdown_column_pruning_and_broadcast_joins(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(JOBS["cost_store_month"](spark, sample_dir))
    assert "EqualTo(store_id,2)" in plan
    assert "In(sale_date, [2021-05-01," in plan
    assert (
        "ReadSchema: struct<sale_date:date,store_id:bigint,product_id:bigint>" in plan
    )
    assert plan.count("BroadcastHashJoin") == 2
    assert "hashpartitioning" not in plan


def test_average_turnover_shuffles_once_after_partial_aggregation(spark, sample_dir):
    plan = get_executed_plan(JOBS["average_turnover"](spark, sample_dir))
    assert plan.count("hashpartitioning") == 1
    assert re.search(r"hashpartitioning\(receipt.*\n.*partial_sum", plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample, sample_dir):
    latest_df = get_latest_versions(sample.later_copies(SALES), "sale_id")
    for ranked_df in (latest_df, JOBS["top_products"](spark, sample_dir)):
        assert re.search(r"WindowGroupLimit.*Partial", get_executed_plan(ranked_df))


def test_skew_join_is_used_when_dimension_is_too_large_to_broadcast(sample, flooded):
    for report_df in (
        receipts.turnover_summary(flooded, sample.products),
        periods.sales_report(
            flooded, sample.calendar, sample.products, measures=["turnover"]
        ),
        periods.average_period_turnover(flooded, sample.calendar, sample.products),
        products.margin_breakdown(flooded, sample.stores, sample.products),
        products.top_products(flooded, sample.stores, sample.products),
        integrity.reconcile_units(flooded, sample.calendar, sample.products),
        estimates.build_receipt_sketches(flooded, sample.products),
        joins.of_listed_products(get_basket_lines(flooded), sample.products)
        .groupBy("basket")
        .count(),
        joins.denormalize_sales(flooded, sample.calendar, sample.products),
        classify_changes(sample.sales, flooded, "sale_id", SALES.attribute_names),
    ):
        assert re.search(
            r"\(skew=true\) \[(product|sale)_id", get_executed_plan(report_df)
        )


@pytest.mark.parametrize(
    ("job", "module"),
    [
        ("segment_stores", segments),
        ("forecast_weekly_units", forecast),
        ("predict_missing_categories", categories),
    ],
)
def test_ml_jobs_use_skew_join_on_product_id(
    spark, sample_dir, flooded, monkeypatch, job, module
):
    class SkewJoinDetected(Exception):
        """Raised to stop the job early, since model fitting is irrelevant to this test."""

    def inspect_and_checkpoint(df: DataFrame) -> DataFrame:
        if "(skew=true) [product_id" in get_executed_plan(df):
            raise SkewJoinDetected
        return df.checkpoint()

    monkeypatch.setattr(Source, "sales", flooded)
    monkeypatch.setattr(module, "checkpointed", inspect_and_checkpoint)
    with pytest.raises(SkewJoinDetected):
        JOBS[job](spark, sample_dir)


def test_surrogate_key_lookup_uses_skew_join_on_product_id(sample, flooded):
    star = SimpleNamespace(sales=flooded, rows=sample.rows)
    plans = {}

    def capture_plan(name: str, df: DataFrame) -> DataFrame:
        plans[name] = get_executed_plan(df)
        return df.checkpoint()

    dimensions.rekey_sales(star, SimpleNamespace(save=capture_plan))
    assert "(skew=true) [product_id" in plans["keyed_sales"]
