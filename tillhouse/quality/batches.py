"""Data quality checks on source batches before they are published."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.functions.numbers import zero_if_null
from tillhouse.functions.sales_rules import first_issue
from tillhouse.operators.combine import union_all
from tillhouse.operators.large_groups import estimate_num_tasks
from tillhouse.operators.staging import cast_numeric_labels, fill_defaults
from tillhouse.operators.upsert import (
    classify_changes,
    build_key_range_filter,
    get_new_rows,
)
from tillhouse.operators.validation import build_column_rules
from tillhouse.operators.versions import first_per_key
from tillhouse.session import checkpointed
from tillhouse.sources.ranged import TASK, repartition_by_key_range


def profile_columns(batch_rows: DataFrame, entity: Entity) -> DataFrame:
    """Compute row, null and exact distinct counts, min, max and max length per batch and column.

    Each column is aggregated separately, which avoids the row expansion caused by multiple
    distinct counts in one query. Parquet is columnar, so the table is still read about once.
    """

    def profile_column(name: str) -> DataFrame:
        value = F.col(name)
        return (
            batch_rows.groupBy("batch_id", name)
            .count()
            .groupBy("batch_id")
            .agg(
                F.lit(name).alias("column_name"),
                F.sum("count").alias("row_count"),
                F.sum(F.when(value.isNull(), F.col("count")).otherwise(0)).alias(
                    "null_count"
                ),
                F.count(value).alias("distinct_count"),
                F.min(value).cast("string").alias("min_value"),
                F.max(value).cast("string").alias("max_value"),
                F.max(F.length(value.cast("string"))).alias("max_length"),
            )
        )

    return union_all(map(profile_column, [entity.source_key, *entity.attribute_names]))


def find_deleted_keys(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Return keys present in an earlier full snapshot but missing from the latest one."""
    key = entity.source_key
    return (
        snapshots.dropna(subset=key)
        .groupBy(key)
        .agg(
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
        .where(F.col("last_batch") < snapshots.agg(F.max("batch_id")).scalar())
        .select(F.col(key).cast("string").alias("row_key"), "first_batch", "last_batch")
    )


def compute_arrival_delays(
    existing: DataFrame, incoming: DataFrame, late_after_days: int = 30
) -> DataFrame:
    """Summarize days from sale date to first ingestion per store, for sales not in ``existing``.

    The median keeps one counter per distinct delay, so its memory use does not depend on a
    store's row count.
    """
    keyed_rows = incoming.dropna(subset="sale_id")
    first_rows = first_per_key(keyed_rows, ["sale_id"], ["copied_at", "row_no"])
    delay = F.datediff(F.to_date("copied_at"), "sale_date")
    return (
        get_new_rows(
            existing.where(build_key_range_filter(incoming, "sale_id")),
            first_rows,
            "sale_id",
        )
        .dropna(subset="sale_date")
        .groupBy(zero_if_null("store_id").alias("store_id"))
        .agg(
            F.count("*").alias("new_sales"),
            F.median(delay).alias("median_delay"),
            F.max(delay).alias("max_delay"),
            F.count_if(delay > late_after_days).alias("late_sales"),
            F.count_if(delay < 0).alias("future_sales"),
        )
    )


def classify_batches(register: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Classify each registered or ingested batch as 'copied', 'empty' or 'unregistered'."""
    batch_stats = batch_rows.groupBy("entity", "batch_id").agg(
        F.count("*").alias("copied_rows"),
        F.min("copied_at").alias("first_copied_at"),
        F.max("copied_at").alias("last_copied_at"),
    )
    state = (
        F.when(F.col("started_at").isNull(), "unregistered")
        .when(F.col("copied_rows").isNull(), "empty")
        .otherwise("copied")
    )
    all_batches = register.join(batch_stats, ["entity", "batch_id"], "full")
    return all_batches.withColumn("state", state).fillna(0)


def summarize_issue_resolution(accepted_rows: DataFrame) -> DataFrame:
    """Count ``flagged`` lines and how many are resolved (``mended``), per batch and issue.

    ``accepted_rows`` holds the rows of accepted sales batches. A sale is resolved if its latest
    version has no issues. Versions are compared only for sales that were ever flagged. If those
    do not fit in one task, both sides are repartitioned by key range instead of broadcasting.
    """
    versions = accepted_rows.select("batch_id", "sale_id", first_issue().alias("issue"))
    flagged_ids = checkpointed(versions.dropna().select("sale_id"))
    join_keys = ["sale_id"]
    if estimate_num_tasks(accepted_rows.sparkSession, flagged_ids.count()) == 1:
        flagged_ids = F.broadcast(flagged_ids.distinct())
    else:
        num_rows = accepted_rows.count()
        join_keys = ["sale_id", TASK]
        versions = repartition_by_key_range(versions, "sale_id", num_rows)
        flagged_ids = (
            repartition_by_key_range(flagged_ids, "sale_id", num_rows)
            .distinct()
            .hint("shuffle_hash")
        )
    latest_issue = F.first("issue").over(
        Window.partitionBy(*join_keys).orderBy(F.desc("batch_id"))
    )
    return (
        # Use an inner join: Spark would push a semi join below the repartition, adding a shuffle.
        versions.join(flagged_ids, join_keys)
        .withColumn("is_mended", latest_issue.isNull())
        .dropna(subset="issue")
        .groupBy("batch_id", "issue")
        .agg(F.count("*").alias("flagged"), F.count_if("is_mended").alias("mended"))
        .withColumn("still_open", F.col("flagged") - F.col("mended"))
    )


def count_unpublished_versions(
    latest: DataFrame, published: DataFrame, entity: Entity, num_rows: int | None = None
) -> DataFrame:
    """Count the keys in ``latest`` that are missing, stale or current in ``published``, per batch.

    Defaults are filled on both sides, so the result does not depend on the load policy. A row
    with a numeric label that cannot be cast never counts as current.

    Both sides are repartitioned by key range, which keeps adjacent rows together and compresses
    better than hash partitioning. Pass an approximate ``num_rows`` to avoid counting ``latest``.
    """
    key, num_rows = entity.source_key, latest.count() if num_rows is None else num_rows
    rules = build_column_rules(entity, key)
    cast_failures = [rule.broken for rule in rules if rule.problem == "not_smallint"]
    marked = latest.withColumn(
        "unconvertible", reduce(or_, cast_failures, F.lit(False))
    )
    target, expected = (
        repartition_by_key_range(fill_defaults(df, entity), key, num_rows)
        for df in (published, cast_numeric_labels(marked, entity))
    )
    is_missing = F.col("outcome") == "new"
    is_current = (F.col("outcome") == "unchanged") & ~F.col("unconvertible")
    return (
        classify_changes(target, expected, key, entity.attribute_names, TASK)
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("source_keys"),
            F.count_if(is_missing).alias("missing_keys"),
            F.count_if(~is_missing & ~is_current).alias("stale_keys"),
            F.count_if(is_current).alias("current_keys"),
        )
    )
