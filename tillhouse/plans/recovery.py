"""Load recovery: resume interrupted loads, roll back bad batches, and replay rejected ones."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import FIRST_BATCH, SALES
from tillhouse.functions.numbers import total
from tillhouse.functions.sales_rules import USABLE_LINES, has_long_receipt
from tillhouse.operators.staging import (
    fill_defaults,
    to_published_schema,
    to_staging_schema,
)
from tillhouse.operators.validation import validate_batches, get_valid_batch_ids
from tillhouse.operators.versions import get_latest_versions
from tillhouse.plans.loading import LENIENT, LOGGED, PUBLISHED, EntityLoader
from tillhouse.plans.published import PublishedTable
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.copies import Source

_INVALID_OUTCOMES = ("no_key", "too_long")
_RECOVERED_OUTCOMES = ("updated", "inserted")


def load_with_interruptions(source: Source, warehouse_dir: str) -> None:
    """Load the sales in three runs, interrupting the first two at worst-case failure points.

    The first stops with a batch logged but not published, the second with a batch published but
    not recorded as finished. The runs share no state other than what is stored in the warehouse.
    """
    stop_conditions = (
        lambda step: step.reached == LOGGED,
        lambda step: step.reached == PUBLISHED and step.is_last,
        lambda step: False,
    )
    for should_stop in stop_conditions:
        loader = EntityLoader(Warehouse(source.spark, warehouse_dir), SALES, LENIENT)
        for step in loader.steps(source.all_copies(SALES), source.batches(SALES)):
            if should_stop(step):
                break


def summarize_finished_batches(warehouse: Warehouse) -> DataFrame:
    """Return each finished sales batch's status, inserted rows and units, and issue log count."""
    fact_totals_df = (
        warehouse.published(SALES)
        .read()
        .groupBy(F.col("row_batch").alias("batch_id"))
        .agg(F.count("*").alias("fact_rows"), total("units_sold").alias("fact_units"))
    )
    log_counts_df = (
        warehouse.issue_log.read()
        .groupBy("batch_id")
        .agg(F.count("*").alias("log_rows"))
    )
    return (
        warehouse.audit.outcomes(SALES)
        .select("batch_id", "status")
        .join(fact_totals_df, "batch_id", "left")
        .join(log_counts_df, "batch_id", "left")
        .fillna(0)
    )


def get_or_create_sales_fact(
    source: Source, warehouse: Warehouse, among: Column | None = None
) -> PublishedTable:
    """Return the sales fact table, building it without validation if it is uninitialized.

    It is built, with defaults filled, from the initial snapshot and any incremental rows that
    match the ``among`` condition, if one is given.
    """
    fact = warehouse.published(SALES)
    if not (
        warehouse.audit.finished_batches(SALES) or fact.has_taken(FIRST_BATCH.batch_id)
    ):
        # Load the snapshot last: it marks the table as initialized and never overwrites newer rows.
        if among is not None:
            fact.merge(fill_defaults(source.later_copies(SALES).where(among), SALES))
        snapshot_df = fill_defaults(
            to_staging_schema(source.first_copy(SALES), SALES, [FIRST_BATCH]), SALES
        )
        fact.upsert(to_published_schema(snapshot_df, SALES), [FIRST_BATCH.batch_id])
    return fact


def roll_back_batches(
    source: Source, warehouse: Warehouse, batch_ids: Collection[int]
) -> DataFrame:
    """Roll back the batches from the sales fact table and return the affected sales.

    Each is 'restored' to its latest accepted version from any other batch, or 'deleted' if it
    has none. A sale that a later batch has since corrected keeps that correction.
    """
    fact = get_or_create_sales_fact(source, warehouse, among=F.lit(True))
    return fact.withdraw(batch_ids, source.all_copies(SALES)).select(
        "sale_id",
        "withdrawn_batch",
        F.when(F.col("batch_id").isNull(), "deleted")
        .otherwise("restored")
        .alias("outcome"),
        F.col("batch_id").alias("restored_batch"),
        *SALES.attribute_names,
    )


def classify_rejected_rows(rejected_df: DataFrame, fact: PublishedTable) -> DataFrame:
    """Return the distinct rows of rejected batches, each with its replay ``outcome``.

    A row is invalid ('no_key', 'too_long'), 'superseded' by a later valid row or by the fact
    table's version, or else recovered: 'updated' if the sale already exists, otherwise 'inserted'.
    """
    error = F.when(F.col("sale_id").isNull(), "no_key").when(
        has_long_receipt(), "too_long"
    )
    valid_df = rejected_df.where(error.isNull())
    existing_df = fact.versions(of=valid_df).select(
        "sale_id", F.col("batch_id").alias("stored_batch")
    )
    recovery_outcome = F.when(F.col("stored_batch").isNull(), "inserted").when(
        F.col("stored_batch") < F.col("batch_id"), "updated"
    )
    recovered_df = (
        get_latest_versions(valid_df, "sale_id")
        .join(existing_df, "sale_id", "left")
        .select("row_no", recovery_outcome.alias("recovery"))
    )
    return (
        rejected_df.distinct()
        .join(recovered_df, "row_no", "left")
        .select(
            *rejected_df.columns,
            F.coalesce(error, "recovery", F.lit("superseded")).alias("outcome"),
        )
    )


def replay_rejected(source: Source, warehouse: Warehouse) -> DataFrame:
    """Replay the recoverable rows of rejected batches into the sales fact table.

    One invalid line fails a whole batch, including its valid lines. Those are upserted here
    unless a newer version exists; lines that can never be loaded are quarantined.
    """
    source_df = source.later_copies(SALES)
    batches = source.registered_batches(SALES)
    results = validate_batches(to_staging_schema(source_df, SALES, batches), SALES)
    registered_df = source_df.where(
        F.col("batch_id").isin([batch.batch_id for batch in batches])
    )
    was_accepted = F.col("batch_id").isin(get_valid_batch_ids(results))
    fact = get_or_create_sales_fact(source, warehouse, among=was_accepted)

    schema = f"{SALES.batch_schema}, outcome string"
    replay_log = warehouse.table("sales_replay_log", schema)
    replay_log.overwrite(
        classify_rejected_rows(registered_df.where(~was_accepted), fact)
    )
    replayed_df = replay_log.read()
    quarantine = warehouse.table("sales_replay_quarantine", schema)
    invalid_df = replayed_df.where(F.col("outcome").isin(*_INVALID_OUTCOMES))
    recovered_df = replayed_df.where(F.col("outcome").isin(*_RECOVERED_OUTCOMES))
    if (SALES.name, FIRST_BATCH.batch_id) in warehouse.audit.failed_batches():
        # The initial snapshot has unique keys, so it can only have failed on receipt length.
        snapshot_df = source.first_copy(SALES).withColumn("outcome", F.lit("too_long"))
        invalid_df = invalid_df.unionByName(snapshot_df.where(has_long_receipt()))
        recovered_df = recovered_df.unionByName(snapshot_df.where(~has_long_receipt()))
    quarantine.overwrite(invalid_df)
    fact.merge(fill_defaults(recovered_df, SALES), USABLE_LINES)
    return replayed_df.select("row_no", "batch_id", "sale_id", "outcome")
