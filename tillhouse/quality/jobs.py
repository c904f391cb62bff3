"""Entry points for the data quality checks.

Batch checks take a ``source_dir``. Star schema checks take a ``folder``, which is either a
loaded warehouse or a source folder, in which case its initial snapshots are checked directly.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, INVENTORY, PRODUCTS, SALES, STORES, Entity
from tillhouse.operators.combine import union_all
from tillhouse.operators.staging import to_staging_schema
from tillhouse.operators.upsert import classify_changes, lookup_by_keys
from tillhouse.operators.validation import (
    validate_batches,
    get_valid_batch_ids,
    find_duplicate_keys,
    find_rule_violations,
)
from tillhouse.plans.loading import load_entities
from tillhouse.plans.warehouse import Warehouse, open_star_schema
from tillhouse.quality import batches, integrity, lines, returns
from tillhouse.session import checkpointed
from tillhouse.sources.copies import Source


def _check_entities(
    entities: Iterable[Entity], check: Callable[[Entity], DataFrame]
) -> DataFrame:
    return union_all(
        check(e).select(F.lit(e.name).alias("entity"), "*") for e in entities
    )


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys within each batch, distinguishing exact duplicates from conflicts."""
    source = Source(spark, source_dir)
    return _check_entities(
        ENTITIES,
        lambda entity: find_duplicate_keys(source.later_copies(entity), entity),
    )


def check_column_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find ingested values that are required but missing, too long, or not valid numbers."""
    source = Source(spark, source_dir)
    violations = _check_entities(
        ENTITIES,
        lambda entity: find_rule_violations(source.later_copies(entity), entity),
    )
    return violations.select(
        "entity", "row_no", "column_name", "batch_id", "problem", "bad_value"
    )


def match_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview an upsert: mark sale lines as new, changed (listing the columns) or unchanged."""
    source = Source(spark, source_dir)
    incoming = source.later_copies(SALES)
    # Checkpoint so that both join sides are reshuffled, which lets Spark split skewed keys.
    existing = checkpointed(lookup_by_keys(source.sales, incoming, "sale_id"))
    classified = classify_changes(
        existing, incoming.distinct(), "sale_id", SALES.attribute_names
    )
    return classified.select(
        "row_no", "batch_id", "sale_id", "outcome", "changed_columns"
    )


def profile_sales_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, cardinality, range and length per sales column and batch to show drift."""
    return batches.profile_columns(Source(spark, source_dir).all_copies(SALES), SALES)


def source_deletions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products, stores and inventory rows deleted at source, which upserts never remove."""
    source = Source(spark, source_dir)
    return _check_entities(
        (PRODUCTS, STORES, INVENTORY),
        lambda entity: batches.find_deleted_keys(source.all_copies(entity), entity),
    )


def sales_arrival_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many days new sales take to reach the warehouse, per store."""
    source = Source(spark, source_dir)
    return batches.compute_arrival_delays(source.sales, source.later_copies(SALES))


def reconcile_batch_register(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the batch register with ingested rows. Unregistered batches are never loaded."""
    source = Source(spark, source_dir)
    batch_rows = _check_entities(
        ENTITIES, lambda e: source.later_copies(e).select("batch_id", "copied_at")
    )
    return batches.classify_batches(source.register, batch_rows)


def reconcile_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str
) -> DataFrame:
    """Count source keys that are missing or stale in a loaded warehouse, per entity and batch."""
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def reconcile_entity(entity: Entity) -> DataFrame:
        latest = source.newest_rows(entity)
        published = warehouse.rows(entity)
        num_rows = source.all_copies(entity).count()
        return batches.count_unpublished_versions(latest, published, entity, num_rows)

    return _check_entities(ENTITIES, reconcile_entity)


def load_and_reconcile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all five entities, then count the keys whose latest version is missing or stale."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_entities(Source(spark, source_dir), warehouse)
    return reconcile_warehouse(spark, source_dir, warehouse.folder)


def sales_issue_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each batch's logged issues that later batches resolved, and those still open."""
    source = Source(spark, source_dir)
    batch_rows = source.all_copies(SALES)
    validation_results = validate_batches(
        to_staging_schema(batch_rows, SALES, source.batches(SALES)), SALES
    )
    return batches.summarize_issue_resolution(
        batch_rows.where(
            F.col("batch_id").isin(get_valid_batch_ids(validation_results))
        )
    )


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find store, product and date keys in the two fact tables with no matching dimension row."""
    return integrity.find_orphan_keys(open_star_schema(spark, folder))


def reconcile_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each store's fact table units with reports that join calendar and products."""
    star = open_star_schema(spark, folder)
    return integrity.reconcile_units(star.sales, star.calendar, star.products)


def calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing or duplicate calendar dates, and the sales a join would drop or duplicate."""
    star = open_star_schema(spark, folder)
    return integrity.calendar_coverage(star.calendar, star.sales)


def calendar_label_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find calendar labels inconsistent with their date, which put sales in the wrong period."""
    return integrity.calendar_label_faults(open_star_schema(spark, folder).calendar)


def ambiguous_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find store and product names for which a name lookup returns multiple rows."""
    star = open_star_schema(spark, folder)
    name_cols = {STORES: "store_name", PRODUCTS: "product_name"}
    return _check_entities(
        name_cols,
        lambda e: integrity.find_duplicate_names(
            star.rows(e), e.source_key, name_cols[e]
        ),
    )


def unstocked_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Find store-product pairs with sales but no inventory row, which stock reports omit."""
    return integrity.find_unstocked_sales(open_star_schema(spark, folder))


def quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Score sales data quality per store and month under the lenient and strict policies."""
    return lines.build_scorecard(open_star_schema(spark, folder).sales)


def receipt_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find receipts reused across stores or dates, which basket reports would merge."""
    return lines.find_receipt_collisions(open_star_schema(spark, folder).sales)


def double_posted_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find sale lines that duplicate an earlier line under a new id."""
    return lines.double_posted_lines(open_star_schema(spark, folder).sales)


def store_silent_spells(
    spark: SparkSession, folder: str, least_days: int = 7
) -> DataFrame:
    """Find gaps in each store's sales, which may indicate data loss or a closure."""
    star = open_star_schema(spark, folder)
    return lines.find_sales_gaps(star.sales, star.stores, star.calendar, least_days)


def match_returns(spark: SparkSession, folder: str, within_days: int = 30) -> DataFrame:
    """Match negative-quantity lines to earlier sales. Unmatched quantities are likely invalid."""
    return returns.match_returns(open_star_schema(spark, folder).sales, within_days)
