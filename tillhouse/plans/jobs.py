"""Entry points that load and maintain the warehouse.

Each job reads the extracts in ``source_dir``, writes its tables under ``warehouse_dir`` (a new
scratch folder by default) and returns rows read back from those tables.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import (
    CALENDAR,
    ENTITIES,
    INVENTORY,
    PRODUCTS,
    ROW_KEY,
    SALES,
    STORES,
    Batch,
    Entity,
)
from tillhouse.functions.dates import month_label
from tillhouse.functions.literals import literal_dataframe
from tillhouse.functions.sales_rules import USABLE_LINES
from tillhouse.operators.combine import union_all
from tillhouse.operators.staging import to_staging_schema
from tillhouse.operators.validation import validate_batches, get_valid_batch_ids
from tillhouse.plans import dimensions, loading, recovery
from tillhouse.plans.loading import (
    BatchesRejected,
    EntityLoader,
    LoadPolicy,
    load_entities,
)
from tillhouse.plans.monthly import MONTH, MonthlyFact, monthly_units_summary
from tillhouse.plans.published import HIDDEN_COLUMNS
from tillhouse.plans.warehouse import Warehouse, open_star_schema
from tillhouse.reports.joins import denormalize_sales
from tillhouse.reports.periods import store_attribute_report
from tillhouse.reports.receipts import turnover_summary
from tillhouse.reports.stock import stock_valuation
from tillhouse.session import checkpointed, run_concurrently
from tillhouse.sources.copies import Source
from tillhouse.sources.database import (
    DatabaseTable,
    read_database_table,
    write_database_table,
)
from tillhouse.sources.stored import StoredTable
from tillhouse.streaming.sales import SalesUpsert


def _load(
    source_dir: str,
    warehouse: Warehouse,
    entity: Entity,
    policy: LoadPolicy | None = None,
) -> DataFrame:
    loading.load_entity(Source(warehouse.spark, source_dir), warehouse, entity, policy)
    return warehouse.published(entity).read()


def load_calendar(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the calendar, converting its year, month and week labels to numbers."""
    return _load(source_dir, Warehouse(spark, warehouse_dir), CALENDAR)


def load_products(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the products, with 'n/a' for a missing category and 0 for a missing cost or price."""
    return _load(source_dir, Warehouse(spark, warehouse_dir), PRODUCTS)


def load_stores(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the stores, rejecting any batch in which a name, city or location is missing."""
    return _load(source_dir, Warehouse(spark, warehouse_dir), STORES)


def load_inventory(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the stock counts; a new count replaces the old one rather than adding to it."""
    return _load(source_dir, Warehouse(spark, warehouse_dir), INVENTORY)


def load_sales_lenient(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load every sale line, filling nulls with defaults and logging invalid lines."""
    return _load(source_dir, Warehouse(spark, warehouse_dir), SALES, loading.LENIENT)


def load_sales_plain(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load sale lines as is, tagging each with the latest batch that contained it."""
    return _load(source_dir, Warehouse(spark, warehouse_dir), SALES, loading.PLAIN)


def load_sales_strict(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bootstrap the sales history, then load only non-empty batches with no empty fields."""
    return _load(source_dir, Warehouse(spark, warehouse_dir), SALES, loading.STRICT)


def load_sales_quarantine(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load valid sale lines, quarantine invalid ones and count quarantined versions per sale."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact = _load(source_dir, warehouse, SALES, loading.QUARANTINE)
    quarantine_counts = (
        warehouse.quarantine.read()
        .groupBy(ROW_KEY)
        .agg(F.count("*").alias("quarantined"))
    )
    return (
        fact.select(ROW_KEY, *SALES.attribute_names, "row_batch")
        .join(quarantine_counts, ROW_KEY, "left")
        .fillna({"quarantined": 0})
    )


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    sales_policy: LoadPolicy = loading.LENIENT,
) -> DataFrame:
    """Load the pending batches of all five entities and return the outcome of each batch."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_entities(Source(spark, source_dir), warehouse, sales_policy=sales_policy)
    return warehouse.audit.outcomes()


def load_due_batches(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    due_before: datetime | None = None,
    sales_policy: LoadPolicy = loading.LENIENT,
) -> DataFrame:
    """Run one scheduled load of the newly due batches, and fail if any is rejected.

    A batch is due if it started before ``due_before``. ``BatchesRejected`` is raised only after
    all due batches have been processed. A run with no due batches changes no tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with loading.raising_on_rejections(warehouse):
        load_entities(
            Source(spark, source_dir), warehouse, ENTITIES, sales_policy, due_before
        )
    return warehouse.audit.outcomes()


def run_scheduled_loads(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cut_offs: Sequence[datetime] = (datetime(2023, 1, 20), datetime(2023, 3, 1)),
) -> DataFrame:
    """Simulate a schedule: one run per cutoff, one for the remaining batches, then a no-op run.

    Returns each run's batch counts, the resulting table sizes and whether the run failed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    report = []
    for run_no, due_before in enumerate([*cut_offs, None, None], start=1):
        already_finished = {
            entity: warehouse.audit.finished_batches(entity) for entity in ENTITIES
        }
        rejected = []
        try:
            load_due_batches(spark, source_dir, warehouse.folder, due_before)
        except BatchesRejected as exc:
            rejected = [name for name, _ in exc.batches]
        sizes = warehouse.sizes()
        for entity in ENTITIES:
            processed = (
                warehouse.audit.finished_batches(entity) - already_finished[entity]
            )
            counts = (
                len(processed),
                rejected.count(entity.name),
                sizes[entity.published_table][0],
            )
            report.append((run_no, entity.name, *counts, bool(rejected)))
    return literal_dataframe(
        spark,
        report,
        "run_no int, entity string, batches_taken bigint, batches_failed bigint, "
        "published_rows bigint, run_failed boolean",
    )


def load_and_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load products and sales, then report turnover per receipt from the published tables."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_entities(Source(spark, source_dir), warehouse, (PRODUCTS, SALES))
    return turnover_summary(warehouse.sales, warehouse.products)


def report_published_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sales star schema, then report by store name, city and location type per period."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_entities(
        Source(spark, source_dir), warehouse, (CALENDAR, PRODUCTS, STORES, SALES)
    )
    return store_attribute_report(
        warehouse.sales, warehouse.calendar, warehouse.products, warehouse.stores
    )


def resume_stopped_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Test recovery: interrupt a lenient sales load twice mid-batch, resume and summarize it."""
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    recovery.load_with_interruptions(source, warehouse.folder)
    return recovery.summarize_finished_batches(warehouse)


def sales_issue_log(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log the first issue of each invalid line in loadable sales batches, without publishing."""
    source = Source(spark, source_dir)
    log = Warehouse(spark, warehouse_dir).issue_log
    staged = to_staging_schema(source.all_copies(SALES), SALES, source.batches(SALES))
    log.add(staged, validate_batches(staged, SALES))
    return log.read()


def sales_check_log(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log Pass or Fail for the strict checks of every loadable sales batch, without publishing."""
    source = Source(spark, source_dir)
    log = Warehouse(spark, warehouse_dir).check_log
    batches = source.batches(SALES)
    log.add(
        batches,
        validate_batches(
            to_staging_schema(source.all_copies(SALES), SALES, batches), SALES
        ),
    )
    return log.read()


def stage_and_clear_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage each valid registered sales batch in its own partition, then drop the oldest."""
    source = Source(spark, source_dir)
    staging = Warehouse(spark, warehouse_dir).staging(SALES)
    staged = to_staging_schema(
        source.later_copies(SALES), SALES, source.registered_batches(SALES)
    )
    if valid_batch_ids := get_valid_batch_ids(validate_batches(staged, SALES)):
        staging.overwrite_partitions(
            staged.where(F.col("row_batch").isin(valid_batch_ids))
        )
        staging.drop_partitions(valid_batch_ids[:1])
    return staging.read().select(
        "row_batch", ROW_KEY, *SALES.attribute_names, "row_created"
    )


def stage_database_table(
    spark: SparkSession,
    table: DatabaseTable,
    entity: Entity,
    batch_id: int,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Copy a full database table into staging as one batch and return the staged rows."""
    staging = Warehouse(spark, warehouse_dir).staging(entity)
    source_df = read_database_table(spark, table, entity).withColumn(
        "batch_id", F.lit(batch_id)
    )
    staging.overwrite_partitions(
        to_staging_schema(source_df, entity, [Batch.starting_now(batch_id)]), [batch_id]
    )
    return staging.read([batch_id])


def load_database_table(
    spark: SparkSession,
    table: DatabaseTable,
    entity: Entity,
    warehouse_dir: str,
    batch_id: int | None = None,
    sales_policy: LoadPolicy = loading.LENIENT,
) -> DataFrame:
    """Load a full database table into the warehouse as one batch and return its outcome.

    ``batch_id`` defaults to the id after the entity's last finished batch, so rerunning after
    an interruption completes the interrupted batch.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if batch_id is None:
        batch_id = max(warehouse.audit.finished_batches(entity), default=-1) + 1
    source_df = read_database_table(spark, table, entity).withColumn(
        "batch_id", F.lit(batch_id)
    )
    loader = EntityLoader(warehouse, entity, sales_policy if entity == SALES else None)
    loader.run(source_df, [Batch.starting_now(batch_id)])
    return warehouse.audit.outcomes(entity).where(F.col("batch_id") == batch_id)


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read all current rows of a stored table, such as dim_calendar or sales_issue_log."""
    return (
        StoredTable.open(spark, f"{warehouse_dir}/{name}").read().drop(*HIDDEN_COLUMNS)
    )


def export_to_database(
    spark: SparkSession, warehouse_dir: str, name: str, table: DatabaseTable
) -> DataFrame:
    """Export a stored table to a new database table for SQL-only tools."""
    df = read_table(spark, warehouse_dir, name)
    write_database_table(df, table)
    return df


def load_audit(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return all batch start, success, failure and interruption events, newest first."""
    return Warehouse(spark, warehouse_dir).audit.events().orderBy(F.desc("recorded_at"))


def unused_folders(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """List the folders of a stored table that hold no current rows, without deleting them."""
    paths = StoredTable.open(spark, f"{warehouse_dir}/{name}").unused_paths()
    return literal_dataframe(spark, [(path,) for path in paths], "path string")


def clear_staging(
    spark: SparkSession, warehouse_dir: str, entity: Entity, batch_id: int | None = None
) -> DataFrame:
    """Drop one rejected batch, or all batches, from staging and return the remaining rows."""
    staging = Warehouse(spark, warehouse_dir).staging(entity)
    staging.drop_partitions(staging.partitions if batch_id is None else [batch_id])
    return staging.read()


def reset_entity(spark: SparkSession, warehouse_dir: str, entity: Entity) -> DataFrame:
    """Truncate an entity's tables, e.g. after a schema change. The next load starts at batch 0."""
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.reset(entity)
    return warehouse.published(entity).read()


def reset_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bootstrap all five tables, reset both fact tables, reload sales and return the table sizes.

    Only the initial extracts are loaded, unvalidated. Later fact batches become pending again.
    """
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    run_concurrently(
        spark,
        lambda entity: loading.bootstrap_without_validation(source, warehouse, entity),
        ENTITIES,
    )
    before = warehouse.sizes()
    for fact in (SALES, INVENTORY):
        warehouse.reset(fact)
    after_reset = warehouse.sizes()
    loading.bootstrap_without_validation(source, warehouse, SALES)
    at_end = warehouse.sizes()
    return literal_dataframe(
        spark,
        [
            (name, before[name][0], after_reset[name][0], *at_end[name])
            for name in at_end
        ],
        "table_name string, rows_before bigint, rows_after_reset bigint, rows_at_end bigint, "
        "max_row_id bigint",
    )


def assign_surrogate_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign gapless surrogate ids to all sales, stable across reruns and later batches."""
    return dimensions.surrogate_ids(Source(spark, source_dir).all_copies(SALES), SALES)


def resolve_dimension_keys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Resolve each sale's store and product surrogate keys, with placeholders for unmatched ids."""
    sales = dimensions.rekey_sales(
        open_star_schema(spark, source_dir), Warehouse(spark, warehouse_dir)
    )
    return sales.select(
        "sale_id",
        "store_key",
        "product_key",
        "store_placeholder",
        "product_placeholder",
    )


def product_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save the SCD Type 2 product history, with each version's effective batch range."""
    history = dimensions.build_scd2_history(
        Source(spark, source_dir).all_copies(PRODUCTS), PRODUCTS
    )
    return Warehouse(spark, warehouse_dir).save("product_history", history)


def store_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Save the SCD Type 2 history of store names and locations, with effective batch ranges."""
    history = dimensions.build_scd2_history(
        Source(spark, source_dir).all_copies(STORES), STORES
    )
    return Warehouse(spark, warehouse_dir).save("store_history", history)


def export_inventory_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the stock rows with their store and product attributes as one wide table."""
    star = open_star_schema(spark, source_dir)
    valuation = stock_valuation(star.inventory, star.stores, star.products)
    return Warehouse(spark, warehouse_dir).save("inventory_star", valuation)


def export_sales_star(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export sales with their calendar and product attributes, partitioned by month.

    The partition is derived from the sale date, because the calendar's month label may be missing.
    """
    star = open_star_schema(spark, source_dir)
    denormalized = denormalize_sales(star.sales, star.calendar, star.products)
    with_month = denormalized.withColumn(MONTH, month_label("sale_date"))
    return (
        Warehouse(spark, warehouse_dir)
        .save("sales_star", with_month, MONTH)
        .drop(MONTH)
    )


def merge_monthly_partitions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each sales batch into a month-partitioned fact and return the changes per month."""
    source = Source(spark, source_dir)
    fact = MonthlyFact(Warehouse(spark, warehouse_dir))
    fact.start_from(source.sales)
    fact.merge(source.later_copies(SALES))
    return fact.log.read()


def refresh_sales_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    after_batch: int = 0,
) -> DataFrame:
    """Incrementally update the units per store, product and month from new and corrected sales.

    Reapplying rows is idempotent; ``after_batch`` avoids rereading those already applied.
    """
    source = Source(spark, source_dir)
    summary = monthly_units_summary(Warehouse(spark, warehouse_dir))
    summary.rows.start_from(source.first_copy(SALES))
    summary.merge(source.later_copies(SALES).where(F.col("batch_id") > after_batch))
    return summary.table.read()


def back_out_sales_batches(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    started_from: datetime = datetime(2023, 2, 1),
    started_before: datetime = datetime(2023, 3, 1),
) -> DataFrame:
    """Roll back the sales batches started in the given time range and return the affected sales.

    If the fact table was never loaded, it is first built from every version in the source.
    """
    source = Source(spark, source_dir)
    rollback_batch_ids = [
        batch.batch_id
        for batch in source.registered_batches(SALES)
        if started_from <= batch.started_at < started_before
    ]
    return recovery.roll_back_batches(
        source, Warehouse(spark, warehouse_dir), rollback_batch_ids
    )


def replay_rejected_batches(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay rejected sales batches and return the outcome of each line.

    Usable lines go to the sales fact and the rest to ``sales_replay_quarantine``. If the fact
    table was never loaded, it is first built from the accepted batches.
    """
    return recovery.replay_rejected(
        Source(spark, source_dir), Warehouse(spark, warehouse_dir)
    )


def maintain_sales_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run load, replay, streaming upsert and rollback on the sales fact, reporting after each."""
    source = Source(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)

    def snapshot_store_totals(stage_name: str) -> DataFrame:
        by_store = warehouse.sales.groupBy(F.lit(stage_name).alias("stage"), "store_id")
        totals = F.count("*").alias("lines"), F.sum("units_sold").alias("units")
        return checkpointed(by_store.agg(*totals))

    loading.load_entity(source, warehouse, SALES)
    reports = [snapshot_store_totals("loaded")]
    recovery.replay_rejected(source, warehouse)
    reports.append(snapshot_store_totals("replayed"))
    SalesUpsert(source, warehouse, USABLE_LINES).run()
    reports.append(snapshot_store_totals("streamed"))
    back_out_sales_batches(spark, source_dir, warehouse.folder)
    return union_all([*reports, snapshot_store_totals("withdrawn")])
