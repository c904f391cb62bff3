"""Surrogate keys and dimension history, which the overwriting loads do not preserve."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.entities import PRODUCTS, ROW_ID, ROW_KEY, STORES, Entity
from tillhouse.functions.literals import literal_dataframe
from tillhouse.operators.numbering import with_global_row_number
from tillhouse.operators.staging import fill_defaults
from tillhouse.operators.versions import get_latest_versions
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import checkpointed
from tillhouse.sources.copies import StarSchema

UNKNOWN_MEMBER = 0


def surrogate_ids(source_df: DataFrame, entity: Entity) -> DataFrame:
    """Assign each key a sequential id from 1, ordered by first batch, then by the key as a string.

    The ids are deterministic, and later batches add ids without changing existing ones.
    """
    key = entity.source_key
    keys = (
        source_df.dropna(subset=key)
        .groupBy(key)
        .agg(F.min("batch_id").alias("first_batch"))
        .select(F.col(key).cast("string").alias(ROW_KEY), "first_batch")
    )
    return with_global_row_number(keys, ["first_batch", ROW_KEY], ROW_ID)


def build_scd2_history(source_df: DataFrame, entity: Entity) -> DataFrame:
    """Build an SCD Type 2 dimension: one row per key and batch range with unchanged attributes.

    Only a key's last row in each batch is used, so a window partition has at most one row per
    load. A key that is missing from a batch keeps its current version.
    """
    key = entity.source_key
    key_window = Window.partitionBy(key).orderBy("batch_id")
    attributes = F.struct(*entity.attribute_names)
    to_batch = F.lead("batch_id").over(key_window)
    return (
        fill_defaults(get_latest_versions(source_df, key, "batch_id"), entity)
        .withColumn(
            "_unchanged", attributes.eqNullSafe(F.lag(attributes).over(key_window))
        )
        .where(~F.col("_unchanged"))
        .select(
            key,
            F.row_number().over(key_window).alias("version_no"),
            *(F.col(a.name).cast(a.staged_type) for a in entity.attributes),
            F.col("batch_id").alias("from_batch"),
            to_batch.alias("to_batch"),
            to_batch.isNull().alias("is_current"),
        )
    )


def build_dimension_members(
    dimension: DataFrame, fact: DataFrame, source_key: str, role: str
) -> DataFrame:
    """Build a dimension that covers every fact row, with ``<role>_key`` and ``<role>_placeholder``.

    Existing members are numbered first. Each positive id found only in the fact follows as an
    inferred member (a placeholder without attributes). Key 0 is the unknown member for other ids.
    """
    surrogate_key = f"{role}_key"
    placeholder_col = f"{role}_placeholder"
    fact_keys = fact.select(source_key).where(F.col(source_key) > 0).distinct()
    unmatched_keys = checkpointed(fact_keys.join(dimension, source_key, "left_anti"))
    members = dimension.withColumn(placeholder_col, F.lit(False)).unionByName(
        unmatched_keys.withColumn(placeholder_col, F.lit(True)),
        allowMissingColumns=True,
    )
    schema = f"{surrogate_key} bigint, {placeholder_col} boolean"
    unknown_member = literal_dataframe(
        dimension.sparkSession, [(UNKNOWN_MEMBER, False)], schema
    )
    keyed_members = with_global_row_number(
        members, [placeholder_col, source_key], surrogate_key
    )
    return keyed_members.unionByName(unknown_member, allowMissingColumns=True)


def rekey_sales(star: StarSchema, warehouse: Warehouse) -> DataFrame:
    """Save store and product dimensions with surrogate keys, and the sales rekeyed to use them.

    Every sale then matches exactly one member of each dimension, so inner joins drop no sales.
    """
    sales = star.sales
    for role, entity in {"store": STORES, "product": PRODUCTS}.items():
        source_key = entity.source_key
        members = build_dimension_members(
            star.rows(entity), star.sales, source_key, role
        )
        defaults = {f"{role}_key": UNKNOWN_MEMBER, f"{role}_placeholder": False}
        key_lookup = warehouse.save(f"keyed_{entity.name}", members).select(
            source_key, *defaults
        )
        sales = (
            sales.join(key_lookup, source_key, "left").drop(source_key).fillna(defaults)
        )
    return warehouse.save("keyed_sales", sales)
