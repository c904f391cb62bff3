"""Deduplicate and upsert row versions from successive source batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Later batches supersede earlier ones; within a batch, later rows take precedence.
VERSION_ORDER = ("batch_id", "row_no")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order.

    Spark also applies the row number limit before the shuffle, so even a skewed key with a
    third of all rows shuffles just one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def get_latest_versions(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest row per key by batch id and row number, dropping rows with a null key."""
    keyed_df = df.dropna(subset=list(keys))
    return first_per_key(keyed_df, keys, [F.desc(name) for name in VERSION_ORDER])


def upsert_rows(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return ``target`` with ``updates`` upserted: matching rows replaced and new rows added."""
    return target.join(updates.select(key), key, "left_anti").unionByName(
        updates.select(target.columns)
    )
