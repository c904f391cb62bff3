"""Readers for Parquet extracts of the operational tables in a landing directory."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import (
    CALENDAR,
    FIRST_BATCH,
    INVENTORY,
    PRODUCTS,
    SALES,
    STORES,
    Batch,
    Entity,
)
from tillhouse.operators.upsert import build_key_range_filter
from tillhouse.operators.versions import get_latest_versions, upsert_rows

_REGISTER = "load_batches"
_REGISTER_SCHEMA = "batch_id bigint, entity string, started_at timestamp_ntz"
# By default, a file stream ignores files over a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


class StarSchema(ABC):
    """The input to reports: two fact tables and three dimensions, joined on source ids."""

    @abstractmethod
    def rows(self, entity: Entity) -> DataFrame:
        """Return one row per source key, with the entity's attributes."""

    def has(self, entity: Entity) -> bool:
        """Return whether the entity's table exists, even if it is empty."""
        return True

    @property
    def calendar(self) -> DataFrame:
        return self.rows(CALENDAR)

    @property
    def products(self) -> DataFrame:
        return self.rows(PRODUCTS)

    @property
    def stores(self) -> DataFrame:
        return self.rows(STORES)

    @property
    def sales(self) -> DataFrame:
        return self.rows(SALES)

    @property
    def inventory(self) -> DataFrame:
        return self.rows(INVENTORY)


class Source(StarSchema):
    """A directory with each entity's initial snapshot, its later extracts and the batch registry.

    Each table is a ``<name>.parquet`` file or directory, and is read with its declared schema.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    def rows(self, entity: Entity) -> DataFrame:
        return self._read(entity.first_table, entity.source_schema)

    def first_copy(self, entity: Entity) -> DataFrame:
        """Read the initial snapshot as batch 0, which sorts before all later extracts."""
        return self.rows(entity).withColumns(
            {
                "row_no": F.lit(0).cast("bigint"),
                "batch_id": F.lit(FIRST_BATCH.batch_id).cast("bigint"),
                "copied_at": F.lit(str(FIRST_BATCH.started_at)).cast("timestamp_ntz"),
            }
        )

    def later_copies(self, entity: Entity) -> DataFrame:
        """Read the later extracts without validation, including rows of unregistered batches."""
        return self._read(entity.batch_table, entity.batch_schema)

    def all_copies(self, entity: Entity) -> DataFrame:
        """Union the initial snapshot and later extracts, with batch ids and row numbers."""
        return self.first_copy(entity).unionByName(self.later_copies(entity))

    def newest_rows(
        self, entity: Entity, update_filter: Column | None = None
    ) -> DataFrame:
        """Return the latest version of each key across the initial snapshot and later extracts.

        ``update_filter`` restricts the later extracts. Batches are included whether or not a load
        would accept them. Snapshot rows outside the updated key ranges bypass the join.
        """
        key = entity.source_key
        snapshot = self.first_copy(entity)
        updates = self.later_copies(entity)
        if update_filter is not None:
            updates = updates.where(update_filter)
        in_key_range = build_key_range_filter(updates, key)
        upserted = upsert_rows(
            snapshot.where(in_key_range), get_latest_versions(updates, key), key
        )
        return snapshot.where(~in_key_range).unionByName(upserted)

    def feed(self, entity: Entity, bytes_per_trigger: int) -> DataFrame:
        """Read the later extracts as a stream that picks up new files."""
        reader = self.spark.readStream.schema(entity.batch_schema).options(
            maxBytesPerTrigger=bytes_per_trigger, maxFileAge=_MAX_FILE_AGE
        )
        # The braces make the path a glob pattern, which also lets the stream read a single file.
        return reader.parquet(f"{self.folder}/{{{entity.batch_table}.parquet}}")

    @property
    def register(self) -> DataFrame:
        """The batch registry: ``batch_id``, ``entity`` and ``started_at`` for each later load."""
        return self._read(_REGISTER, _REGISTER_SCHEMA)

    def registered_batches(self, entity: Entity) -> list[Batch]:
        """Return the entity's batches after the initial load, oldest first."""
        loads = self.register.where(F.col("entity") == entity.name)
        return sorted(Batch(row.batch_id, row.started_at) for row in loads.collect())

    def batches(self, entity: Entity) -> list[Batch]:
        """Return the initial batch followed by the registered batches."""
        return [FIRST_BATCH, *self.registered_batches(entity)]
