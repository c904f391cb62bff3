"""The warehouse: a directory of stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, ROW_ID, SALES, Entity
from tillhouse.plans.audit import LoadAudit
from tillhouse.plans.logs import CheckLog, IssueLog
from tillhouse.plans.published import HIDDEN_COLUMNS, PublishedTable
from tillhouse.session import new_scratch_dir
from tillhouse.sources.copies import Source, StarSchema
from tillhouse.sources.files import Folder
from tillhouse.sources.ranged import KEY_RANGE, NARROWEST_BITS
from tillhouse.sources.stored import StoredTable

# Spark sizes a read task by compressed bytes plus a fixed cost per file, by default up to 32 files.
# Small files thus cap the rows per task, which are all buffered in a shuffle to many partitions.
ROWS_PER_STAGED_FILE = 125_000
ROWS_PER_PUBLISHED_FILE = 1 << NARROWEST_BITS


class Warehouse(StarSchema):
    """Staging, dimension, fact and log tables under one directory.

    All job state is persisted there, so a new ``Warehouse`` on the same directory resumes where
    the last one stopped. If no directory is given, a new scratch directory is used.
    """

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = str(root_dir or new_scratch_dir(spark)).rstrip("/")
        self.audit = LoadAudit(spark, f"{self.folder}/load_audit")
        self._tables: dict[str, StoredTable] = {}

    def table(
        self,
        name: str,
        schema: str,
        partition_by: str | None = None,
        rows_per_file: int | None = None,
    ) -> StoredTable:
        """Return the named table. It reads as empty until the first write."""
        if name not in self._tables:
            path = f"{self.folder}/{name}"
            self._tables[name] = StoredTable(
                self.spark, path, schema, partition_by, rows_per_file
            )
        return self._tables[name]

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the named table with ``df`` and return the stored rows.

        Files that this run previously saved under the name are removed, so that plain Parquet
        readers see no duplicates.
        """
        schema = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        table = self.table(name, schema, partition_by)
        table.overwrite(table.clustered(df) if partition_by else df)
        table.tidy()
        return table.read()

    def staging(self, entity: Entity) -> StoredTable:
        """Return the entity's staging table, with one partition per unpublished batch."""
        name = f"staging_{entity.name}"
        return self.table(name, entity.staged_schema, "row_batch", ROWS_PER_STAGED_FILE)

    def published(self, entity: Entity) -> PublishedTable:
        schema = ", ".join(
            [entity.published_schema, *(f"{c} bigint" for c in HIDDEN_COLUMNS)]
        )
        table = self.table(
            entity.published_table, schema, KEY_RANGE, ROWS_PER_PUBLISHED_FILE
        )
        return PublishedTable(entity, table)

    @property
    def issue_log(self) -> IssueLog:
        return IssueLog(self.table("sales_issue_log", IssueLog.SCHEMA, "batch_id"))

    @property
    def check_log(self) -> CheckLog:
        return CheckLog(self.table("sales_check_log", CheckLog.SCHEMA, "batch_id"))

    @property
    def quarantine(self) -> StoredTable:
        """The table of quarantined sale lines, each stored in full with its first issue."""
        return self.table(
            "sales_quarantine", f"{SALES.staged_schema}, issue string", "row_batch"
        )

    def create(self, entity: Entity) -> None:
        """Create the entity's published table from its declared schema if it does not exist."""
        if not (table := self.published(entity).table).version:
            table.reset()

    def reset(self, entity: Entity) -> None:
        """Truncate the entity's tables so that it reloads from scratch, with ids starting at 1."""
        self.audit.start_over(entity)
        logs = [self.issue_log.table, self.check_log.table, self.quarantine]
        tables = [self.published(entity).table, self.staging(entity)]
        for table in tables + (logs if entity == SALES else []):
            table.reset()

    def sizes(self) -> dict[str, tuple[int, int | None]]:
        """Return each published table's current row count and maximum ``row_id``."""

        def compute_stats(entity: Entity) -> DataFrame:
            row_id = ROW_ID if entity.numbered else F.lit(None).cast("bigint")
            df = self.published(entity).read()
            return df.agg(F.lit(entity.published_table), F.count("*"), F.max(row_id))

        stats_df = reduce(DataFrame.union, map(compute_stats, ENTITIES))
        return {
            name: (row_count, max_id) for name, row_count, max_id in stats_df.collect()
        }

    def rows(self, entity: Entity) -> DataFrame:
        """Return the published rows keyed by source id, which is the key that facts reference."""
        if not self.has(entity):
            raise FileNotFoundError(
                f"{entity.published_table} was never loaded in {self.folder}."
            )
        return self.published(entity).versions().drop("batch_id")

    def has(self, entity: Entity) -> bool:
        return self.published(entity).table.version > 0


def open_star_schema(spark: SparkSession, root_dir: str) -> StarSchema:
    """Open the published tables if ``root_dir`` is a warehouse, else the initial source snapshots."""
    folder = Folder(spark, str(root_dir))
    if any(folder.has(entity.published_table) for entity in ENTITIES):
        return Warehouse(spark, root_dir)
    return Source(spark, root_dir)
