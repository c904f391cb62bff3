"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet directory that it is reading, and a failed overwrite leaves a
partial table. Each commit therefore writes its data to a new directory, then adds a small version
file that maps each partition to its current directories::

    fact_sales/
        _versions/7.json
        write=1-5f0c9a1e/key_range=0/part-....parquet
        write=7-c41b77d2/key_range=131072/part-....parquet

Readers use the latest version file, so a job that fails before writing it leaves the table
unchanged. A table supports one writer at a time.

Superseded directories are deleted only if the same Spark application wrote them. Those from
earlier applications are left for a retention job, which can list them with ``unused_paths``.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.files import Folder

MAX_FOLDERS_PER_PARTITION = 8
# Rows are rewritten often, and zstd compresses string keys much better than Snappy.
COMPRESSION = "zstd"

_VERSIONS_DIR = "_versions"
_UNPARTITIONED = ""

Partition = int | str

# Writes from this run that are still on disk, with their directories, by (application ID, table).
_WRITTEN: dict[tuple[str, str], dict[str, dict[str, str]]] = {}


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: str | None = None
    partition_by: str | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    note: dict = field(default_factory=dict)


def _read_latest_version(folder: Folder, cached: _Version) -> _Version:
    if cached.number and not folder.has(f"{_VERSIONS_DIR}/{cached.number + 1}.json"):
        return cached
    numbers = [
        int(n.removesuffix(".json"))
        for n in folder.names(_VERSIONS_DIR)
        if n.endswith(".json")
    ]
    if not numbers:
        return _Version()
    return _Version(
        **json.loads(folder.read_text(f"{_VERSIONS_DIR}/{max(numbers)}.json"))
    )


def _find_unreferenced_folders(
    writes: dict[str, dict[str, str]], *versions: _Version
) -> set[str]:
    """Return the directories in ``writes`` that none of ``versions`` references.

    If a write is entirely unreferenced, return its root directory instead of its partitions.
    """
    in_use = set().union(
        *(paths for version in versions for paths in version.folders.values())
    )
    unused = set()
    for write, folders in writes.items():
        unused |= (
            {write}
            if in_use.isdisjoint(folders.values())
            else set(folders.values()) - in_use
        )
    return unused


class StoredTable:
    """A table with a declared schema, optionally partitioned by one column.

    Partition values are integers or simple strings such as ``2021-04``, never null. Each commit
    may include a ``note``: a small amount of metadata, such as the last assigned ID, that is
    committed atomically with the data. ``rows_per_file`` limits the rows in each output file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        rows_per_file: int | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.rows_per_file = rows_per_file
        self._struct = StructType.fromDDL(schema)
        self._folder = Folder(spark, path)
        self._known = _Version()
        registry_key = spark.sparkContext.applicationId, self._folder.path
        self._written_here = _WRITTEN.setdefault(registry_key, {})

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table using its stored schema."""
        version = _read_latest_version(Folder(spark, path), _Version())
        if not version.number:
            raise FileNotFoundError(f"There is no stored table at {path}.")
        return cls(spark, path, version.schema, version.partition_by)

    @property
    def columns(self) -> list[str]:
        return self._struct.names

    @property
    def version(self) -> int:
        """The number of commits to the table; 0 if it has never been written."""
        return self._current().number

    @property
    def note(self) -> dict:
        """The metadata of the latest commit."""
        return self._current().note

    @property
    def partitions(self) -> list[str]:
        """The values of the non-empty partitions, as they appear in directory names."""
        return sorted(self._current().folders)

    def holds(self, partition: Partition) -> bool:
        """Return whether the partition has rows."""
        return str(partition) in self._current().folders

    def paths(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        """Return the Parquet directories for the whole table or the given partitions."""
        folders = self._current().folders
        selected = (
            folders.keys()
            if partitions is None
            else folders.keys() & map(str, partitions)
        )
        return [
            f"{self._folder.path}/{name}"
            for p in sorted(selected)
            for name in folders[p]
        ]

    def fragmented(self, partitions: Iterable[Partition]) -> list[Partition]:
        """Return the subset of ``partitions`` that should be compacted rather than appended to."""
        folders = self._current().folders
        return [
            p
            for p in partitions
            if len(folders.get(str(p), [])) >= MAX_FOLDERS_PER_PARTITION
        ]

    def unused_paths(self) -> list[str]:
        """List unreferenced directories, for a retention job that runs between loads."""
        names = [name for name in self._folder.names() if name.startswith("write=")]
        unused = _find_unreferenced_folders(
            {name: self._folders_in(name) for name in names}, self._current()
        )
        return [f"{self._folder.path}/{folder}" for folder in sorted(unused)]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current table, or only the given partitions without listing the others."""
        paths = self.paths(partitions)
        if not paths:
            null_columns = [
                F.lit(None).cast(f.dataType).alias(f.name) for f in self._struct
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(self.columns)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``rows``."""
        return [row[0] for row in rows.select(self.partition_by).distinct().collect()]

    def clustered(self, rows: DataFrame, *order: str) -> DataFrame:
        """Rebalance and sort ``rows`` to avoid small files; large partitions span many tasks."""
        rebalanced = rows.hint("rebalance", self.partition_by)
        return rebalanced.sortWithinPartitions(self.partition_by, *order)

    def overwrite(self, rows: DataFrame, note: dict | None = None) -> None:
        """Overwrite the whole table, including its stored schema."""
        base = _read_latest_version(self._folder, self._known)
        self._commit(base, self._write(rows, base), note)
        self._discard_unused(base)

    def overwrite_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition] = (),
        note: dict | None = None,
    ) -> None:
        """Overwrite the partitions in ``rows`` and truncate any others listed in ``partitions``."""
        base = self._current()
        self._commit(
            base, self._without(base, partitions) | self._write(rows, base), note
        )
        self._discard_unused(base)

    def overwrite_partition(self, rows: DataFrame, partition: Partition) -> None:
        """Overwrite one partition. All ``rows`` must belong to it, which avoids a per-task sort."""
        base = self._current()
        new_folders = {} if rows.isEmpty() else self._write(rows, base, partition)
        self._commit(base, self._without(base, [partition]) | new_folders, None)
        self._discard_unused(base)

    def append(
        self,
        rows: DataFrame,
        truncate_partitions: Iterable[Partition] = (),
        note: dict | None = None,
        based_on: int | None = None,
    ) -> None:
        """Append ``rows`` after clearing the partitions in ``truncate_partitions``.

        If ``based_on`` is given, the write is rejected unless the table is still at that version.
        """
        base = self._current()
        if based_on not in (None, base.number):
            raise FileExistsError(f"{self._folder.path} was changed by another job.")
        folders = self._without(base, truncate_partitions)
        for value, new_folders in self._write(rows, base).items():
            folders[value] = folders.get(value, []) + new_folders
        self._commit(base, folders, note)
        self._discard_unused(base)

    def tidy(self) -> None:
        """Delete this run's data retained for the prior version, for tools that read every file."""
        self._current()
        self._discard_unused()

    def drop_partitions(self, partitions: Iterable[Partition]) -> None:
        """Drop the given partitions, leaving the others unchanged."""
        base = self._current()
        self._commit(base, self._without(base, partitions), base.note)
        self._discard_unused()

    def reset(self) -> None:
        """Create or replace the table as an empty table with the declared schema."""
        self._commit(_read_latest_version(self._folder, self._known), {}, None)
        self._discard_unused()

    def _current(self) -> _Version:
        self._known = _read_latest_version(self._folder, self._known)
        if self._known.number and self._known.schema != self.schema:
            raise ValueError(
                f"{self._folder.path} has another schema; reset or overwrite it."
            )
        return self._known

    @staticmethod
    def _without(
        version: _Version, partitions: Iterable[Partition]
    ) -> dict[str, list[str]]:
        dropped = set(map(str, partitions))
        return {
            value: paths
            for value, paths in version.folders.items()
            if value not in dropped
        }

    def _write(
        self, rows: DataFrame, base: _Version, only: Partition | None = None
    ) -> dict[str, list[str]]:
        name = f"write={base.number + 1}-{uuid.uuid4().hex[:12]}"
        typed_rows = rows.select([F.col(f.name).cast(f.dataType) for f in self._struct])
        path = f"{self._folder.path}/{name}"
        options = {"compression": COMPRESSION}
        if self.rows_per_file:
            options["maxRecordsPerFile"] = self.rows_per_file
        if only is None:
            typed_rows.write.options(**options).parquet(
                path, partitionBy=self.partition_by
            )
        else:
            folder = f"{path}/{self.partition_by}={only}"
            typed_rows.drop(self.partition_by).write.options(**options).parquet(folder)
        self._written_here[name] = self._folders_in(name)
        return {value: [folder] for value, folder in self._written_here[name].items()}

    def _folders_in(self, write_dir: str) -> dict[str, str]:
        if not self.partition_by:
            return {_UNPARTITIONED: write_dir}
        prefix = f"{self.partition_by}="
        names = (
            name for name in self._folder.names(write_dir) if name.startswith(prefix)
        )
        return {name.removeprefix(prefix): f"{write_dir}/{name}" for name in names}

    def _commit(
        self, base: _Version, folders: dict[str, list[str]], note: dict | None
    ) -> None:
        version = _Version(
            base.number + 1, self.schema, self.partition_by, folders, note or {}
        )
        self._folder.add_text(
            f"{_VERSIONS_DIR}/{version.number}.json", json.dumps(asdict(version))
        )
        self._known = version

    def _discard_unused(self, *retained_versions: _Version) -> None:
        """Delete superseded directories written by this run; nothing else is ever deleted.

        An overwrite retains the previous version because running queries may still be reading it.
        """
        unused = _find_unreferenced_folders(
            self._written_here, self._known, *retained_versions
        )
        for folder in unused:
            self._folder.discard(folder)
        for write in list(self._written_here):
            folders = self._written_here.pop(write)
            if write not in unused:
                self._written_here[write] = {
                    v: f for v, f in folders.items() if f not in unused
                }
