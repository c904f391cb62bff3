"""Base class for streaming jobs, covering startup, checkpointing and backlog processing."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.entities import Entity
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.copies import Source

BYTES_PER_TRIGGER = 16 * 2**30

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already configured.

    The default provider keeps state on the heap, which state that never expires would exhaust.
    """
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


class FeedJob(ABC):
    """A streaming job that reads the source's batch tables and writes to the warehouse.

    The checkpoint is stored in the warehouse alongside the job's tables, so a job restarted on
    the same warehouse resumes without data loss or duplicates.
    """

    name: str
    entities: tuple[Entity, ...]

    def __init__(self, source: Source, warehouse: Warehouse):
        self.source = source
        self.warehouse = warehouse

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Define the transformations and sink, given one input stream per entity."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self, every: str | None = None, bytes_per_trigger: int = BYTES_PER_TRIGGER
    ) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, such as '1 minute'.

        Without an interval, the query processes the available files and then stops.
        """
        streams = [
            self.source.feed(entity, bytes_per_trigger) for entity in self.entities
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = f"{self.warehouse.folder}/_checkpoints/{self.name}"
        writer = (
            self._writer(*streams)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.source.spark):
            return writer.start()

    def run(self, every: str | None = None) -> DataFrame:
        """Start the stream, wait until it has caught up or is stopped, and return the result."""
        self.start(every).awaitTermination()
        return self.result()
