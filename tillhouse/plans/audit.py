"""Load audit log recording when each batch started and how it ended."""

import json
import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.literals import literal_dataframe
from tillhouse.sources.files import Folder

STARTED = "started"
INTERRUPTED = "interrupted"
SUCCEEDED = "succeeded"
FAILED = "failed"

_FINAL_EVENT = re.compile(rf"(?P<batch_id>\d+)-(?P<status>{SUCCEEDED}|{FAILED})-")
_COUNTS = ("source_rows", "inserted", "updated", "flagged")
_SCHEMA = (
    "entity string, batch_id bigint, status string, source_rows bigint, inserted bigint, "
    "updated bigint, flagged bigint, error string, application_id string, recorded_at timestamp_ntz"
)


class LoadAudit:
    """An append-only event log, stored as one small JSON file per event.

    A batch is finished once it has 'succeeded', or 'failed' because of its data. A batch that only
    'started', or was 'interrupted' by an error unrelated to its data, is retried by the next run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def record(
        self,
        entity: Entity,
        batch_id: int,
        status: str,
        error: str | None = None,
        **counts: int,
    ) -> None:
        """Append an event. Omitted counts default to 0."""
        event = {
            "entity": entity.name,
            "batch_id": batch_id,
            "status": status,
            **dict.fromkeys(_COUNTS, 0),
            **counts,
            "error": error,
            "application_id": self._spark.sparkContext.applicationId,
            "recorded_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
        }
        event_path = (
            f"{self._chapter(entity)}/{batch_id}-{status}-{uuid.uuid4().hex[:12]}.json"
        )
        self._folder.add_text(event_path, json.dumps(event) + "\n")

    def start_over(self, entity: Entity) -> None:
        """Reset all of the entity's batches to pending. Earlier event files are retained."""
        self._folder.add_text(f"{self._chapter(entity, ahead=1)}/_started_over", "")

    def events(self, *entities: Entity) -> DataFrame:
        """Return the events of the given entities (default: all) since each was last reset."""
        event_dirs = filter(self._folder.has, map(self._chapter, entities or ENTITIES))
        if paths := [f"{self._folder.path}/{event_dir}" for event_dir in event_dirs]:
            return self._spark.read.schema(_SCHEMA).json(paths)
        return literal_dataframe(self._spark, [], _SCHEMA)

    def outcomes(self, *entities: Entity) -> DataFrame:
        """Return one row per finished batch with its status, row counts and error."""
        return (
            self.events(*entities)
            .where(F.col("status").isin(SUCCEEDED, FAILED))
            .select("entity", "batch_id", "status", *_COUNTS, "error")
        )

    def finished_batches(self, entity: Entity) -> set[int]:
        """Return the finished batch ids, parsed from file names without running a Spark job."""
        return set(self._final_states(entity))

    def failed_batches(self) -> set[tuple[str, int]]:
        """Return the entity name and batch id of every rejected batch."""
        return {
            (entity.name, batch_id)
            for entity in ENTITIES
            for batch_id, status in self._final_states(entity).items()
            if status == FAILED
        }

    def _final_states(self, entity: Entity) -> dict[int, str]:
        matches = map(_FINAL_EVENT.match, self._folder.names(self._chapter(entity)))
        return {int(match["batch_id"]): match["status"] for match in matches if match}

    def _chapter(self, entity: Entity, ahead: int = 0) -> str:
        """Return the entity's event folder, numbered by a generation that each reset increments."""
        generation = max(map(int, self._folder.names(entity.name)), default=0)
        return f"{entity.name}/{generation + ahead}"
