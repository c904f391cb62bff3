"""Batch loading for an entity: stage, validate, log, upsert, clear staging, and audit."""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CALENDAR, ENTITIES, FIRST_BATCH, SALES, Batch, Entity
from tillhouse.functions.sales_rules import (
    ALL_LINES,
    VALID_LINES,
    is_admitted,
    first_issue,
)
from tillhouse.operators.staging import (
    fill_defaults,
    to_published_schema,
    to_staging_schema,
    group_batches_for_staging,
)
from tillhouse.operators.validation import (
    ValidationResult,
    compute_validation_counts,
    collect_validation_results,
)
from tillhouse.plans.audit import FAILED, INTERRUPTED, STARTED, SUCCEEDED
from tillhouse.plans.logs import run_strict_checks
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import checkpointed, run_concurrently
from tillhouse.sources.copies import Source
from tillhouse.sources.ranged import range_start

logger = logging.getLogger(__name__)

LOGGED = "logged"
PUBLISHED = "published"


@dataclass(frozen=True)
class LoadPolicy:
    """Row handling options for a load. The last four fields apply to sales only.

    restamp: audit columns to update when a batch contains an existing key.
    fill_defaults: replace nulls with the entity's defaults.
    log_issues: write each invalid line's first issue to the issue log.
    quarantine_issues: write invalid lines in full to quarantine instead of the fact table.
    require_filled: reject a batch with no rows or an empty field, and write the check log.
    adopt_history: load the initial snapshot as is, since it predates the validation rules.
    """

    name: str
    restamp: tuple[str, ...] = ("row_modified",)
    fill_defaults: bool = True
    log_issues: bool = False
    quarantine_issues: bool = False
    require_filled: bool = False
    adopt_history: bool = False

    def __str__(self) -> str:
        return self.name


STANDARD = LoadPolicy("standard")
PLAIN = LoadPolicy("plain", restamp=("row_batch", "row_modified"), fill_defaults=False)
LENIENT = LoadPolicy("lenient", restamp=(), log_issues=True)
QUARANTINE = LoadPolicy("quarantine", restamp=(), quarantine_issues=True)
STRICT = LoadPolicy("strict", require_filled=True, adopt_history=True)

SALES_POLICIES = (LENIENT, QUARANTINE, STRICT, PLAIN)


def get_default_policy(entity: Entity) -> LoadPolicy:
    """Return LENIENT for sales, PLAIN for the calendar, and STANDARD otherwise.

    PLAIN makes each calendar row record the last batch that contained it.
    """
    return {CALENDAR: PLAIN, SALES: LENIENT}.get(entity, STANDARD)


class BatchesRejected(Exception):
    """Raised when a run completes with rejected ``batches``, listed as (entity, batch id)."""

    def __init__(self, batches: Iterable[tuple[str, int]]):
        self.batches = sorted(batches)
        names = ", ".join(
            f"{entity} batch {batch_id}" for entity, batch_id in self.batches
        )
        super().__init__(f"Rejected {names}. The load audit has the reasons.")


@contextmanager
def raising_on_rejections(warehouse: Warehouse) -> Iterator[None]:
    """Raise :class:`BatchesRejected` at the end of the block if its loads rejected any batch."""
    previously_failed = warehouse.audit.failed_batches()
    yield
    if rejected := warehouse.audit.failed_batches() - previously_failed:
        raise BatchesRejected(rejected)


class LoadStep(NamedTuple):
    """A step that a batch has completed, and whether it is the run's last batch to publish."""

    batch_id: int
    reached: str
    is_last: bool


class EntityLoader:
    """Loads batches of one entity from source rows into its published table.

    Each step is idempotent and is persisted before the next begins. The load can therefore
    be interrupted at any point, and a later run resumes it from the warehouse state.

    Up to ``batches_per_upsert`` pending batches are published together, with the same result as
    loading them sequentially, so that a backlog rewrites the table once rather than once per batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        entity: Entity,
        policy: LoadPolicy | None = None,
        batches_per_upsert: int = 32,
    ):
        self.warehouse = warehouse
        self.entity = entity
        self.policy = policy or get_default_policy(entity)
        self.batches_per_upsert = batches_per_upsert
        self._staging = warehouse.staging(entity)

    def run(self, source_df: DataFrame, batches: Sequence[Batch]) -> None:
        """Load the unfinished batches from ``source_df``, which must have a ``batch_id`` column."""
        for step in self.steps(source_df, batches):
            logger.info("%s batch %d %s", self.entity.name, step.batch_id, step.reached)

    def steps(
        self, source_df: DataFrame, batches: Sequence[Batch]
    ) -> Iterator[LoadStep]:
        """Load like :meth:`run`, yielding after every step so that the caller can stop."""
        self.warehouse.create(self.entity)
        finished_ids = self.warehouse.audit.finished_batches(self.entity)
        pending = sorted(
            batch for batch in batches if batch.batch_id not in finished_ids
        )
        unfinished_ids = {batch.batch_id for batch in pending}
        for batch in pending:
            self._record(batch.batch_id, STARTED)
        try:
            for step in self._load(source_df, pending):
                if step.reached in (SUCCEEDED, FAILED):
                    unfinished_ids.remove(step.batch_id)
                yield step
        except Exception as exc:
            for batch_id in sorted(unfinished_ids):
                self._record(batch_id, INTERRUPTED, error=str(exc))
            raise

    def _load(
        self, source_df: DataFrame, batches: Sequence[Batch]
    ) -> Iterator[LoadStep]:
        counts_df = self._stage_and_check(source_df, batches)
        results = collect_validation_results(counts_df)
        range_counts_df = self._census(counts_df)
        if self.policy.require_filled:
            self.warehouse.check_log.add(batches, results)
        accepted_ids = []
        for batch in batches:
            result = results[batch.batch_id]
            if error := self._rejection(result):
                logger.warning(
                    "%s batch %d: %s", self.entity.name, batch.batch_id, error
                )
                self._record(
                    batch.batch_id, FAILED, error=error, source_rows=result.source_rows
                )
                yield LoadStep(batch.batch_id, FAILED, is_last=False)
            else:
                accepted_ids.append(batch.batch_id)
        for group in self._upsert_groups(accepted_ids):
            for batch_id, status in self._publish(
                {b: results[b] for b in group}, range_counts_df
            ):
                yield LoadStep(batch_id, status, is_last=batch_id == accepted_ids[-1])

    def _stage_and_check(
        self, source_df: DataFrame, batches: Sequence[Batch]
    ) -> DataFrame:
        """Stage any unstaged batches, then compute validation counts for all batches together."""
        unstaged = [
            batch for batch in batches if not self._staging.holds(batch.batch_id)
        ]
        for group in group_batches_for_staging(source_df, unstaged):
            group_df = to_staging_schema(source_df, self.entity, group)
            if len(group) == 1:
                self._staging.overwrite_partition(group_df, group[0].batch_id)
            else:
                self._staging.overwrite_partitions(group_df)
        staged_df = self._staging.read(batch.batch_id for batch in batches)
        key = self.entity.key
        return checkpointed(
            compute_validation_counts(
                staged_df, self.entity, range_start(key).alias(key)
            )
        )

    def _census(self, counts_df: DataFrame) -> DataFrame:
        """Return the number of rows that the policy accepts per batch and key range."""
        accepted = F.col("source_rows") - (
            F.col("flagged") if self.policy.quarantine_issues else 0
        )
        return counts_df.where(accepted > 0).select(
            F.col("batch_id").alias("row_batch"),
            self.entity.key,
            accepted.alias("count"),
        )

    def _rejection(self, result: ValidationResult) -> str | None:
        if result.error or not self.policy.require_filled:
            return result.error
        return next(
            (check.failure for check in run_strict_checks(result) if check.failure),
            None,
        )

    def _upsert_groups(self, batch_ids: list[int]) -> Iterator[list[int]]:
        """Split the batch ids into one group per upsert.

        The initial snapshot gets its own group: it is far larger, and needs no merge by itself.
        """
        start = int(FIRST_BATCH.batch_id in batch_ids)
        if start:
            yield batch_ids[:start]
        for offset in range(start, len(batch_ids), self.batches_per_upsert):
            yield batch_ids[offset : offset + self.batches_per_upsert]

    def _publish(
        self, results: Mapping[int, ValidationResult], range_counts_df: DataFrame
    ) -> Iterator[tuple[int, str]]:
        df = self._staging.read(results)
        if self.policy.log_issues:
            self.warehouse.issue_log.add(df, results)
        if self.policy.quarantine_issues:
            invalid_df = df.withColumn("issue", first_issue()).dropna(subset="issue")
            quarantine = self.warehouse.quarantine
            quarantine.overwrite_partitions(quarantine.clustered(invalid_df))
        for batch_id in results:
            yield batch_id, LOGGED

        filter_rule = VALID_LINES if self.policy.quarantine_issues else ALL_LINES
        df = df.where(is_admitted(filter_rule))
        if self.policy.fill_defaults:
            df = fill_defaults(df, self.entity)
        insert_counts = self.warehouse.published(self.entity).upsert(
            to_published_schema(df, self.entity),
            list(results),
            self.policy.restamp,
            filter_rule,
            range_counts_df,
        )
        for batch_id, result in results.items():
            yield batch_id, PUBLISHED
            quarantined_count = result.flagged if self.policy.quarantine_issues else 0
            self._staging.drop_partitions([batch_id])
            self._record(
                batch_id,
                SUCCEEDED,
                source_rows=result.source_rows,
                inserted=insert_counts[batch_id],
                updated=result.source_rows
                - quarantined_count
                - insert_counts[batch_id],
                flagged=result.flagged,
            )
            yield batch_id, SUCCEEDED

    def _record(self, batch_id: int, status: str, **details) -> None:
        self.warehouse.audit.record(self.entity, batch_id, status, **details)


def load_entity(
    source: Source,
    warehouse: Warehouse,
    entity: Entity,
    policy: LoadPolicy | None = None,
    cutoff: datetime | None = None,
) -> None:
    """Load the entity's initial snapshot and its pending batches.

    If ``cutoff`` is given, incremental batches are loaded only if they started before it.
    """
    loader = EntityLoader(warehouse, entity, policy)
    if loader.policy.adopt_history:
        bootstrap_without_validation(source, warehouse, entity)
    registered = source.registered_batches(entity)
    eligible = [
        batch for batch in registered if cutoff is None or batch.started_at < cutoff
    ]
    loader.run(source.all_copies(entity), [FIRST_BATCH, *eligible])


def load_entities(
    source: Source,
    warehouse: Warehouse,
    entities: Sequence[Entity] = ENTITIES,
    sales_policy: LoadPolicy = LENIENT,
    cutoff: datetime | None = None,
) -> None:
    """Run :func:`load_entity` for several entities concurrently.

    Facts reference source ids, so there are no load dependencies between entities.
    """

    def load(entity: Entity) -> None:
        policy = sales_policy if entity == SALES else None
        load_entity(source, warehouse, entity, policy, cutoff)

    run_concurrently(source.spark, load, entities)


def bootstrap_without_validation(
    source: Source, warehouse: Warehouse, entity: Entity
) -> None:
    """Publish the initial snapshot without validation or defaults, unless its load has finished.

    This loads historical data that predates the rules which later batches must meet.
    """
    audit = warehouse.audit
    batch_id = FIRST_BATCH.batch_id
    if batch_id in audit.finished_batches(entity):
        return
    warehouse.create(entity)
    audit.record(entity, batch_id, STARTED)
    snapshot_df = to_published_schema(
        to_staging_schema(source.first_copy(entity), entity, [FIRST_BATCH]), entity
    )
    insert_count = warehouse.published(entity).upsert(snapshot_df, [batch_id])[batch_id]
    audit.record(
        entity, batch_id, SUCCEEDED, source_rows=insert_count, inserted=insert_count
    )
