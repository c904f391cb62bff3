"""Data quality logs for the sales load, and the strict policy's checks."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ROW_KEY, Batch
from tillhouse.functions.literals import literal_dataframe
from tillhouse.functions.sales_rules import first_issue, has_issue
from tillhouse.operators.numbering import number_rows_by_group
from tillhouse.operators.validation import ValidationResult
from tillhouse.sources.stored import StoredTable

# Names and failure messages of the strict policy's checks, in execution order.
EXISTENCE_CHECK = "Records Existence"
EXISTENCE_FAILURE = "No records found for the provided BatchId in the staging table."
EMPTINESS_CHECK = "Field Emptiness Check"
EMPTINESS_FAILURE = (
    "One or more records have empty receipt, unitsSold, idStore, or idProduct fields."
)


class CheckResult(NamedTuple):
    """The result of one check; ``failure`` is None if it passed."""

    name: str
    failure: str | None


def run_strict_checks(result: ValidationResult) -> Iterator[CheckResult]:
    """Yield the strict policy's check results for a batch, stopping after the first failure."""
    yield CheckResult(
        EXISTENCE_CHECK, None if result.source_rows else EXISTENCE_FAILURE
    )
    if result.source_rows:
        yield CheckResult(
            EMPTINESS_CHECK, EMPTINESS_FAILURE if result.unfilled else None
        )


class _BatchLog:
    """A log partitioned by batch, with ids that increase across batches.

    A batch that fails key or length validation is rejected before any policy applies and is not
    logged. A batch that already has entries is skipped, so a restarted load writes no duplicates.
    """

    def __init__(self, table: StoredTable):
        self.table = table

    def read(self) -> DataFrame:
        return self.table.read()

    def _is_due(self, batch_id: int, result: ValidationResult) -> bool:
        return not result.error and not self.table.holds(batch_id)

    def _append(self, df: DataFrame, sort_key: str, counts: Mapping[int, int]) -> None:
        """Assign log ids and write the entries. ``counts`` is the number of entries per batch."""
        last_id = self.table.note.get("last_id", 0)
        numbered_df = number_rows_by_group(
            df, ["batch_id"], [*counts.items()], sort_key, "log_id", last_id
        )
        self.table.overwrite_partitions(
            numbered_df, note={"last_id": last_id + sum(counts.values())}
        )


class IssueLog(_BatchLog):
    """The lenient policy's log: one entry per invalid line, recording its first issue."""

    SCHEMA = "batch_id bigint, row_key string, issue string, logged_at timestamp_ntz, log_id bigint"

    def add(
        self, staged_df: DataFrame, results: Mapping[int, ValidationResult]
    ) -> None:
        """Log the invalid lines in ``staged_df`` for the batches in ``results``."""
        issue_counts = {
            batch_id: result.flagged
            for batch_id, result in results.items()
            if self._is_due(batch_id, result)
        }
        if not any(issue_counts.values()):
            return
        log_df = staged_df.where(
            F.col("row_batch").isin(list(issue_counts)) & has_issue()
        ).select(
            F.col("row_batch").alias("batch_id"),
            ROW_KEY,
            first_issue().alias("issue"),
            F.col("row_created").alias("logged_at"),
        )
        self._append(log_df, ROW_KEY, issue_counts)


class CheckLog(_BatchLog):
    """The strict policy's log: Pass or Fail per batch and check."""

    SCHEMA = (
        "batch_id bigint, check_type string, check_result string, error_message string, "
        "logged_at timestamp_ntz, log_id bigint"
    )

    def add(
        self, batches: Sequence[Batch], results: Mapping[int, ValidationResult]
    ) -> None:
        """Log the check results of the given batches."""
        entries = [
            (
                batch.batch_id,
                name,
                "Fail" if failure else "Pass",
                failure,
                batch.started_at,
                step,
            )
            for batch in batches
            if self._is_due(batch.batch_id, results[batch.batch_id])
            for step, (name, failure) in enumerate(
                run_strict_checks(results[batch.batch_id])
            )
        ]
        if entries:
            schema = self.SCHEMA.replace("log_id", "step")
            counts = Counter(batch_id for batch_id, *_ in entries)
            self._append(
                literal_dataframe(self.table.spark, entries, schema), "step", counts
            )
