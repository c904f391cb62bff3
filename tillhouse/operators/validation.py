"""Key, not-null, length and type rules. Parquet enforces none, so they are checked as queries."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import SALES, Entity
from tillhouse.functions.numbers import total
from tillhouse.functions.sales_rules import has_empty_field, has_issue
from tillhouse.functions.text import is_longer_than, to_smallint
from tillhouse.operators.large_groups import spread_by_size, estimate_num_tasks

_MIN_ROWS_PER_BLOCK = 8


@dataclass(frozen=True)
class ColumnRule:
    """A column validation rule: a problem label and the predicate that detects it."""

    column: str
    problem: str
    broken: Column


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating one batch. The defaults describe an empty batch.

    ``error`` is the reason the whole batch cannot be loaded. ``flagged`` and ``unfilled`` count
    the sale lines that fail the lenient and strict policy checks, respectively.
    """

    source_rows: int = 0
    flagged: int = 0
    unfilled: int = 0
    error: str | None = None


def build_column_rules(entity: Entity, key: str) -> list[ColumnRule]:
    """Build validation rules from the entity definition, for rows keyed by ``key``."""
    rules = [ColumnRule(key, "missing", F.col(key).isNull())]
    for attribute in entity.attributes:
        name = attribute.name
        value = F.col(attribute.name)
        if attribute.required:
            rules.append(ColumnRule(name, "missing", value.isNull()))
        if attribute.max_length:
            rules.append(
                ColumnRule(
                    name, "too_long", is_longer_than(value, attribute.max_length)
                )
            )
        if attribute.number_label:
            cast_failed = value.isNotNull() & to_smallint(value).isNull()
            rules.append(ColumnRule(name, "not_smallint", cast_failed))
    return rules


def find_rule_violations(source_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per source row and column that violates a rule, deduplicating resent rows."""
    violations = [
        F.when(
            rule.broken,
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.lit(rule.problem).alias("problem"),
                F.col(rule.column).cast("string").alias("bad_value"),
            ),
        )
        for rule in build_column_rules(entity, entity.source_key)
    ]
    return (
        source_df.where(F.coalesce(*violations).isNotNull())
        .select("row_no", "batch_id", F.inline(F.array_compact(F.array(*violations))))
        .distinct()
    )


def find_duplicate_keys(source_df: DataFrame, entity: Entity) -> DataFrame:
    """Return keys duplicated within a batch, with counts of rows and distinct ``versions``."""
    key = entity.source_key
    return (
        source_df.where(F.col(key).isNotNull())
        .groupBy("batch_id", key, *entity.attribute_names)
        .count()
        .groupBy("batch_id", key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("versions"))
        .where(F.col("row_count") > 1)
        .select(
            "batch_id",
            F.col(key).cast("string").alias("row_key"),
            "row_count",
            "versions",
        )
    )


def _repartition_if_fragmented(df: DataFrame, *block_cols: str) -> DataFrame:
    """Repartition by ``block_cols`` if the current partitions contain many sparse blocks."""
    block_hashes = df.select(
        F.xxhash64(F.spark_partition_id(), *block_cols).alias("met")
    )
    num_rows, num_blocks = block_hashes.agg(
        F.count("*"), F.approx_count_distinct("met")
    ).first()
    if (
        num_rows >= num_blocks * _MIN_ROWS_PER_BLOCK
        or estimate_num_tasks(df.sparkSession, num_blocks) == 1
    ):
        return df
    return spread_by_size(df, num_blocks, *block_cols)


def compute_validation_counts(
    staged: DataFrame, entity: Entity, *extra_group_cols: Column
) -> DataFrame:
    """Compute :class:`ValidationResult` counts and violation counts (``faults``) per ``batch_id``.

    ``extra_group_cols`` can subdivide batches by functions of the key; the counts remain additive.

    Distinct keys are counted exactly, using one bitmap per block of 64 consecutive keys, so a
    task holds one set of counters per block rather than per key. Sparse or unordered keys gain
    little from this. A preliminary scan of just the keys detects that case, and the blocks are
    then repartitioned across as many tasks as needed.
    """
    rules = build_column_rules(entity, entity.key)
    violations = {f"{rule.column} {rule.problem}": rule.broken for rule in rules}
    source_id = F.col(entity.key).cast("bigint")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(source_id, 64).cast("int")
    )
    group_cols = [F.col("row_batch").alias("batch_id"), *extra_group_cols]
    is_sales = entity == SALES
    df = staged.withColumn("_block", F.shiftright(source_id, 6))
    df = _repartition_if_fragmented(df, "row_batch", "_block")
    block_counts = df.groupBy(*group_cols, "_block").agg(
        F.count("*").alias("source_rows"),
        F.count_if(has_issue() if is_sales else F.lit(False)).alias("flagged"),
        F.count_if(has_empty_field() if is_sales else F.lit(False)).alias("unfilled"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
        (F.count(source_id) - F.bit_count(F.bit_or(bitmask))).alias("repeats"),
    )
    duplicate_count = total("repeats").alias(f"{entity.key} repeated")
    return block_counts.groupBy(block_counts.columns[: len(group_cols)]).agg(
        *(F.sum(name).alias(name) for name in ("source_rows", "flagged", "unfilled")),
        F.struct(
            *(F.sum(name).alias(name) for name in violations), duplicate_count
        ).alias("faults"),
    )


def collect_validation_results(counts_df: DataFrame) -> Mapping[int, ValidationResult]:
    """Collect validation results by batch id. Empty batches map to the default result."""
    by_batch = counts_df.select("*", "faults.*").groupBy("batch_id")
    rule_names = counts_df.select("faults.*").columns
    results = defaultdict(ValidationResult)
    for row in by_batch.sum(
        "source_rows", "flagged", "unfilled", *rule_names
    ).collect():
        batch_id, source_rows, flagged, incomplete, *violation_counts = row
        errors = [
            f"{name} in {n} row(s)"
            for name, n in zip(rule_names, violation_counts, strict=True)
            if n
        ]
        results[batch_id] = ValidationResult(
            source_rows, flagged, incomplete, "; ".join(errors) or None
        )
    return results


def validate_batches(
    staged: DataFrame, entity: Entity
) -> Mapping[int, ValidationResult]:
    """Validate staged rows and return the results by batch id."""
    return collect_validation_results(compute_validation_counts(staged, entity))


def get_valid_batch_ids(results: Mapping[int, ValidationResult]) -> list[int]:
    """Return the ids of the batches that passed validation, oldest first."""
    return sorted(batch_id for batch_id, result in results.items() if not result.error)
