"""Transformations from source rows to the staging and published warehouse schemas."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampNTZType

from tillhouse.entities import FIRST_BATCH, Batch, Entity
from tillhouse.functions.literals import literal_array
from tillhouse.functions.text import to_smallint
from tillhouse.operators.large_groups import estimate_num_tasks


def to_staging_schema(
    source_df: DataFrame, entity: Entity, batches: Sequence[Batch]
) -> DataFrame:
    """Convert the given batches' rows to the staging schema, adding the batch id and start time.

    ``source_df`` holds source rows with a ``batch_id``. All casts are widening, so no value can
    fail staging, and a rejected batch can be inspected as it was received.
    """
    batch_ids = [batch.batch_id for batch in batches]
    start_times = F.map_from_arrays(
        literal_array(batch_ids, LongType()),
        literal_array([batch.started_at for batch in batches], TimestampNTZType()),
    )
    return source_df.where(F.col("batch_id").isin(batch_ids)).select(
        F.col(entity.source_key).cast(entity.key_type).alias(entity.key),
        *(F.col(a.name).cast(a.staged_type) for a in entity.attributes),
        F.col("batch_id").alias("row_batch"),
        start_times[F.col("batch_id")].alias("row_created"),
    )


def group_batches_for_staging(
    source_df: DataFrame, batches: Sequence[Batch]
) -> Iterator[list[Batch]]:
    """Split the ordered ``batches`` into groups, one per staging write.

    A multi-batch write makes every task sort its rows by batch, so batches are grouped only while
    their combined rows fit in one task. A larger batch is written alone and needs no sort. The
    initial load is always written alone, without being counted.
    """
    pending = list(batches)
    if pending and pending[0].batch_id == FIRST_BATCH.batch_id:
        yield [pending.pop(0)]
    row_counts = dict.fromkeys((batch.batch_id for batch in pending), 0)
    if len(pending) > 1:
        pending_df = source_df.where(F.col("batch_id").isin(list(row_counts)))
        row_counts.update(pending_df.groupBy("batch_id").count().collect())
    group, group_size = [], 0
    for batch in pending:
        if (
            group
            and estimate_num_tasks(
                source_df.sparkSession, group_size + row_counts[batch.batch_id]
            )
            > 1
        ):
            yield group
            group, group_size = [], 0
        group.append(batch)
        group_size += row_counts[batch.batch_id]
    if group:
        yield group


def fill_defaults(
    df: DataFrame, entity: Entity, only: Sequence[str] | None = None
) -> DataFrame:
    """Fill nulls with the entity's declared defaults, optionally limited to the ``only`` columns."""
    defaults = {a.name: a.default for a in entity.attributes if a.default is not None}
    return df.fillna({name: defaults[name] for name in only or defaults})


def cast_numeric_labels(df: DataFrame, entity: Entity) -> DataFrame:
    """Cast the entity's numeric label columns to smallint."""
    label_cols = [
        attribute.name for attribute in entity.attributes if attribute.number_label
    ]
    return df.withColumns({name: to_smallint(F.col(name)) for name in label_cols})


def to_published_schema(staged_df: DataFrame, entity: Entity) -> DataFrame:
    """Convert staged rows to the published schema, except for the surrogate key."""
    return cast_numeric_labels(staged_df, entity).withColumn(
        "row_modified", F.col("row_created")
    )
