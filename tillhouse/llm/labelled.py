"""Shared classifier utilities: training data sampling, held-out folds and column scoring."""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    split_batch,
    select_id_and_text,
    limit_arrow_batch_size,
    text_or_empty,
)

SCORING_BATCH_BYTES = 1 << 20


class TextModel(Protocol):
    def score_texts(self, texts: pa.Array) -> np.ndarray: ...


def score(model: TextModel, text_col: str = "text") -> Column:
    """Score the full text in ``text_col`` from 0 to 1, treating null as empty.

    No other column is read, so identical texts get identical scores and every row is scored.
    """
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = split_batch(pa.record_batch({"text": texts}), SCORING_BATCH_BYTES)
        return pa.array(
            np.concatenate([[], *(model.score_texts(b["text"]) for b in batches)])
        )

    return score_texts(text_or_empty(text_col))


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def sample_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_examples`` labelled documents.

    Documents are selected by id hash, so the sample is deterministic and small enough to broadcast.
    Labels other than 0 and 1 are ignored. If an id has several labels or texts, the maximum is
    used.
    """
    sample = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = select_id_and_text(docs).join(F.broadcast(sample), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))
