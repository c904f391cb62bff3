"""From raw documents to packed training sequences, in five stages.

Each stage takes the previous stage's output and the corpus directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input columns.

Null and empty texts pass every filter and are packed as an EOS token. Rows with a null ``doc_id``
are scored for toxicity and packed, but skip deduplication and decontamination. The second stage
deduplicates rows that share an id. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    DECISION_THRESHOLD,
    read_table,
    train_corpus_toxicity_model,
    build_training_pieces,
)
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.labelled import score
from tillhouse.llm.near_copies import drop_near_duplicates
from tillhouse.llm.passages import drop_repeated_passages
from tillhouse.llm.scratch import materialize
from tillhouse.session import build_session, new_scratch_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels."""
    return docs.where(
        score(train_corpus_toxicity_model(spark, sf_dir)) < DECISION_THRESHOLD
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars`` if present."""
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with token ids and sequence position."""
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces.

    Each stage's output is materialized as Parquet in a subdirectory named after the stage.
    ``output_dir`` defaults to a new directory in the cluster's shared scratch space.
    """
    output_dir = output_dir or new_scratch_dir(spark)
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), f"{output_dir}/{name}")
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_dir, arguments.output_dir)
