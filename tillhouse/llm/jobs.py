"""Entry points that apply the operators to the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import quality_rules
from tillhouse.llm.corpus import (
    DECISION_THRESHOLD,
    QUALITY_HELD_OUT,
    TOXICITY_HELD_OUT,
    read_documents,
    read_table,
    train_corpus_toxicity_model,
    build_training_pieces,
)
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.labelled import TextModel, in_fold, score
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_copies import find_near_duplicate_groups
from tillhouse.llm.passages import remove_spans, find_repeated_spans
from tillhouse.llm.quality_model import train_quality_model
from tillhouse.session import checkpointed


def _predict(docs: DataFrame, model: TextModel, held_out: Column) -> DataFrame:
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a character n-gram model trained on the labels."""
    docs = read_documents(spark, corpus_dir)
    return _predict(
        docs,
        train_corpus_toxicity_model(spark, corpus_dir),
        in_fold(**TOXICITY_HELD_OUT),
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with an additive model trained on the labels."""
    docs = read_documents(spark, corpus_dir)
    held_out = in_fold(**QUALITY_HELD_OUT)
    model = train_quality_model(
        docs, read_table(spark, corpus_dir, "labels").where(~held_out)
    )
    return _predict(docs, model, held_out)


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the standard policy."""
    metrics = checkpointed(
        quality_rules.compute_quality_metrics(read_documents(spark, corpus_dir))
    )
    return quality_rules.apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality_rules.BASE.keeps(F.col("failed_bits"))).alias("base_failed"),
        *("kept", "failed_bits", "policy_version"),
    )


def quality_rule_ablations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the documents and words that each quality rule removes under each policy."""
    metrics = checkpointed(
        quality_rules.compute_quality_metrics(read_documents(spark, corpus_dir))
    )
    return quality_rules.rule_ablations(metrics)


def near_copy_components(
    spark: SparkSession, corpus_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    docs = read_documents(spark, corpus_dir)
    return find_near_duplicate_groups(docs, MinHash(shingle_words)).drop("n_rows")


def deduplicated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    docs = read_documents(spark, corpus_dir).select("doc_id", "text")
    removed_words = F.aggregate(
        "spans", F.lit(0), lambda acc, s: acc + s["stop_word"] - s["first_word"]
    )
    return remove_spans(docs, find_repeated_spans(docs)).select(
        "doc_id",
        (F.size("spans") > 0).alias("has_repeats"),
        removed_words.cast("long").alias("removed_words"),
        "spans",
        "text",
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items, and locate the best match in each."""
    docs = read_documents(spark, corpus_dir)
    leak = F.struct("item_id", "similarity", "first_word", "stop_word")
    best_match = F.min_by(leak, F.struct(-F.col("similarity"), "item_id")).alias(
        "closest"
    )
    leaks = find_leaks(docs, read_table(spark, corpus_dir, "benchmark"))
    return (
        docs.select("doc_id")
        .join(
            leaks.groupBy("doc_id").agg(F.count("*").alias("items"), best_match),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.zeroifnull("items").alias("n_items"),
            "closest.*",
        )
    )


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect licenses by phrase and template. ``score`` is a document's highest containment."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        format_labels(F.col("phrases.label")).alias("base_labels"),
        format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.zeroifnull(F.array_max("notices.containment")).alias("score"),
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    return build_training_pieces(read_table(spark, corpus_dir, "documents")).drop(
        "ids", "loss_mask"
    )
