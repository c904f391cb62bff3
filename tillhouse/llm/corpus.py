"""Readers and shared job settings for a corpus directory of ``<name>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.labelled import in_fold
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.tokenizing import SharedTokenizer
from tillhouse.llm.toxicity import ToxicityModel, train_toxicity_model

DECISION_THRESHOLD = 0.7

# The fold held out from each classifier's training data for evaluation.
QUALITY_HELD_OUT = {"fold": 2, "folds": 4}
TOXICITY_HELD_OUT = {"fold": 1, "folds": 3}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if the scan would use at most a quarter of the cores.

    A Parquet row group is read by a single task, and processing its texts costs far more than
    shuffling them. A table with many files or row groups keeps its partitioning.
    """
    docs = read_table(spark, corpus_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    nonempty_partitions = docs.select(F.spark_partition_id()).distinct()
    if 4 * len(docs.inputFiles()) > cores or 4 * nonempty_partitions.count() > cores:
        return docs
    return docs.repartition(cores, "doc_id")


def train_corpus_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the corpus labels, excluding the held-out fold."""
    labels = read_table(spark, corpus_dir, "labels").where(
        ~in_fold(**TOXICITY_HELD_OUT)
    )
    return train_toxicity_model(read_table(spark, corpus_dir, "documents"), labels)


def build_training_pieces(
    docs: DataFrame, tokenizer: str = "word_bpe_49k.json"
) -> DataFrame:
    """Pack ``docs`` into 2048-token sequences with EOS id 1, and checksum each piece's token ids.

    The tokenizer must discard whitespace.
    """
    pieces = pack_documents(
        docs, SharedTokenizer(docs.sparkSession, tokenizer, by_word=True), 1
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        *(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("loss_tokens", "ids", "loss_mask"),
    )
