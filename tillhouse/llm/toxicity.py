"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

The scaling is from Wang and Manning, "Baselines and Bigrams" (2012). An n-gram's feature value is
the number of distinct words in the text that contain it, multiplied by its toxic-to-clean log-count
ratio and normalized by the square root of the text length. N-grams are extracted from individual
lower-cased, space-padded words, so they also match inflected and misspelt forms of training words.

Only n-grams associated with the toxic class are used as features. Harmless words should not offset
abuse, and with few toxic examples most associations with the clean class are noise.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import GOLDEN_GAMMA, RaggedArray, find_indices, mix64
from tillhouse.llm.batches import map_batches
from tillhouse.llm.labelled import sigmoid, sample_training_examples
from tillhouse.llm.logistic import fit_logistic
from tillhouse.llm.scratch import scratch_tables
from tillhouse.llm.words import vocabulary

NGRAM_SIZES = range(3, 7)


def hash_char_ngrams(words: pa.Array) -> RaggedArray:
    """Hash the character n-grams of each word, padded with a space on both sides."""
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    code_points = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), "<u4")
    chars = RaggedArray.of_sizes(
        mix64(code_points + GOLDEN_GAMMA), pc.utf8_length(padded).to_numpy()
    )
    num_chars = len(code_points)
    padded_hashes = np.append(chars.values, np.zeros(NGRAM_SIZES[-1], np.uint64))
    grams = [chars.values]
    for offset in range(1, NGRAM_SIZES[-1]):
        grams.append(
            grams[-1] * GOLDEN_GAMMA + padded_hashes[offset : offset + num_chars]
        )
    by_position = np.stack(grams[NGRAM_SIZES[0] - 1 :], axis=1).ravel().view(np.int64)
    remaining_chars = np.repeat(chars.bounds[1:], chars.sizes) - np.arange(num_chars)
    within_word = remaining_chars[:, None] >= np.array(NGRAM_SIZES)
    return RaggedArray(by_position, chars.bounds * len(NGRAM_SIZES)).where(
        within_word.ravel()
    )


def _extract_words_and_ngrams(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the distinct word ids per text and the n-gram hashes per word id."""
    word_ids, distinct_words = vocabulary(pc.utf8_lower(texts))
    return word_ids.distinct(), hash_char_ngrams(distinct_words)


def _extract_features(
    texts: pa.Array, known_grams: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's indices into ``known_grams``, once per word, and its length normalizer."""
    word_ids, grams = _extract_words_and_ngrams(texts)
    indices = find_indices(grams.values, known_grams)
    return (
        word_ids.expand(grams.with_values(indices).where(indices >= 0)),
        (word_ids.sizes + 50) ** -0.5,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier with a naive Bayes ratio and a regression weight per n-gram hash."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, using only the bias if no n-gram is known."""
        indices, scale = _extract_features(texts, self.grams)
        raw_scores = indices.with_values(
            (self.ratios * self.weights)[indices.values]
        ).sums()
        return sigmoid(raw_scores * scale + self.bias)


def _count_ngrams(batch: pa.RecordBatch) -> list:
    word_ids, grams = _extract_words_and_ngrams(batch["text"])
    encoded = pa.array(grams.values).dictionary_encode()
    labels = batch["label"].to_numpy()[word_ids.rows]
    doc_freqs = (
        np.bincount(word_ids.values, labels == label, len(grams)) for label in (0, 1)
    )
    counts = (
        np.bincount(encoded.indices.to_numpy(), np.repeat(n, grams.sizes))
        for n in doc_freqs
    )
    return [encoded.dictionary, *counts]


def _select_top_ngrams(
    counts: DataFrame, smoothing: float, min_ratio: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams with the highest log-count ratios, along with their ratios.

    Each class's counts are rescaled to the combined total before smoothing, so a rare n-gram's
    ratio shrinks to 0 instead of being biased towards the minority class.
    """
    clean_total, toxic_total = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean_total or not toxic_total:
        return np.zeros(0, np.int64), np.zeros(0)
    smoothed_toxic = (
        F.col("toxic") * ((clean_total + toxic_total) / toxic_total) + smoothing
    )
    smoothed_clean = (
        F.col("clean") * ((clean_total + toxic_total) / clean_total) + smoothing
    )
    top_grams = (
        counts.select("gram", F.log(smoothed_toxic / smoothed_clean).alias("ratio"))
        .where(F.col("ratio") >= min_ratio)
        .orderBy(F.desc("ratio"), "gram")
        .limit(max_features)
        .toArrow()
    )
    return top_grams["gram"].to_numpy(), top_grams["ratio"].to_numpy()


def _to_sparse_rows(grams: np.ndarray, batch: pa.RecordBatch) -> list:
    indices, scale = _extract_features(batch["text"], grams)
    cells, counts = np.unique(indices.rows << 32 | indices.values, return_counts=True)
    columns = RaggedArray(
        cells & 0xFFFFFFFF, np.searchsorted(cells >> 32, np.arange(len(indices) + 1))
    )
    values = columns.with_values(counts * scale[cells >> 32])
    return [batch["doc_id"], batch["label"], columns.to_lists(), values.to_lists()]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_features: int = 20_000,
    smoothing: float = 30.0,
    min_ratio: float = 0.7,
    penalty: float = 0.003,
) -> ToxicityModel:
    """Train on the full text of up to ``max_examples`` documents with a 0 or 1 ``label``.

    Spark counts the n-grams and selects up to ``max_features`` with a ratio of at least
    ``min_ratio``; only those features are collected to the driver for fitting. Null texts are
    treated as empty, and rows with a null id or label are ignored. With only one class the model
    gives every text the same score, and with no examples that score is 0.5.
    """
    with scratch_tables(docs.sparkSession) as store:
        examples = store(sample_training_examples(docs, labels, label, max_examples))
        counts = store(
            map_batches(
                examples,
                _count_ngrams,
                "gram long, clean double, toxic double",
                1 << 20,
            )
            .groupBy("gram")
            .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        )
        grams, ratios = _select_top_ngrams(counts, smoothing, min_ratio, max_features)
        schema = "doc_id long, label int, columns array<int>, values array<float>"
        rows = map_batches(examples, partial(_to_sparse_rows, grams), schema).toArrow()
    rows = rows.sort_by("doc_id")
    columns, values = (
        RaggedArray.from_lists(rows[n].combine_chunks()) for n in ("columns", "values")
    )
    scaled = values.values * ratios[columns.values]
    weights, bias = fit_logistic(
        columns, scaled, rows["label"].to_numpy(), len(grams), penalty
    )
    return ToxicityModel(grams, ratios, weights, bias)
