"""An interpretable quality classifier: an additive model over simple text features."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.additive import AdditiveModel, fit_additive
from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.batches import map_batches
from tillhouse.llm.labelled import sample_training_examples
from tillhouse.llm.words import hash_shingles, split_words, to_utf8_lines

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "upper_case_share": ascii_uppercase.encode(),
    "lower_case_share": ascii_lowercase.encode(),
    "digit_share": digits.encode(),
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "non_ascii_share": bytes(range(128, 256)),
}

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "bytes_per_word",
    "log_words_per_line",
    "repeated_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(items: RaggedArray) -> np.ndarray:
    return _safe_ratio(items.sizes - items.distinct().sizes, items.sizes)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, computed over the full text."""
    text_bytes = to_utf8_lines(texts)
    byte_counts = np.bincount(
        text_bytes.rows * 256 + text_bytes.values, minlength=len(text_bytes) * 256
    )
    byte_freqs = byte_counts.reshape(-1, 256) / text_bytes.sizes[:, None]
    tokenized = split_words(texts)
    words = tokenized.hashes
    lines = split_words(texts, b"\n").hashes
    repeats_previous = np.append(words.values == np.roll(words.values, 1), False)
    repeats_previous[words.bounds] = False
    features = {
        name: byte_freqs[:, list(byte_class)].sum(axis=1)
        for name, byte_class in _BYTE_CLASSES.items()
    }
    features |= {
        "byte_entropy": -(byte_freqs * np.log2(byte_freqs + (byte_freqs == 0))).sum(
            axis=1
        ),
        "log_words": np.log1p(words.sizes),
        "bytes_per_word": _safe_ratio(
            words.with_values(tokenized.stops - tokenized.starts).sums(), words.sizes
        ),
        "log_words_per_line": np.log1p(_safe_ratio(words.sizes, lines.sizes)),
        "repeated_word_share": _duplicate_ratio(words),
        "doubled_word_share": _safe_ratio(
            words.where(repeats_previous[:-1]).sizes, words.sizes
        ),
        "repeated_trigram_share": _duplicate_ratio(hash_shingles(words, 3)),
        "repeated_line_share": _duplicate_ratio(lines),
    }
    return np.column_stack([features[name] for name in FEATURES])


@dataclass(frozen=True)
class QualityModel:
    """Lookup tables over ``FEATURES``; the terms of ``tables`` index the features in that order."""

    tables: AdditiveModel

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality. Empty texts are scored as usual."""
        return self.tables.probabilities(extract_text_features(texts))


def _featurize_batch(batch: pa.RecordBatch) -> list:
    return [batch["doc_id"], batch["label"], *extract_text_features(batch["text"]).T]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 50_000,
    pairs: int = 8,
) -> QualityModel:
    """Train on at most ``max_examples`` documents with a binary (0 or 1) ``label``.

    Spark extracts features from the full texts, and only the features are collected for fitting.
    Null texts are treated as empty, and rows with a null id or label are ignored. With no training
    examples, every score is 0.5.
    """
    schema = ", ".join(
        ["doc_id long", "label int", *(f"{name} double" for name in FEATURES)]
    )
    examples = sample_training_examples(docs, labels, label, max_examples)
    sample = map_batches(examples, _featurize_batch, schema).toArrow().sort_by("doc_id")
    features = np.column_stack([sample[name].to_numpy() for name in FEATURES])
    return QualityModel(fit_additive(features, sample["label"].to_numpy(), pairs))
