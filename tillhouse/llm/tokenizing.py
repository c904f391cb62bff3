"""Tokenization with a ``tokenizers`` file that is loaded once and broadcast to the executors."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import RaggedArray, concat_ranges
from tillhouse.llm.words import split_words, to_utf8_lines

TOKEN_TYPE = np.dtype("<u4")

# A word that rarely occurs in text. Its token delimits words that are encoded as one string.
_WORD_SEPARATOR = "^"
_WORDS_PER_ENCODING = 256


def resolve_tokenizer_path(name: str) -> str:
    """Return ``name`` if it includes a directory, otherwise resolve it under ``TOKENIZER_DIR``."""
    return (
        name
        if os.path.dirname(name)
        else os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _to_ragged(encodings: list[list[int]]) -> RaggedArray:
    ids = np.array([token for encoding in encodings for token in encoding], TOKEN_TYPE)
    return RaggedArray.of_sizes(
        ids, np.array([len(encoding) for encoding in encodings])
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> RaggedArray:
    """Return each word's token ids. One long text encodes much faster than many short ones."""
    separator_ids, ids = encode_texts(
        tokenizer, [_WORD_SEPARATOR, f" {_WORD_SEPARATOR} ".join([*words, ""])]
    )
    if len(separator_ids) != 1 or ids.count(separator_ids[0]) != len(words):
        return _to_ragged(encode_texts(tokenizer, words))
    ids = np.array(ids, TOKEN_TYPE)
    is_separator = ids == separator_ids[0]
    return RaggedArray(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
        ~is_separator
    )


class WordCache:
    """A fixed-size cache of token ids for recently seen words, keyed by 64-bit word hash."""

    def __init__(self, slots: int = 1 << 22, capacity: int = 1 << 23):
        self._hashes = np.zeros(slots, np.uint64)
        self._ranges = np.zeros((slots, 2), np.int32)
        self._ids = np.zeros(capacity, TOKEN_TYPE)
        self._used = 0

    def _learn(self, tokenizer: Tokenizer, words: list[str]) -> np.ndarray:
        """Append the words' token ids to the buffer, and return each word's offset and length."""
        ranges = [np.zeros((0, 2), np.int64)]
        for i in range(0, len(words), _WORDS_PER_ENCODING):
            ids = _encode_words(tokenizer, words[i : i + _WORDS_PER_ENCODING])
            start, self._used = self._used, self._used + len(ids.values)
            if self._used > len(self._ids):
                self._ids = np.resize(self._ids, 2 * self._used)
            self._ids[start : self._used] = ids.values
            ranges.append(np.column_stack([start + ids.bounds[:-1], ids.sizes]))
        return np.concatenate(ranges)

    def encode(self, tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
        words = split_words(texts)
        lines = to_utf8_lines(texts)
        if self._used + len(lines.values) > len(self._ids):
            self._hashes[:], self._used = 0, 0
        hashes = words.hashes.values
        slots = (hashes % len(self._hashes)).astype(np.intp)
        ranges = self._ranges.take(slots, axis=0)
        misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        text_bytes = lines.values.tobytes()
        offsets = lines.bounds[words.hashes.row_at(unique_misses)]
        byte_ranges = np.column_stack(
            [
                offsets + words.starts[unique_misses],
                offsets + words.stops[unique_misses],
            ]
        ).tolist()
        new_ranges = self._learn(
            tokenizer, [text_bytes[start:stop].decode() for start, stop in byte_ranges]
        )
        ranges[misses] = new_ranges[inverse]
        target_slots, first_per_slot = np.unique(
            slots[unique_misses], return_index=True
        )
        self._hashes[target_slots], self._ranges[target_slots] = (
            hashes[unique_misses[first_per_slot]],
            new_ranges[first_per_slot],
        )
        starts, sizes = ranges.T
        by_word = RaggedArray.of_sizes(self._ids[concat_ranges(starts, sizes)], sizes)
        return RaggedArray(by_word.values, by_word.bounds[words.hashes.bounds])


class SharedTokenizer:
    """A broadcast tokenizer for use in tasks. Only the driver needs the tokenizer file.

    Set ``by_word`` only for a tokenizer that splits on whitespace and discards it. A text's ids are
    then the concatenation of its words' ids, and each worker encodes a word once and caches it.
    """

    def __init__(self, spark: SparkSession, file: str, by_word: bool = False):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = by_word
        # Workers reuse their copy of a broadcast value across tasks, so the cache persists too.
        self._per_worker = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    @property
    def tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._per_worker.value["tokenizer"]

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            return _to_ragged(encode_texts(self.tokenizer, texts.to_pylist()))
        worker_state = self._per_worker.value
        if "cache" not in worker_state:
            worker_state["cache"] = WordCache()
        return worker_state["cache"].encode(self.tokenizer, texts)
