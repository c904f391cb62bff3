"""Vectorized tokenization and shingling of text batches, without a Python object per token."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    concat_ranges,
    rolling_hashes,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """64-bit word hashes grouped by text, with each word's UTF-8 byte offsets in its text."""

    hashes: RaggedArray
    starts: np.ndarray
    stops: np.ndarray


def to_utf8_lines(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text with a trailing newline."""
    lines = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    bounds = np.frombuffer(lines.buffers()[1], np.int32, len(lines) + 1).astype(
        np.int64
    )
    return RaggedArray(np.frombuffer(lines.buffers()[2], np.uint8, bounds[-1]), bounds)


def _hash_slices(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash short slices in vectorized 8-byte blocks, and long slices individually."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    sizes = stops - starts
    hashes = sizes.astype(np.uint64) * GOLDEN_GAMMA
    hashes = mix64(
        hashes ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : stops[i]])
    return hashes


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words on ``separators``, which must be ASCII and include the newline."""
    lines = to_utf8_lines(texts)
    data = lines.values.tobytes()
    in_word = data.translate(bytes(byte not in separators for byte in range(256)))
    boundaries = np.flatnonzero(np.diff(np.frombuffer(in_word, bool), prepend=False))
    starts, stops = boundaries[0::2], boundaries[1::2]
    hashes = RaggedArray(
        _hash_slices(data, starts, stops), np.searchsorted(starts, lines.bounds)
    )
    text_starts = np.repeat(lines.bounds[:-1], hashes.sizes)
    return Words(hashes, starts - text_starts, stops - text_starts)


def hash_shingles(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every shingle of ``size`` consecutive words in each text, in order."""
    counts = np.maximum(words.sizes - size + 1, 0)
    shingle_starts = concat_ranges(words.bounds[:-1], counts)
    return RaggedArray.of_sizes(
        rolling_hashes(words.values, size)[shingle_starts], counts
    )


def vocabulary(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace and return each text's word ids and the batch's vocabulary."""
    words = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = words.flatten().dictionary_encode()
    word_ids = RaggedArray.of_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(words).to_numpy()
    )
    return (
        word_ids.where(word_ids.values != encoded.dictionary.index("").as_py()),
        encoded.dictionary,
    )
