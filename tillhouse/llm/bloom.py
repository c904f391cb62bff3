"""A bounded-size Bloom filter for pruning rows that cannot match before a join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 64
MIN_BITS = 1 << 23
MAX_BITS = 1 << 28

_PROBE_SHIFTS = (0, 12, 24, 36)


def build_bloom_filter(df: DataFrame, key: str) -> Broadcast:
    """Build and broadcast a Bloom filter of at most 32 MB from a column of 64-bit hashes.

    Exceeding its capacity raises the false positive rate but never causes false negatives.
    """
    num_bits = min(
        max(1 << (df.count() * BITS_PER_KEY).bit_length(), MIN_BITS), MAX_BITS
    )
    probes = [
        F.shiftrightunsigned(key, shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        df.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitset)


def probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the filter might contain."""
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit = (hashes >> shift).view(np.int64) & (len(bitset) * 64 - 1)
        hits = np.flatnonzero(bitset[bit >> 6] >> (bit & 63) & 1)
        indices, hashes = indices[hits], hashes[hits]
    return indices
