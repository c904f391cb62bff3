"""MinHash signatures of shingle sets, with a signature prefilter and an exact Jaccard check."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import RaggedArray, hash_family, mix64
from tillhouse.llm.words import hash_shingles, split_words

SIGNATURE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    With the defaults, banding and the signature prefilter together miss about one in 100,000 pairs
    at exactly the threshold, and almost none slightly above it.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    bands: int = 32
    hashes_per_band: int = 5

    @property
    def hashes(self) -> int:
        return self.bands * self.hashes_per_band

    @property
    def least_agreement(self) -> int:
        """Minimum matching hashes: the mean at the threshold minus 4.5 standard deviations."""
        match_prob = self.similarity_percent / 100
        expected = self.hashes * match_prob
        return math.floor(expected - 4.5 * math.sqrt(expected * (1 - match_prob)))

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted, distinct shingle hashes after ASCII lowercasing.

        A text with at least one word but too few for a shingle is padded to a single shingle.
        """
        words = split_words(pc.ascii_lower(texts)).hashes
        pad_sizes = np.where(
            words.sizes > 0, np.maximum(self.shingle_words - words.sizes, 0), 0
        )
        padded_values = np.insert(
            words.values, np.repeat(words.bounds[1:], pad_sizes), 0
        )
        padded = RaggedArray.of_sizes(padded_values, words.sizes + pad_sizes)
        return hash_shingles(padded, self.shingle_words).distinct()

    def signatures(self, sets: RaggedArray) -> RaggedArray:
        """Compute a 16-bit fingerprint of the minimum hash for each set and hash function."""
        minima = np.zeros((len(sets), self.hashes), np.uint64)
        nonempty_rows = np.flatnonzero(sets.sizes)
        starts = sets.bounds[nonempty_rows]
        hashed = np.empty_like(sets.values)
        for column, (factor, offset) in enumerate(hash_family(self.hashes)):
            np.multiply(sets.values, factor, out=hashed)
            hashed += offset
            minima[nonempty_rows, column] = np.minimum.reduceat(hashed, starts)
        fingerprints = mix64(minima.ravel()).astype(SIGNATURE_TYPE)
        return RaggedArray(fingerprints, np.arange(len(sets) + 1) * self.hashes)

    def signature_rows(self, column: pa.Array) -> np.ndarray:
        """Decode a binary column into a matrix with one signature per row."""
        return RaggedArray.from_binary(column, SIGNATURE_TYPE).values.reshape(
            -1, self.hashes
        )

    def signatures_agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, per row, whether enough hashes match to warrant comparing the full sets."""
        return (left == right).sum(axis=1) >= self.least_agreement

    def are_similar(
        self, summed_sizes: np.ndarray, diff_sizes: np.ndarray
    ) -> np.ndarray:
        """Check set pairs against the Jaccard threshold, given their symmetric difference sizes."""
        doubled_intersection = summed_sizes - diff_sizes
        doubled_union = summed_sizes + diff_sizes
        return 100 * doubled_intersection >= self.similarity_percent * doubled_union
