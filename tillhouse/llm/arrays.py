"""Ragged arrays backed by flat NumPy arrays, and vectorised hashing."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio: an odd multiplier that spreads its input over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_family(count: int) -> list[tuple[np.uint64, np.uint64]]:
    """Return deterministic coefficient pairs ``(a, b)``.

    The high bits of ``a * x + b`` modulo 2^64 are a universal hash.
    """
    coefficients = mix64(np.arange(1, 2 * count + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    return list(zip(coefficients[0::2] | 1, coefficients[1::2], strict=True))


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:num_windows].copy()
    for offset in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes += values[offset : offset + num_windows]
    return mix64(hashes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the given integer ranges into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def merge_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping half-open ranges, which must be sorted by start."""
    max_stops = np.maximum.accumulate(stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_start], max_stops[np.roll(is_start, -1)]


def overlapping_pairs(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the index pairs of overlapping half-open ranges as a 2 x N array, lower index first.

    The ranges must be non-empty and sorted by start.
    """
    indices = np.arange(len(starts))
    num_overlaps = np.searchsorted(starts, stops) - indices - 1
    return np.stack(
        [np.repeat(indices, num_overlaps), concat_ranges(indices + 1, num_overlaps)]
    )


def find_indices(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Return the first index of each value in ``lookup``, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(lookup)).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: np.dtype | type) -> Self:
        """Deserialise an Arrow binary array; the inverse of :meth:`to_binary`."""
        values = np.frombuffer(b"".join(column.to_pylist()), dtype)
        return cls.of_sizes(
            values, pc.binary_length(column).to_numpy() // values.itemsize
        )

    @classmethod
    def from_lists(cls, column: pa.Array) -> Self:
        """Convert from an Arrow list array; the inverse of :meth:`to_lists`."""
        return cls.of_sizes(
            column.flatten().to_numpy(), pc.list_value_length(column).to_numpy()
        )

    def to_binary(self) -> pa.Array:
        """Serialise each row to raw bytes, which Spark transfers much faster than an array."""
        offsets = self.bounds * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds, self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row_at(self, indices: np.ndarray) -> np.ndarray:
        """Map indices into ``values`` to their row indices."""
        return np.searchsorted(self.bounds, indices, side="right") - 1

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(len(self), np.result_type(self.values, np.int64))
        nonempty = self.sizes > 0
        sums[nonempty] = np.add.reduceat(
            self.values, self.bounds[:-1][nonempty], dtype=sums.dtype
        )
        return sums

    def with_values(self, values: np.ndarray) -> Self:
        return RaggedArray(values, self.bounds)

    def where(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> Self:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        return self.with_values(values).where(is_first[:-1])

    def take(self, rows: np.ndarray) -> Self:
        sizes = self.sizes[rows]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.bounds[rows], sizes)], sizes
        )

    def expand(self, table: Self) -> Self:
        """Replace each value with the row of ``table`` at that index."""
        gathered = table.take(self.values)
        return RaggedArray(gathered.values, gathered.bounds[self.bounds])
