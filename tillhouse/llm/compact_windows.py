"""Compact windows: all passages of a text, grouped by their min-hash.

Based on Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale for Large Language Model
Memorization Evaluation" (2023). In the Cartesian tree of a text's token hashes, a node is the
minimum of every passage that contains it and lies within its subtree. One row per node wide
enough for a passage therefore represents all passages: about ``2 / width`` rows per token.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    RaggedArray,
    hash_family,
    merge_ranges,
    mix64,
    is_run_start,
)

# An odd multiplier near 2^32 divided by the golden ratio, and its inverse modulo 2^32.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)

_STARTS_PER_BATCH = 128
_POSITIONS_PER_BATCH = 4096


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.stack([even, odd], axis=1).ravel()


def cartesian_nodes(hashes: RaggedArray, width: int) -> np.ndarray:
    """Return rows ``left``, ``centre`` and ``right`` for nodes spanning at least ``width`` tokens.

    The trees of all texts are built together, level by level. Each token's position is packed into
    the low 32 bits of its hash, scrambled so that a run of equal tokens gives a balanced tree.
    """
    scrambled_positions = np.arange(len(hashes.values), dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    ranks = np.append(hashes.values >> 32 << 32 | scrambled_positions, np.uint64(0))
    lefts = hashes.bounds[:-1]
    rights = hashes.bounds[1:]
    levels = [np.zeros((3, 0), np.int64)]
    while (is_wide_enough := rights - lefts >= width).any():
        lefts = lefts[is_wide_enough]
        rights = rights[is_wide_enough]
        min_ranks = np.minimum.reduceat(ranks, _interleave(lefts, rights))[0::2]
        centres = (
            min_ranks.astype(np.uint32) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        ).astype(np.int64)
        levels.append(np.stack([lefts, centres, rights]))
        lefts = _interleave(lefts, centres + 1)
        rights = _interleave(centres, rights)
    nodes = np.concatenate(levels, axis=1)
    return nodes[:, np.argsort(nodes[1])]


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(rows, axis=1), axis=1), axis=1)


@dataclass(frozen=True)
class CompactWindows:
    """Thresholds and search methods for near-duplicate passage detection.

    A passage is ``passage_words`` consecutive words, and its tokens are its word shingles. Two
    passages are compared if at least ``least_hashes`` of their ``hashes`` min-hashes match. The
    defaults give 99.8% recall for pairs exactly at the similarity threshold.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity_percent: int = 80
    hashes: int = 6
    least_hashes: int = 2

    @property
    def width(self) -> int:
        """Number of tokens in a passage."""
        return self.passage_words - self.shingle_words + 1

    def windows(self, tokens: RaggedArray) -> np.ndarray:
        """Return rows ``key``, ``text``, ``first`` and ``stop``, one column per compact window.

        The passages of that text that start at a word index in ``[first, stop)`` have the
        min-hash ``key`` under one of the hash functions.
        """
        windows_per_hash = []
        for multiplier, offset in hash_family(self.hashes):
            hashes = tokens.with_values(tokens.values * multiplier + offset)
            lefts, centres, rights = cartesian_nodes(hashes, self.width)
            keys = hashes.values[centres].view(np.int64)
            text_ids = tokens.row_at(centres)
            starts = (
                np.maximum(lefts, centres - self.width + 1) - tokens.bounds[text_ids]
            )
            stops = (
                np.minimum(centres, rights - self.width) + 1 - tokens.bounds[text_ids]
            )
            # Merge adjacent nodes with the same token into one window.
            is_start = np.ones(len(keys), bool)
            is_start[1:] = (keys[1:] != keys[:-1]) | (text_ids[1:] != text_ids[:-1])
            windows_per_hash.append(
                np.stack(
                    [
                        keys[is_start],
                        text_ids[is_start],
                        starts[is_start],
                        stops[np.roll(is_start, -1)],
                    ]
                )
            )
        return np.concatenate(windows_per_hash, axis=1)

    def fingerprints(self, tokens: np.ndarray) -> np.ndarray:
        """Hash each passage's exact token sequence. ``tokens`` must span at least one passage."""
        weights = mix64(np.arange(1, self.width + 1, dtype=np.uint64))
        return np.correlate(tokens.astype(np.uint64), weights).view(np.int64)

    def _too_unlike(self, tokens: np.ndarray, source: np.ndarray) -> bool:
        """Return whether the texts share too few tokens for any passage to reach the threshold."""
        distinct_tokens = set(tokens.tolist())
        min_distinct_per_passage = len(distinct_tokens) - (len(tokens) - self.width)
        threshold = min(self.similarity_percent, 100) * min_distinct_per_passage
        return 100 * len(distinct_tokens.intersection(source.tolist())) < threshold

    def _similar_anywhere(self, passages: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Flag the rows of ``passages`` that reach the threshold with any passage of ``source``.

        Tokens must be zero-based ids. Intersections are computed by multiplying incidence matrices.
        """
        vocabulary = np.unique(passages)
        token_to_column = np.zeros(max(vocabulary[-1], source.max()) + 1, np.int64)
        token_to_column[vocabulary] = np.arange(1, len(vocabulary) + 1)

        def build_incidence_matrix(rows: np.ndarray) -> np.ndarray:
            matrix = np.zeros((len(rows), len(vocabulary) + 1), np.float32)
            matrix[np.arange(len(rows))[:, None], token_to_column[rows]] = 1
            return matrix[:, 1:]

        query_matrix = build_incidence_matrix(passages)
        is_similar = np.zeros(len(passages), bool)
        sizes = np.count_nonzero(query_matrix, axis=1)
        shared_cumsum = np.append(0, np.cumsum(token_to_column[source] > 0))
        max_overlap = shared_cumsum[self.width :] - shared_cumsum[: -self.width]
        candidate_starts = np.flatnonzero(
            100 * max_overlap >= self.similarity_percent * sizes.min()
        )
        for i in range(0, len(candidate_starts), _POSITIONS_PER_BATCH):
            source_passages = source[
                candidate_starts[i : i + _POSITIONS_PER_BATCH, None]
                + np.arange(self.width)
            ]
            intersection = (
                query_matrix @ build_incidence_matrix(source_passages).T
            ).astype(np.int64)
            union = (
                sizes[:, None] + _count_distinct_per_row(source_passages) - intersection
            )
            is_similar |= (100 * intersection >= self.similarity_percent * union).any(
                axis=1
            )
        return is_similar

    def copied(
        self, tokens: np.ndarray, source: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts of passages found verbatim in ``source``, and the duplicate word spans.

        Both index the text of ``tokens``. Spans are ``(first, stop)`` pairs covering each passage
        that reaches the Jaccard threshold with any source passage, trimmed of leading and trailing
        tokens absent from the source. Merged spans shorter than a passage are dropped.
        """
        empty_result = np.zeros(0, np.int64), np.zeros((0, 2), np.int64)
        if min(len(tokens), len(source)) < self.width:
            return empty_result
        starts = np.arange(len(tokens) - self.width + 1)
        if tokens.tobytes() in source.tobytes():
            return starts, np.array([[0, starts[-1] + self.passage_words]])
        if self._too_unlike(tokens, source):
            return empty_result
        _, first_indices, token_ids = np.unique(
            np.concatenate([source, tokens]), return_index=True, return_inverse=True
        )
        source_pos = first_indices[token_ids[len(source) :]]
        shared_pos = np.flatnonzero(source_pos < len(source))
        novel_pos = np.sort(first_indices) - len(source)
        low = np.searchsorted(shared_pos, starts)
        high = np.searchsorted(shared_pos, starts + self.width)
        # Use token counts to prune passages that cannot reach the threshold.
        novel_counts = np.searchsorted(
            novel_pos, starts + self.width
        ) - np.searchsorted(novel_pos, starts)
        min_source_distinct = self.width - len(source) + np.searchsorted(novel_pos, 0)
        min_union = np.maximum(high - low, min_source_distinct) + novel_counts
        is_candidate = (
            100 * (high - low) >= min(self.similarity_percent, 100) * min_union
        )
        if not is_candidate.any():
            return empty_result
        is_exact = np.isin(self.fingerprints(tokens), self.fingerprints(source))

        candidates = starts[is_candidate & ~is_exact & (high > low)]
        passages = sliding_window_view(token_ids[len(source) :], self.width)
        is_similar = is_exact.copy()
        # Most duplicates align at their first shared token. Search all positions for the rest.
        anchors = shared_pos[low[candidates]]
        aligned_starts = np.clip(
            source_pos[anchors] - (anchors - candidates), 0, len(source) - self.width
        )
        source_passages = token_ids[aligned_starts[:, None] + np.arange(self.width)]
        union = _count_distinct_per_row(
            np.hstack([passages[candidates], source_passages])
        )
        intersection = (
            _count_distinct_per_row(passages[candidates])
            + _count_distinct_per_row(source_passages)
            - union
        )
        is_similar[candidates] = 100 * intersection >= self.similarity_percent * union
        candidates = candidates[~is_similar[candidates]]
        for batch in np.split(
            candidates, np.flatnonzero(is_run_start(candidates // _STARTS_PER_BATCH))
        )[1:]:
            is_similar[batch] = self._similar_anywhere(
                passages[batch], token_ids[: len(source)]
            )

        bounds = (
            shared_pos[low[is_similar]],
            shared_pos[high[is_similar] - 1] + self.shingle_words,
        )
        spans = np.column_stack(merge_ranges(*bounds))
        return starts[is_exact], spans[spans[:, 1] - spans[:, 0] >= self.passage_words]
