"""Smith-Waterman local alignment of two sequences of word hashes."""

import numpy as np

MATCH = 2
MISMATCH = -1
GAP = -1


def local_alignment(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best alignment score and its half-open range in ``passage``.

    The matrix is filled row by row, using memory linear in the passage length. Each cell packs its
    score into the high 32 bits and its start offset into the low 32, so one maximum tracks both.
    Offsetting each column by its cumulative gap penalty turns in-row gaps into a running maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_offsets = initial_row * (-GAP << 32)
    row, best = initial_row.copy(), initial_row.copy()
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH << 32, MISMATCH << 32)
        row[1:] = np.maximum(
            np.maximum(diagonal, row[1:] + (GAP << 32)), initial_row[1:]
        )
        row = np.maximum.accumulate(row + gap_offsets) - gap_offsets
        np.maximum(best, row, out=best)
    stop = int(np.argmax(best >> 32))
    return int(best[stop] >> 32), int(best[stop] & 0xFFFFFFFF), stop
