"""Smith-Waterman local alignment of two sequences of words, in linear memory."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each DP cell is packed as score * _SCORE_SCALE + the alignment's start column.
_SCORE_SCALE = 1 << 32


class Alignment(NamedTuple):
    """The best alignment score and its word span in the passage, with ``end`` exclusive."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, breaking ties by the earliest end position in the item.

    The DP table is filled one row at a time. The gap penalty is linear, so gaps within a row
    reduce to a single running maximum.
    """
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * GAP * _SCORE_SCALE
    row, best = initial_row, Alignment(0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE
        )
        row = np.maximum(initial_row, row + GAP * _SCORE_SCALE)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), _SCORE_SCALE)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
