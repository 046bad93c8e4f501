"""Compact windows (Peng, Wang and Deng, 2023) and exact Jaccard verification of candidates.

A *window* is a run of a fixed number of tokens. In the Cartesian tree of a text's token hashes,
each node is the minimum of its subtree's range, so all windows in that range which contain the
node share it as their min-hash. A single row can then represent all of them.
"""

from typing import NamedTuple

import numpy as np

# Break ties by position times this odd multiplier to keep the tree shallow for repetitive text.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HASH_MULTIPLIER_INVERSE = np.uint32(pow(int(_HASH_MULTIPLIER), -1, 2**32))
_HIGH_32_MASK = np.uint64(0xFFFFFFFF << 32)


class CompactWindows(NamedTuple):
    """Groups of windows that start in ``[first, stop)`` and have their min-hash at ``centre``."""

    centre: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def build_compact_windows(
    hashes: np.ndarray, positions: np.ndarray, width: int
) -> CompactWindows:
    """Group the windows of concatenated texts by the position of their min-hash.

    ``positions`` is zero-based within each text. All trees are built together, top-down, until
    the ranges are shorter than ``width``.
    """
    keys = np.r_[
        hashes & _HIGH_32_MASK | positions.astype(np.uint32) * _HASH_MULTIPLIER,
        np.uint64(0),
    ]
    text_starts = np.flatnonzero(positions == 0)
    # Order the ranges right to left so that ``reduceat`` skips the gaps between them.
    ranges = np.column_stack([text_starts, np.r_[text_starts, len(hashes)][1:]])[::-1]
    levels = [np.zeros((3, 0), int)]
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= width]):
        low, high = ranges.T
        min_keys = np.minimum.reduceat(keys, ranges.ravel())[::2]
        centre = (
            low - positions[low] + min_keys.astype(np.uint32) * _HASH_MULTIPLIER_INVERSE
        )
        first = np.maximum(low, centre - width + 1)
        last = np.minimum(centre, high - width)
        levels.append(np.stack([centre, first, last + 1]))
        ranges = np.column_stack([centre + 1, high, low, centre]).reshape(-1, 2)
    return CompactWindows(*np.hstack(levels))


def compute_aligned_jaccard(
    left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Compute the token-set Jaccard similarity of each pair of windows at the same offset."""
    union_sizes = _count_distinct_per_window(
        np.column_stack([left, right]).ravel(), 2 * width
    )[::2]
    return (
        _count_distinct_per_window(left, width)
        + _count_distinct_per_window(right, width)
        - union_sizes
    ) / union_sizes


def compute_pairwise_jaccard(
    left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Compute the Jaccard similarity matrix of left windows (rows) and right windows (columns)."""
    left_idx, right_idx = np.nonzero(left[:, None] == right)
    first_row = _find_first_windows(left, width)[left_idx]
    first_col = _find_first_windows(right, width)[right_idx]
    # Each token match covers a rectangle of window pairs. Mark its corners in a difference array.
    deltas = np.zeros((len(left) + 1, len(right) + 1), int)
    np.add.at(deltas, (first_row, first_col), 1)
    np.add.at(deltas, (first_row, right_idx + 1), -1)
    np.add.at(deltas, (left_idx + 1, first_col), -1)
    np.add.at(deltas, (left_idx + 1, right_idx + 1), 1)
    intersection_sizes = deltas[:-width, :-width].cumsum(axis=0).cumsum(axis=1)
    total_sizes = _count_distinct_per_window(left, width)[
        :, None
    ] + _count_distinct_per_window(right, width)
    return intersection_sizes / (total_sizes - intersection_sizes)


def _count_distinct_per_window(tokens: np.ndarray, width: int) -> np.ndarray:
    size = len(tokens)
    cumulative_starts = np.cumsum(
        np.bincount(_find_first_windows(tokens, width), minlength=size)
    )
    return (cumulative_starts - np.arange(size))[: size - width + 1]


def _find_first_windows(tokens: np.ndarray, width: int) -> np.ndarray:
    """For each token, find the first window that contains it but not its previous occurrence."""
    size = len(tokens)
    order = np.argsort(tokens, kind="stable")
    is_repeat = tokens[order[1:]] == tokens[order[:-1]]
    after_previous = np.zeros(size, int)
    after_previous[order[1:][is_repeat]] = order[:-1][is_repeat] + 1
    return np.maximum(after_previous, np.arange(1 - width, size + 1 - width))
