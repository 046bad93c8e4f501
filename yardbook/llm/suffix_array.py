"""Suffix array construction by prefix doubling, and maximal repeat detection, on integer tokens."""

import numpy as np

from yardbook.llm.arrays import is_run_start


def build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with the next.

    Each pass doubles the compared prefix length and sorts only the suffixes that are still tied.
    """
    size = len(tokens)
    suffix_array = np.argsort(tokens)
    keys = tokens[suffix_array]
    positions = np.arange(size)
    rank = np.full(size + 1, -1, np.int32)
    passes = []
    while True:
        is_group_start = is_run_start(keys)
        rank[suffix_array[positions]] = np.maximum.accumulate(
            np.where(is_group_start, positions, 0)
        )
        if is_group_start.all():
            break
        length = 1 << len(passes)
        passes.append(
            (length, rank.copy(), (positions[~is_group_start] - 1).astype(np.int32))
        )
        positions = positions[~(is_group_start & np.r_[is_group_start[1:], True])]
        suffixes = suffix_array[positions]
        keys = rank[suffixes].astype(np.int64) * (size + 1) + rank[suffixes + length]
        sort_order = np.argsort(keys)
        suffix_array[positions], keys = suffixes[sort_order], keys[sort_order]

    lcp = np.zeros(size, np.int64)
    for length, rank, tied in reversed(passes):
        offsets = lcp[tied]
        lcp[tied] += length * (
            rank[suffix_array[tied] + offsets] == rank[suffix_array[tied + 1] + offsets]
        )
    return suffix_array, lcp


def find_maximal_repeats(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of every repeated span not contained in a longer repeated span.

    The deepest LCP interval containing a suffix gives the longest repeat at that position. The
    repeat is maximal unless the one starting a token earlier ends at the same position.
    Occurrences may overlap, and the first occurrence is included.
    """
    suffix_array, lcp = build_suffix_array(tokens)
    repeat_lengths = np.zeros(len(tokens), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, 1))
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    return starts, repeat_lengths[starts]
