"""NumPy helpers for hashing and for flattened ragged arrays."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and offset within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open intervals that cover each position below ``size``."""
    start_counts = np.bincount(starts, minlength=size)[:size]
    return np.cumsum(start_counts - np.bincount(ends, minlength=size)[:size])
