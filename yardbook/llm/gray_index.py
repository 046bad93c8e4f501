"""A hierarchical index for Hamming search over codes in Gray order (Tang et al., 2015).

Neighbours in Gray order share most of their leading bits. Each node stores the bits common to all
codes in its subtree, excluding those already stored by its parent. A search accumulates Hamming
distance as it descends and prunes a subtree as soon as the distance exceeds the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from yardbook.llm.arrays import is_run_start, spread

_FANOUT = 4
_VISIT_BATCH_SIZE = 1 << 16


class _Level(NamedTuple):
    mask: np.ndarray
    pattern: np.ndarray
    first_code: np.ndarray
    child_bounds: np.ndarray | None


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected binary Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """An index with one tree per bucket of unsigned 64-bit codes, built and searched together."""

    def __init__(self, codes: np.ndarray, buckets: np.ndarray):
        self._order = np.lexsort((gray_rank(codes), buckets))
        self._codes, buckets = codes[self._order], buckets[self._order]
        self._roots = np.cumsum(is_run_start(buckets)) - 1
        self._levels = [
            _Level(~np.zeros_like(codes), self._codes, np.arange(len(codes)), None)
        ]
        self.visits = 0

        nodes_per_bucket = np.bincount(self._roots)
        while nodes_per_bucket.max(initial=0) > 1:
            _, offsets = spread(nodes_per_bucket)
            self._add_level(np.flatnonzero(offsets % _FANOUT == 0))
            nodes_per_bucket = -(-nodes_per_bucket // _FANOUT)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of same-bucket pairs within Hamming distance ``max_distance``.

        Each pair is yielded once, as two indices into the original codes array.
        """
        queries = np.arange(len(self._codes))
        stack = [
            (
                len(self._levels) - 1,
                queries,
                self._roots,
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > _VISIT_BATCH_SIZE:
                stack.append(
                    (height, *(array[_VISIT_BATCH_SIZE:] for array in frontier))
                )
            queries, nodes, distances = (
                array[:_VISIT_BATCH_SIZE] for array in frontier
            )
            self.visits += len(queries)

            level = self._levels[height]
            differing_bits = (self._codes[queries] ^ level.pattern[nodes]) & level.mask[
                nodes
            ]
            distances = distances + np.bitwise_count(differing_bits)
            active = (distances <= max_distance) & (level.first_code[nodes] < queries)
            queries = queries[active]
            nodes = nodes[active]
            distances = distances[active]
            if not len(queries):
                continue
            if height == 0:
                yield self._order[queries], self._order[nodes]
                continue
            first_child = level.child_bounds[nodes]
            parents, offsets = spread(level.child_bounds[nodes + 1] - first_child)
            children = first_child[parents] + offsets
            stack.append((height - 1, queries[parents], children, distances[parents]))

    def _add_level(self, group_starts: np.ndarray) -> None:
        """Add a parent for each group of top-level nodes and move their common bits into it."""
        child_level = self._levels[-1]
        pattern = np.bitwise_and.reduceat(child_level.pattern, group_starts)
        differing_bits = (
            np.bitwise_or.reduceat(child_level.pattern, group_starts) ^ pattern
        )
        shared_mask = (
            np.bitwise_and.reduceat(child_level.mask, group_starts) & ~differing_bits
        )
        bounds = np.r_[group_starts, len(child_level.mask)]
        self._levels[-1] = child_level._replace(
            mask=child_level.mask & ~np.repeat(shared_mask, np.diff(bounds))
        )
        self._levels.append(
            _Level(shared_mask, pattern, child_level.first_code[group_starts], bounds)
        )
