"""A longest-match transducer for SentencePiece normalisation rules, such as NFKC.

A model stores its rules as a double-array trie over UTF-8 bytes. Each final state points into a
pool of null-terminated replacement strings.
"""

import numpy as np

from yardbook.llm.arrays import count_interval_coverage, spread

# Bit masks for a trie unit's fields. The top bit marks a value unit, which matches no input byte.
_LABEL = 1 << 31 | 0xFF
_IS_FINAL = 1 << 8
_IS_FAR = 1 << 9
_VALUE = (1 << 31) - 1


class CharacterMap:
    """Applies the longest matching rule from left to right, copying unmatched characters."""

    def __init__(self, charsmap: bytes):
        trie_bytes = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_bytes // 4, 4).astype(
            np.int64
        )
        offsets = self._units >> 10 << np.where(self._units & _IS_FAR, 8, 0)
        self._children = np.arange(len(self._units)) ^ offsets
        self._pool = np.frombuffer(charsmap, np.uint8, offset=4 + trie_bytes)
        self._pool_ends = np.flatnonzero(self._pool == 0)

    def compose(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the rules to each input and return the output bytes and their boundary offsets."""
        starts, ends, pool_offsets = self._longest_matches(data, bounds)
        selected = _select_leftmost_matches(starts, ends)
        starts = starts[selected]
        ends = ends[selected]
        pool_offsets = pool_offsets[selected]
        lengths = (
            self._pool_ends[np.searchsorted(self._pool_ends, pool_offsets)]
            - pool_offsets
        )

        output_counts = 1 - count_interval_coverage(starts, ends, len(data))
        output_counts[starts] = lengths
        result = np.repeat(data, output_counts)
        output_offsets = np.r_[0, np.cumsum(output_counts)]
        match_ids, offsets = spread(lengths)
        result[output_offsets[starts][match_ids] + offsets] = self._pool[
            pool_offsets[match_ids] + offsets
        ]
        return result, output_offsets[bounds]

    def _longest_matches(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and replacement pool offset of each position's longest match."""
        can_continue = np.ones(len(data) + 1, bool)
        can_continue[bounds] = False
        ends, pool_offsets = np.zeros((2, len(data)), np.int64)
        starts = positions = np.flatnonzero(data & 0xC0 != 0x80)
        states = np.zeros(len(positions), np.int64)
        while len(positions):
            states = self._children[states] ^ data[positions]
            units = self._units[states]
            has_arc = units & _LABEL == data[positions]
            positions = positions + 1
            is_final = has_arc & (units & _IS_FINAL > 0)
            ends[starts[is_final]] = positions[is_final]
            pool_offsets[starts[is_final]] = (
                self._units[self._children[states[is_final]]] & _VALUE
            )
            active = has_arc & can_continue[positions]
            starts = starts[active]
            positions = positions[active]
            states = states[active]
        match_starts = np.flatnonzero(ends)
        return match_starts, ends[match_starts], pool_offsets[match_starts]


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the leftmost non-overlapping matches, looping only over overlaps."""
    overlaps_previous = starts < np.r_[0, np.maximum.accumulate(ends)][:-1]
    selected, last_end = np.ones(len(starts), bool), 0
    for match_id in np.flatnonzero(
        overlaps_previous | np.roll(overlaps_previous, -1)
    ).tolist():
        if starts[match_id] < last_end:
            selected[match_id] = False
        else:
            last_end = ends[match_id]
    return selected
