"""Vectorised word tokenisation for batches of texts, with words stored as UTF-8 byte offsets."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yardbook.llm.arrays import mix64, spread, find_true_runs

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Word offsets in text order. ``data`` holds the concatenated, newline-terminated texts."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(np.r_[0, np.cumsum(values)][self.bounds])

    def spaced(self) -> pa.LargeBinaryArray:
        """Return each word with one trailing space, so any n-gram is a contiguous byte range."""
        deltas = np.zeros(len(self.data) + 1, np.int8)
        deltas[self.starts] = 1
        deltas[self.ends + 1] -= 1
        offsets = np.r_[0, np.cumsum(self.ends - self.starts + 1)]
        content = self.data[np.cumsum(deltas[:-1], dtype=np.int8).view(bool)]
        content[offsets[1:] - 1] = ord(" ")
        return as_binary(content, offsets)

    def beginnings(
        self, prefix_sizes: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, prefix hashes) for each prefix size, skipping shorter words.

        Supports prefixes of up to 16 bytes.
        """
        indices = np.arange(len(self))
        lengths = self.ends - self.starts
        for size in prefix_sizes:
            indices = indices[lengths[indices] >= size]
            prefix = self._first_eight[indices] & _LOW_BYTE_MASKS[min(size, 8)]
            if size > 8:
                prefix ^= mix64(
                    self._eight_bytes(
                        self.starts[indices] + 8, self.starts[indices] + size
                    )
                )
            yield indices, mix64(~prefix)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self._first_eight)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        parent_idx, chunk_idx = spread(
            (self.ends[long_words] - self.starts[long_words] - 1) // 8
        )
        word_idx = long_words[parent_idx]
        chunk_offsets = 8 * (chunk_idx + 1)
        chunks = self._eight_bytes(
            self.starts[word_idx] + chunk_offsets, self.ends[word_idx]
        )
        np.add.at(hashes, word_idx, mix64(chunks ^ mix64(chunk_offsets)))
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every ``size``-word shingle within each text."""
        hashes = self.hashes
        count = max(len(self) - size + 1, 0)
        combined = hashes[:count].copy()
        for offset in range(1, size):
            combined *= _HASH_MULTIPLIER
            combined += hashes[offset : offset + count]
        first_words = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        return first_words, mix64(combined[first_words])

    def spans(
        self, first_words: np.ndarray, last_words: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return each word range's ``start`` and ``end`` code point offsets within its text."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offset - np.searchsorted(continuations, byte_offset)
            for byte_offset in (
                self.text_starts[self.owners[first_words]],
                self.starts[first_words],
                self.ends[last_words],
            )
        )
        return {"start": start - text_start, "end": end - text_start}

    @cached_property
    def _first_eight(self) -> np.ndarray:
        return self._eight_bytes(self.starts, self.ends)

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace only. A null text has no words."""
    data, text_starts = _newline_terminated_bytes(texts)
    return Words(data, text_starts, *find_true_runs(~is_whitespace(data)))


def split_terms(texts: pa.Array) -> Words:
    """Split into lowercase alphanumeric terms; each Chinese or Japanese character is one term."""
    data, text_starts = _newline_terminated_bytes(pc.utf8_lower(texts))
    in_term = (
        _in_char_range(data, "a", "z") | _in_char_range(data, "0", "9") | (data >= 0x80)
    )

    # Use UTF-8 lead bytes to detect Latin-1 symbols, general and CJK punctuation, and CJK letters.
    lead_pos = np.flatnonzero(data >= 0xC2)
    lead_byte = data[lead_pos]
    second_byte = data[lead_pos + 1]
    is_punctuation = ((lead_byte == 0xE2) | (lead_byte == 0xE3)) & (second_byte == 0x80)
    in_term[lead_pos[lead_byte == 0xC2, None] + np.arange(2)] = False
    in_term[lead_pos[is_punctuation, None] + np.arange(3)] = False
    cjk_starts = lead_pos[(lead_byte >= 0xE3) & (lead_byte <= 0xE9) & ~is_punctuation]
    in_term[cjk_starts[:, None] + np.arange(3)] = False

    starts, ends = find_true_runs(in_term)
    if len(cjk_starts):
        starts = np.sort(np.r_[starts, cjk_starts])
        ends = np.sort(np.r_[ends, cjk_starts + 3])
    return Words(data, text_starts, starts, ends)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | _in_char_range(data, "\t", "\r")


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``len(texts) + 1`` offsets, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets (the inverse of ``as_bytes``)."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return as_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)
