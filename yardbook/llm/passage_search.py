"""Executor-side steps of ``repeated_passages``.

Tokens are word shingles, and a window is identified by the index of its first word. Window ranges
are half-open: ``[first, stop)``.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from yardbook.llm.arrays import mix64, is_run_start, spread, find_true_runs
from yardbook.llm.compact_windows import build_compact_windows, compute_aligned_jaccard
from yardbook.llm.tasks import Columns, to_list_array, slice_batches
from yardbook.llm.words import split_words

# Windows per tile. Verifying texts in tiles bounds the row size for long documents.
TILE_SIZE = 512

# To keep rows narrow in the largest shuffle, ``place`` packs the centre with two ``SPAN_BITS``-bit
# fields: the distance from the first window's start to the centre, and the window count.
WINDOW_SCHEMA = "doc bigint, signature bigint, place bigint, leader struct<doc: bigint, place: bigint>"
SPAN_BITS = 12

CANDIDATE_SCHEMA = "doc bigint, first int, stop int, source bigint, source_first int"
TILE_SCHEMA = "doc bigint, tile int, tokens binary"
FINDING_SCHEMA = """
    doc bigint, first int, stop int, source bigint, digest binary, tokens binary, is_open boolean
"""
PASSAGE_SCHEMA = (
    "doc bigint, passages array<struct<first: int, stop: int, sources: array<bigint>>>"
)
REWRITTEN_SCHEMA = """
    text string, n_removed_words bigint,
    removed array<struct<start: int, end: int, sources: array<bigint>>>
"""

TOKEN_BYTES = 4

_LOW_32_MASK = 0xFFFFFFFF
_WINDOW_BATCH_SIZE = 500_000
_ROWS_PER_BATCH = 50_000


@dataclass(frozen=True)
class PassageRules:
    """Match thresholds and MinHash settings for detecting repeated passages."""

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    # A window at the similarity threshold shares at least three of six MinHashes 98% of the time.
    hashes: int = 6
    min_shared_hashes: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.width < 1 << SPAN_BITS:
            raise ValueError(
                f"A window must hold from 1 to {(1 << SPAN_BITS) - 1} shingles."
            )

    @property
    def width(self) -> int:
        """The number of tokens in a window of ``min_words`` words."""
        return self.min_words - self.shingle_words + 1


def list_windows(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the compact windows of each text for each hash function.

    Within each buffered batch, the earliest window per signature is the ``leader`` that the others
    reference. Only leaders need to be grouped across batches, which avoids skew even when a
    passage appears in a third of all documents.
    """
    buffer, count = [], 0
    for batch in slice_batches(batches):
        docs, (doc_idx, positions, tokens) = batch["doc"].to_numpy(), _hash_shingles(
            batch["text"], rules
        )
        for salt in mix64(np.arange(1, rules.hashes + 1)):
            hashes = (tokens ^ salt) * (salt | np.uint64(1))
            centre, first, stop = build_compact_windows(hashes, positions, rules.width)
            packed_pos = (
                positions[centre] << SPAN_BITS | centre - first
            ) << SPAN_BITS | stop - first
            buffer.append(
                np.stack(
                    [hashes[centre].view(np.int64), docs[doc_idx[centre]], packed_pos]
                )
            )
            count += len(centre)
        if count >= _WINDOW_BATCH_SIZE:
            yield from _assign_leaders(*np.hstack(buffer))
            buffer, count = [], 0
    if count:
        yield from _assign_leaders(*np.hstack(buffer))


def join_intervals(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Find ranges covered by at least ``min_shared_hashes`` previously seen compact windows.

    Each range yields a candidate match for every source that its hashes point to, plus a candidate
    with a null source that includes it in the follow-up search across all such ranges.
    """
    for batch in slice_batches(batches, by="links"):
        docs = batch["doc"].to_numpy()
        doc_idx = batch["links"].value_parent_indices().to_numpy()
        first, stop, source, shift = (
            f.to_numpy() for f in batch["links"].flatten().flatten()
        )
        packed_ranges = doc_idx << 32 | first, doc_idx << 32 | stop

        # Merge a document's links with the same source and shift (diagonal) into one candidate.
        links = np.lexsort((shift, source, doc_idx))
        links = links[source[links] != docs[doc_idx[links]]]
        is_group_start = (
            is_run_start(doc_idx[links])
            | is_run_start(source[links])
            | is_run_start(shift[links])
        )
        diagonal = np.cumsum(is_group_start) - 1 << 32
        lows, highs = _find_covered_ranges(
            diagonal | first[links], diagonal | stop[links], 1
        )
        links = links[is_group_start][lows >> 32]
        lows = doc_idx[links] << 32 | np.maximum(lows & _LOW_32_MASK, -shift[links])
        highs = doc_idx[links] << 32 | highs & _LOW_32_MASK

        starts, ends = _find_covered_ranges(*packed_ranges, rules.min_shared_hashes)
        first_overlap = np.searchsorted(ends, lows, "right")
        candidate_idx, offset = spread(
            (np.searchsorted(starts, highs) - first_overlap) * (lows < highs)
        )
        links = links[candidate_idx]
        overlap_idx = first_overlap[candidate_idx] + offset
        lows = np.maximum(lows[candidate_idx], starts[overlap_idx])
        highs = np.minimum(highs[candidate_idx], ends[overlap_idx])
        for is_source in (False, True):
            candidate_idx, lows, highs = _split_ranges_by_tile(
                lows, highs, shift[links] * is_source
            )
            links = links[candidate_idx]
        yield _build_candidate_rows(
            docs, lows, highs, source[links], (lows & _LOW_32_MASK) + shift[links]
        )

        _, lows, highs = _split_ranges_by_tile(starts, ends, 0)
        yield _build_candidate_rows(
            docs, lows, highs, [None] * len(lows), [None] * len(lows)
        )


def cut_tiles(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the tokens of all windows that start in each of a document's requested ``tiles``."""
    for batch in slice_batches(batches):
        doc_idx, _, tokens = _hash_shingles(batch["text"], rules)
        tokens_by_doc = np.split(
            tokens.astype(np.uint32), np.searchsorted(doc_idx, range(1, len(batch)))
        )
        rows = [
            (
                doc,
                tile,
                doc_tokens[
                    tile * TILE_SIZE : (tile + 1) * TILE_SIZE + rules.width - 1
                ].tobytes(),
            )
            for doc, tiles, doc_tokens in zip(
                batch["doc"].to_pylist(), batch["tiles"].to_pylist(), tokens_by_doc
            )
            for tile in tiles
        ]
        yield dict(zip(("doc", "tile", "tokens"), zip(*rows)))


def verify_claims(rules: PassageRules, tiles: Iterator[dict]) -> Iterator[tuple]:
    """Verify candidates, yielding confirmed duplicate word ranges and ranges to search further.

    A range has ``is_open`` set if its windows match none of their sources. Near-duplicates are also
    passed on, as they can be the source of a copy that differs too much from the original.
    """
    width = rules.width
    for row in tiles:
        doc = row["doc"]
        tile_start = row["tile"] * TILE_SIZE
        tokens = np.frombuffer(row["tokens"], np.uint32)
        is_candidate, is_matched, is_exact = np.zeros((3, TILE_SIZE), bool)
        spans_by_source = defaultdict(list)
        for candidate in sorted(row["claims"], key=_widest_first_key):
            first = candidate["first"] - tile_start
            stop = candidate["stop"] - tile_start
            if candidate["source"] is None:
                is_candidate[first:stop] = True
            elif not is_matched[first:stop].all():
                source_tokens = np.frombuffer(candidate["tokens"], np.uint32)
                doc_tokens = tokens[first : first + len(source_tokens)]
                for low, high, first_token, last_token, is_equal in _find_similar_runs(
                    doc_tokens, source_tokens, rules
                ):
                    is_matched[first + low : first + high] = True
                    is_exact[first + low : first + high] |= is_equal
                    spans_by_source[candidate["source"]].append(
                        (first + first_token, first + last_token)
                    )
        for source, spans in spans_by_source.items():
            for start, last in _merge_intervals(spans):
                word_range = tile_start + start, tile_start + last + rules.shingle_words
                yield doc, *word_range, source, None, None, None
        for is_open, window_mask in (
            (True, is_candidate & ~is_matched),
            (False, is_matched & ~is_exact),
        ):
            for low, high in np.column_stack(find_true_runs(window_mask)).tolist():
                token_bytes = tokens[low : high + width - 1].tobytes()
                word_range = tile_start + low, tile_start + high - 1 + rules.min_words
                yield doc, *word_range, None, xxh3_128_digest(
                    token_bytes
                ), token_bytes, is_open


def unite_copies(rules: PassageRules, docs: Iterator[dict]) -> Iterator[tuple]:
    """Merge each document's duplicate word ranges and keep those of at least ``min_words``."""
    for row in docs:
        pending = sorted(zip(row["firsts"], row["stops"], row["sources"]), reverse=True)
        passages = []
        for first, stop in _merge_intervals(duplicate[:2] for duplicate in pending):
            sources = set()
            while pending and pending[-1][0] < stop:
                sources.add(pending.pop()[2])
            if stop - first >= rules.min_words:
                passages.append((first, stop, sorted(sources)))
        if passages:
            yield row["doc"], passages


def cut_passages(texts: pa.Array, passages: pa.ListArray) -> Columns:
    """Remove the given passages from each text and report the removed spans and word counts."""
    affected_rows, doc_idx = np.unique(
        passages.value_parent_indices(), return_inverse=True
    )
    firsts, stops, sources = passages.flatten().flatten()
    words = split_words(texts.take(affected_rows))
    firsts, stops = (
        words.bounds[doc_idx] + positions.to_numpy() for positions in (firsts, stops)
    )
    spans = words.spans(firsts, stops - 1)

    rewritten = texts.to_pylist()
    offsets = np.searchsorted(doc_idx, range(len(affected_rows) + 1))
    for row, span_slice in zip(affected_rows, map(slice, offsets, offsets[1:])):
        retained_spans = zip(
            [0, *spans["end"][span_slice]], [*spans["start"][span_slice], None]
        )
        rewritten[row] = "".join(
            rewritten[row][start:end] for start, end in retained_spans
        )
    rows = affected_rows[doc_idx]
    return {
        "text": rewritten,
        "n_removed_words": np.bincount(rows, stops - firsts, len(texts)).astype(
            np.int64
        ),
        "removed": to_list_array(
            np.bincount(rows, minlength=len(texts)), spans | {"sources": sources}
        ),
    }


def _widest_first_key(claim: dict) -> tuple:
    """Return a deterministic widest-first sort key, so narrow candidates can often be skipped."""
    first, stop, source, tokens = claim.values()
    return first - stop, source or 0, first, tokens or b""


def _hash_shingles(
    texts: pa.Array, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's document index, position within that document, and hash."""
    words = split_words(pc.ascii_lower(texts))
    firsts, hashes = words.shingles(rules.shingle_words)
    doc_idx = words.owners[firsts]
    return doc_idx, firsts - words.bounds[doc_idx], hashes


def _assign_leaders(
    signature: np.ndarray, doc: np.ndarray, packed_pos: np.ndarray
) -> Iterator[Columns]:
    order = np.argsort(signature)
    is_group_start = is_run_start(signature[order])
    duplicate_idx = order[~(is_group_start & np.r_[is_group_start[1:], True])]
    duplicate_idx = duplicate_idx[
        np.lexsort(
            (packed_pos[duplicate_idx], doc[duplicate_idx], signature[duplicate_idx])
        )
    ]
    is_group_start = is_run_start(signature[duplicate_idx])
    row_idx = np.arange(len(signature))
    leader_idx = row_idx.copy()
    leader_idx[duplicate_idx] = duplicate_idx[is_group_start][
        np.cumsum(is_group_start) - 1
    ]

    for start in range(0, len(row_idx), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        fields = [doc[leader_idx[rows]], packed_pos[leader_idx[rows]]]
        is_leader = pa.array(leader_idx[rows] == row_idx[rows])
        yield {
            "signature": signature[rows],
            "doc": doc[rows],
            "place": packed_pos[rows],
            "leader": pa.StructArray.from_arrays(
                fields, ["doc", "place"], mask=is_leader
            ),
        }


def _find_similar_runs(
    doc_tokens: np.ndarray, source_tokens: np.ndarray, rules: PassageRules
) -> Iterator[tuple]:
    """Yield each run of similar windows, its first and last shared token, and exact-match flags."""
    width = rules.width
    if len(doc_tokens) < width:
        return
    if np.array_equal(doc_tokens, source_tokens):
        yield 0, len(doc_tokens) - width + 1, 0, len(doc_tokens) - 1, True
        return
    similarities = compute_aligned_jaccard(doc_tokens, source_tokens, width)
    lows, highs = find_true_runs(similarities >= rules.min_similarity)
    for low, high in zip(lows.tolist(), highs.tolist()):
        token_slice = slice(low, high + width - 1)
        shared_idx = low + np.flatnonzero(
            np.isin(doc_tokens[token_slice], source_tokens[token_slice])
        )
        yield low, high, int(shared_idx[0]), int(shared_idx[-1]), similarities[
            low:high
        ] == 1


def _merge_intervals(spans: Iterable) -> list[list[int]]:
    """Merge overlapping or adjacent half-open intervals."""
    merged = []
    for first, stop in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([first, stop])
    return merged


def _find_covered_ranges(
    firsts: np.ndarray, stops: np.ndarray, min_coverage: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted maximal ranges covered by at least ``min_coverage`` half-open intervals."""
    starts = np.sort(firsts)[min_coverage - 1 :]
    ends = np.sort(stops)[: len(starts)]
    starts, ends = starts[starts < ends], ends[starts < ends]
    has_gap_before = starts > np.r_[-1, ends][:-1]
    return starts[has_gap_before], ends[np.roll(has_gap_before, -1)]


def _split_ranges_by_tile(
    lows: np.ndarray, highs: np.ndarray, shifts: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Split ranges so each shifted part fits in one tile. Return the input indices and bounds."""
    tile_starts = lows - (lows + shifts) % TILE_SIZE
    range_idx, tile_offset = spread(-((tile_starts - highs) // TILE_SIZE))
    tile_starts = tile_starts[range_idx] + tile_offset * TILE_SIZE
    return (
        range_idx,
        np.maximum(lows[range_idx], tile_starts),
        np.minimum(highs[range_idx], tile_starts + TILE_SIZE),
    )


def _build_candidate_rows(
    docs: np.ndarray, lows: np.ndarray, highs: np.ndarray, *source_columns: object
) -> Columns:
    range_columns = {
        "doc": docs[lows >> 32],
        "first": lows & _LOW_32_MASK,
        "stop": highs & _LOW_32_MASK,
    }
    return range_columns | dict(zip(("source", "source_first"), source_columns))
