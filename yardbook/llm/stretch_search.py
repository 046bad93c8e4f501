"""Exact similarity join of text segments on the Jaccard similarity of any pair of their windows.

Uses prefix filtering: every window sorts its tokens in the same global order, rarest first.
Similar windows must share a token in their prefixes, so only prefix tokens are used as join keys.
A line common to many documents therefore yields no candidate pairs unless the surrounding text
is also shared.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    explode,
    inline,
    least,
    log2,
    sequence,
    struct,
)

from yardbook.llm.arrays import (
    count_interval_coverage,
    is_run_start,
    spread,
    find_true_runs,
)
from yardbook.llm.compact_windows import compute_pairwise_jaccard
from yardbook.llm.passage_search import TOKEN_BYTES, PassageRules
from yardbook.llm.tasks import (
    Columns,
    to_list_array,
    map_batches,
    map_rows,
    slice_batches,
    with_computed_columns,
)
from yardbook.llm.words import as_bytes
from yardbook.operators.joins import lookup_join
from yardbook.workspace import checkpoint

# ``size`` is the window's distinct token count; ``rest`` counts those sorted at or after ``token``.
_KEY_COLUMNS = ["token", "size", "rest"]
_KEYS_SCHEMA = "keys array<struct<token: bigint, size: int, rest: int>>"
_MATCH_SCHEMA = "digest binary, low int, high int, first int, stop int, source bigint"

# Tokens that collide in a slot take its highest frequency. This affects speed, not correctness.
_NUM_HASH_SLOTS = 1 << 23
_CELL_BATCH_SIZE = 1 << 19


def match_segments(stretches: DataFrame, rules: PassageRules) -> DataFrame:
    """Find the word ranges, ``first`` to ``stop``, that segments copy from an earlier ``source``.

    ``stretches`` has one segment per ``digest``, with ``doc``, ``tokens`` and ``is_open``, which
    flags the segments to find matches for. The earliest segment with each key is compared first,
    which resolves most of a large duplicate group. Windows that remain unmatched are then compared
    with all other segments that share their keys.
    """
    build_keys = partial(
        _build_prefix_keys, _broadcast_token_frequencies(stretches), rules
    )

    def with_keys(df: DataFrame, settled: Column) -> DataFrame:
        return with_computed_columns(
            df, [col("tokens"), settled], _KEYS_SCHEMA, build_keys
        )

    keyed = with_keys(stretches, array().cast("array<int>"))
    keyed = checkpoint(keyed.filter(F.size("keys") > 0))
    segment_ref = struct("doc", "digest").alias("holder")
    postings = keyed.select(segment_ref, inline("keys"))
    earliest = checkpoint(
        postings.groupBy(*_KEY_COLUMNS).agg(F.min("holder").alias("earliest"))
    )

    pairs = _find_candidate_keys(keyed.filter("is_open"), earliest, rules)
    matches = checkpoint(
        _compare_pairs(pairs.withColumnRenamed("earliest", "holder"), keyed, rules)
    )

    matched_windows = matches.select(
        "digest", explode(sequence("low", col("high") - 1)).alias("at")
    )
    matched_offsets = matched_windows.groupBy("digest").agg(
        collect_set("at").alias("settled")
    )
    pending = lookup_join(
        keyed.filter("is_open").drop("keys"), matched_offsets, ["digest"], "left"
    )
    candidate_keys = _find_candidate_keys(
        with_keys(pending, col("settled")), earliest, rules
    )
    pairs = lookup_join(postings, candidate_keys, _KEY_COLUMNS).filter(
        "holder.doc < doc AND holder != earliest"
    )
    return (
        matches.union(_compare_pairs(pairs, keyed, rules))
        .groupBy("digest", "first", "stop")
        .agg(F.min("source").alias("source"))
    )


def _broadcast_token_frequencies(stretches: DataFrame) -> Broadcast:
    """Broadcast log2 segment counts by token hash slot. Zero means no segments share the token."""
    slot_levels = (
        map_batches(stretches.select("tokens"), "token int, count int", _count_tokens)
        .repartition("token")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
        .groupBy(col("token").bitwiseAND(_NUM_HASH_SLOTS - 1).alias("slot"))
        .agg(ceil(log2(F.max("count"))).cast("tinyint").alias("level"))
        .toArrow()
    )
    levels = np.zeros(_NUM_HASH_SLOTS, np.int8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return stretches.sparkSession.sparkContext.broadcast(levels)


def _find_candidate_keys(
    keyed: DataFrame, earliest: DataFrame, rules: PassageRules
) -> DataFrame:
    """For each segment, find keys of earlier documents that could reach the Jaccard threshold."""
    query_keys = keyed.select("doc", "digest", inline("keys"))
    query_keys = query_keys.withColumnsRenamed({"size": "our_size", "rest": "our_rest"})
    max_overlap = least("rest", "our_rest")
    max_similarity = max_overlap / (col("size") + col("our_size") - max_overlap)
    return (
        lookup_join(query_keys, earliest, ["token"])
        .filter(
            (col("earliest.doc") < col("doc"))
            & (max_similarity >= rules.min_similarity)
        )
        .select("doc", "digest", *_KEY_COLUMNS, "earliest")
    )


def _compare_pairs(
    pairs: DataFrame, stretches: DataFrame, rules: PassageRules
) -> DataFrame:
    pairs = checkpoint(
        pairs.select("digest", col("holder.digest").alias("other")).distinct()
    )
    sources = stretches.select("digest", "doc", "tokens").toDF(
        "other", "source", "theirs"
    )
    pairs = lookup_join(
        lookup_join(pairs, sources, ["other"]),
        stretches["digest", "tokens"],
        ["digest"],
    )
    return map_rows(
        pairs.drop("other"), _MATCH_SCHEMA, partial(_find_similar_runs, rules)
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, by="tokens"):
        tokens, bounds = _flatten_tokens(batch["tokens"])
        segment_tokens = np.sort(spread(np.diff(bounds))[0] << 32 | tokens)
        tokens, counts = np.unique(
            segment_tokens[is_run_start(segment_tokens)].astype(np.int32),
            return_counts=True,
        )
        yield {"token": tokens, "count": counts}


def _build_prefix_keys(
    levels: Broadcast, rules: PassageRules, stretches: pa.Array, settled: pa.ListArray
) -> Columns:
    """Build each segment's prefix-filter keys, skipping the matched windows in ``settled``."""
    tokens, bounds = _flatten_tokens(stretches)
    segment_ids, offsets = spread(np.diff(bounds) - rules.width + 1)
    starts = bounds[segment_ids] + offsets
    base_offsets = np.repeat(
        bounds[:-1], settled.value_lengths().fill_null(0).to_numpy()
    )
    is_unmatched = ~np.isin(starts, base_offsets + settled.flatten().to_numpy())
    segment_ids = segment_ids[is_unmatched]
    starts = starts[is_unmatched]
    sort_keys = levels.value[tokens % _NUM_HASH_SLOTS].astype(np.int64) << 32 | tokens

    keys = [np.zeros((3, 0), np.int64)]
    batch_size = _CELL_BATCH_SIZE // rules.width
    for i in range(0, len(starts), batch_size):
        sorted_windows = np.sort(
            sliding_window_view(sort_keys, rules.width)[starts[i : i + batch_size]]
        )
        is_new = np.diff(sorted_windows, prepend=-1) != 0
        dense_rank = np.cumsum(is_new, axis=1, dtype=np.int16)
        size = dense_rank[:, -1:]
        remaining = dense_rank[:, -1:] - dense_rank + 1
        is_key = (
            is_new
            & (sorted_windows >= 1 << 32)
            & (remaining / size >= rules.min_similarity)
        )
        window_ids, _ = np.nonzero(is_key)
        segment_tokens = segment_ids[i + window_ids] << 32 | sorted_windows[
            is_key
        ].astype(np.uint32)
        keys.append(
            _deduplicate_keys(
                np.stack([segment_tokens, size[window_ids, 0], remaining[is_key]])
            )
        )
    segment_tokens, size, remaining = _deduplicate_keys(np.hstack(keys))
    counts = np.bincount(segment_tokens >> 32, minlength=len(stretches))
    return {
        "keys": to_list_array(
            counts,
            dict(
                zip(_KEY_COLUMNS, (segment_tokens.astype(np.uint32), size, remaining))
            ),
        )
    }


def _deduplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Keep the largest ``rest`` per segment, token and size, as it covers the others' matches."""
    keys = keys[:, np.lexsort((-keys[2], keys[1], keys[0]))]
    return keys[:, is_run_start(keys[0]) | is_run_start(keys[1])]


def _find_similar_runs(rules: PassageRules, pairs: Iterator[dict]) -> Iterator[tuple]:
    """Yield each run of query windows similar to any source window, with its copied word range."""
    width = rules.width
    for row in pairs:
        query, source = (
            np.frombuffer(row[column], np.uint32) for column in ("tokens", "theirs")
        )
        is_similar = (
            compute_pairwise_jaccard(query, source, width) >= rules.min_similarity
        )
        lows, highs = find_true_runs(is_similar.any(axis=1))
        for low, high in zip(lows.tolist(), highs.tolist()):
            match_starts = np.flatnonzero(is_similar[low:high].any(axis=0))
            covered_tokens = source[
                count_interval_coverage(match_starts, match_starts + width, len(source))
                > 0
            ]
            shared_positions = low + np.flatnonzero(
                np.isin(query[low : high + width - 1], covered_tokens)
            )
            first = int(shared_positions[0])
            stop = int(shared_positions[-1]) + rules.shingle_words
            yield row["digest"], low, high, first, stop, row["source"]


def _flatten_tokens(stretches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = as_bytes(stretches)
    return data.view(np.uint32), bounds // TOKEN_BYTES
