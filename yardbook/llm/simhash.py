"""Near-duplicate document detection by Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before comparison, then assigned to size-bounded buckets so that
every pair within the distance threshold shares a bucket. Each task searches its buckets with a
Gray-order index, and the resulting edges are grouped into connected components.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    lpad,
    min_by,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_digest

from yardbook.llm.arrays import spread
from yardbook.llm.gray_index import GrayIndex
from yardbook.llm.tables import read_documents
from yardbook.llm.tasks import Columns, map_batches, with_computed_columns
from yardbook.llm.words import as_bytes, split_words
from yardbook.operators.components import with_component
from yardbook.operators.joins import lookup_join
from yardbook.session import shuffle_partitions, task_rows
from yardbook.workspace import checkpoint, checkpoint_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "component_size",
    )


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of the full ``text``.

    A bit is set if it is set in over half the XXH64 hashes of the text's word shingles, after
    ASCII lowercasing. Text shorter than a shingle counts as one shingle. Null or blank text
    hashes to zero.
    """
    compute = partial(_compute_fingerprints, shingle_words)
    return with_computed_columns(
        docs, [col("text").cast("string")], "fingerprint bigint", compute
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents transitively, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``fingerprint``, ``root``
    (the group's minimum fingerprint), ``component_id`` (its minimum id, or null if all ids are
    null) and ``component_size`` (its row count). Texts without words are grouped like any others.
    Other columns are ignored, and empty input returns an empty result.
    """
    if not 0 <= max_distance <= 15:
        raise ValueError("max_distance must be from 0 to 15.")
    fingerprints = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    fingerprints = checkpoint(fingerprints.drop("text"))
    distinct, metrics = checkpoint_with_metrics(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n")
        ),
        count=count("*"),
    )
    buckets = _assign_buckets(
        distinct.select("fingerprint"), metrics["count"], max_distance
    )
    buckets = buckets.repartition(shuffle_partitions(docs.sparkSession), "bucket")
    edges = map_batches(
        buckets.sortWithinPartitions("bucket"),
        "fingerprint bigint, linked bigint",
        partial(_find_spanning_edges, max_distance),
    )
    components = with_component(distinct, "fingerprint", edges, "root")
    groups = components.groupBy("root").agg(
        F.min("doc_id").alias("first"), F.sum("n").alias("size")
    )
    duplicates = lookup_join(
        components.select("fingerprint", "root"), groups.filter("size > 1"), ["root"]
    )
    return lookup_join(fingerprints, duplicates, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        coalesce("root", "fingerprint").alias("root"),
        coalesce("first", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties are broken by a hash of the row's content.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    is_min_id = col("doc_id").eqNullSafe(col("component_id"))
    id_stats = groups.groupBy("doc_id").agg(
        count("*").alias("n"), bool_or(is_min_id).alias("leads")
    )
    dup_ids, metrics = checkpoint_with_metrics(
        id_stats.filter("n > 1 OR NOT leads"), tied=count_if("leads")
    )

    packed = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = lookup_join(
        packed, dup_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row")
    if metrics["tied"]:
        # These ids are not unique, so add the fingerprint to the join key.
        tied = lookup_join(
            packed, dup_ids.filter("leads").select("doc_id"), ["doc_id"], "left_semi"
        )
        tied = with_fingerprint(tied.withColumn("text", col("row.text")), shingle_words)
        min_id_keys = (
            groups.filter(is_min_id).select("doc_id", "fingerprint", "root").distinct()
        )
        tied = lookup_join(
            checkpoint(tied.drop("text")), min_id_keys, ["doc_id", "fingerprint"]
        )
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            tied.groupBy("root").agg(canonical_row).select("row")
        )
    return deduplicated.select("row.*")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = split_words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(
        words.counts - shingle_words + 1, np.minimum(words.counts, 1)
    )
    text_indices, positions = spread(shingle_counts)
    starts = words.bounds[text_indices] + positions
    stops = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])

    data, offsets = as_bytes(words.spaced())
    content = data.tobytes()
    byte_ranges = zip(offsets[starts].data, (offsets[stops] - 1).data)
    digests = b"".join(
        [xxh64_digest(content[start:end], _SEED) for start, end in byte_ranges]
    )
    hashes = np.frombuffer(digests, ">u8").astype(np.uint64)

    # Each sum counts two bit positions at once, one in each 32-bit half of the uint64.
    has_words = shingle_counts > 0
    text_starts = np.flatnonzero(positions == 0)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(32, dtype=np.uint64):
        bit_counts = np.add.reduceat(
            hashes >> bit & np.uint64(1 << 32 | 1), text_starts
        )
        is_set = (
            bit_counts.view(np.uint32).reshape(-1, 2)
            > shingle_counts[has_words, None] // 2
        )
        fingerprints[has_words] |= (
            is_set.astype(np.uint32).view(np.uint64).ravel() << bit
        )
    return {"fingerprint": fingerprints.view(np.int64)}


def _assign_buckets(
    fingerprints: DataFrame, num_fingerprints: int, max_distance: int
) -> DataFrame:
    """Assign distinct fingerprints to task-sized buckets so every near-duplicate pair shares one.

    By the pigeonhole principle, such a pair matches on at least one of ``max_distance + 1``
    disjoint bit blocks. The same holds for the remaining bits, so oversized buckets are split
    repeatedly until they fit.
    """
    max_rows = task_rows(fingerprints.sparkSession)
    num_blocks = max_distance + 1
    df = fingerprints.withColumns(
        {"bucket": lit(0).cast("bigint"), "rest": col("fingerprint")}
    )
    finalised_dfs, remaining_bits = [], 64
    while True:
        block_bits = min(remaining_bits // num_blocks, 32)
        df = _split_buckets(df, num_blocks, block_bits)
        remaining_bits = remaining_bits - block_bits
        if (
            min(num_fingerprints, 2**remaining_bits) <= max_rows
            or remaining_bits < 2 * num_blocks
        ):
            break
        oversized = (
            df.groupBy("bucket")
            .count()
            .filter(col("count") > max_rows)
            .select("bucket")
        )
        oversized, metrics = checkpoint_with_metrics(oversized, count=count("*"))
        if not metrics["count"]:
            break
        oversized = oversized.withColumn("crowded", lit(True))
        df = checkpoint(lookup_join(df, oversized, ["bucket"], "left"))
        finalised_dfs.append(
            df.filter(col("crowded").isNull()).select("bucket", "fingerprint")
        )
        df = df.filter("crowded")
    return reduce(DataFrame.union, finalised_dfs, df.select("bucket", "fingerprint"))


def _split_buckets(df: DataFrame, num_blocks: int, block_bits: int) -> DataFrame:
    """Emit one row per bit block, hashing it into ``bucket`` and removing it from ``rest``."""
    remaining, sub_buckets = col("rest"), []
    for offset in range(0, num_blocks * block_bits, block_bits):
        shifted = shiftrightunsigned(remaining, offset)
        bucket = xxhash64(
            "bucket", lit(offset), shifted.bitwiseAND((1 << block_bits) - 1)
        )
        high_bits = shiftleft(shiftrightunsigned(shifted, block_bits), offset)
        other_bits = high_bits.bitwiseOR(remaining.bitwiseAND((1 << offset) - 1))
        sub_buckets.append(struct(bucket.alias("bucket"), other_bits.alias("rest")))
    return df.select("fingerprint", inline(array(*sub_buckets)))


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield edges spanning the near-duplicate components, at most one per fingerprint per batch."""
    for table in _rebatch_by_bucket(batches):
        fingerprints = table["fingerprint"].to_numpy()
        distinct, node_ids = np.unique(fingerprints, return_inverse=True)
        labels = np.arange(len(distinct))
        index = GrayIndex(fingerprints.view(np.uint64), table["bucket"].to_numpy())
        for left, right in index.close_pairs(max_distance):
            labels = _union_components(labels, node_ids[left], node_ids[right])
        is_non_root = labels != np.arange(len(labels))
        yield {
            "fingerprint": distinct[is_non_root],
            "linked": distinct[labels[is_non_root]],
        }


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by bucket so that no bucket is split across tables."""
    buffered = []
    for batch in batches:
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield pa.Table.from_batches([*buffered, batch[:last_bucket_start]])
            buffered = []
        buffered.append(batch[last_bucket_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def _union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each node pair, labelling each component by its minimum node id."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
