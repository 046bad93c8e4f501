"""Detect benchmark items in training documents, including reworded or edited copies.

The items' word n-grams are *seeds*. A single pass extracts the passages around them, which are
joined to items on those seeds. Passages are deduplicated before alignment, so each is aligned once.
Neither the documents nor the items are broadcast, and only the extracted passages are shuffled.

No seed is dropped, so a copy of most of an item is a leak however many documents contain it. Seed
rarity only distinguishes shorter excerpts from boilerplate, which appears in many contexts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    median,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from yardbook.llm.alignment import MATCH, align
from yardbook.llm.arrays import mix64, is_run_start, spread
from yardbook.llm.hash_filter import HashFilter
from yardbook.llm.tables import read_benchmark, read_documents
from yardbook.llm.tasks import (
    Columns,
    to_list_array,
    map_batches,
    slice_batches,
    with_computed_columns,
)
from yardbook.llm.words import split_terms
from yardbook.operators.joins import lookup_join
from yardbook.workspace import checkpoint, checkpoint_with_metrics

# Key rows by id and text hash, since the id alone may be null or duplicated.
_ROW_KEY = ["doc_id", "text_hash"]

_PASSAGE_SCHEMA = """
    doc_id bigint, text_hash bigint, seeds array<bigint>, places array<int>,
    words array<bigint>, starts array<int>, ends array<int>
"""


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for seed rarity, candidate selection and leak detection."""

    seed_words: int = 3
    # A seed counts once per distinct context (within reach_words), so duplicates add nothing.
    # It is rare if its count is at most max(rare_rate * number of documents, rare_count).
    rare_rate: float = 0.001
    rare_count: int = 20
    # A seed is also rare up to this multiple of its item's median count, so that a frequently
    # copied item still has rare seeds.
    rare_medians: int = 4
    # A candidate shares at least min_seeds seeds with an item, with gaps of at most reach_words.
    min_seeds: int = 3
    reach_words: int = 24
    # A leak must reach this fraction of its item's perfect score or, around rare seeds, the score
    # of an exact match of long_run_words words.
    min_score: float = 0.5
    long_run_words: int = 25
    # Alignments that score below an exact match of this many words could be coincidental.
    min_run_words: int = 6


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and its best match if so."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_contamination(docs, read_benchmark(spark, data_dir)).drop("text")


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document passage and item whose alignment meets the leak thresholds.

    Each row has the document's ``doc_id`` and ``text_hash``, the ``item_id``, the ``score`` as a
    fraction of the item's perfect score, and the match's ``start`` and ``end`` in code points. Case
    and punctuation are ignored. Items with identical words are deduplicated to the smallest id.
    Null and empty texts never match, nor do items shorter than ``min_run_words``. Duplicate rows
    count once, null ids are kept, other columns are ignored, and an empty input returns no rows.
    """
    docs = docs.select(*_row_key(), col("text").cast("string"))
    items = _deduplicate_items(items, rules)
    seeds, seed_filter = _flag_rare_seeds(docs, items, rules)
    passages = map_batches(
        docs, _PASSAGE_SCHEMA, partial(_extract_passages, seed_filter, rules)
    )
    passages = checkpoint(passages.withColumn("passage", monotonically_increasing_id()))

    slice_start = greatest(col("first") - rules.reach_words, lit(0))
    slice_length = col("last") + rules.seed_words + rules.reach_words - slice_start
    sliced_cols = [
        F.slice(name, slice_start + 1, slice_length).alias(name)
        for name in ("words", "starts", "ends")
    ]
    pairs_df = lookup_join(
        passages, _find_candidates(passages, seeds, rules), ["passage"]
    )
    pairs_df = pairs_df.select(*_ROW_KEY, "passage", "item", "is_rare", *sliced_cols)
    pairs_df = checkpoint(pairs_df.withColumn("wording", xxhash64("words")))

    distinct_df = pairs_df.select("item", "wording", "words").distinct()
    distinct_df = lookup_join(
        distinct_df, items.select("item", "item_id", "item_words"), ["item"]
    )
    input_cols = [col("words"), col("item_words")]
    aligned_df = with_computed_columns(
        distinct_df, input_cols, "points int, first int, stop int", _align_pairs
    )

    run_words = col("points") / MATCH
    score = (run_words / size("item_words")).alias("score")
    scored_df = aligned_df.filter(run_words >= rules.min_run_words).select(
        "item", "wording", "item_id", "points", score, "first", "stop"
    )
    is_excerpt = col("is_rare") & (run_words >= rules.long_run_words)
    start = get("starts", col("first"))
    end = get("ends", col("stop") - 1)
    leak = struct(
        (-col("score")).alias("rank"), "score", start.name("start"), end.name("end")
    )
    return (
        lookup_join(pairs_df.drop("words"), scored_df, ["item", "wording"])
        .filter((col("score") >= rules.min_score) | is_excerpt)
        .groupBy(*_ROW_KEY, "passage", "item", "item_id")
        .agg(F.min(leak).alias("best"))
        .select(*_ROW_KEY, "item_id", "best.score", "best.start", "best.end")
        .distinct()
    )


def with_contamination(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add the results of ``find_leaks`` to every row, replacing columns with the same names.

    Adds ``contaminated``, the matched item count ``n_items``, and the best leak's ``item_id``,
    ``score`` (0 if none), ``start`` and ``end``. Ties are broken by the smallest item id, then
    the earliest position.
    """
    leak = struct((-col("score")).alias("rank"), "item_id", "score", "start", "end")
    leaks_df = (
        find_leaks(docs, items, rules)
        .groupBy(*_ROW_KEY)
        .agg(F.min(leak).alias("best"), size(collect_set(struct("item_id"))).alias("n"))
    )
    row = (
        col("row")
        .withField("contaminated", col("best").isNotNull())
        .withField("n_items", coalesce("n", lit(0)).cast("bigint"))
        .withField("item_id", col("best.item_id"))
        .withField("score", coalesce("best.score", lit(0.0)))
        .withField("start", col("best.start"))
        .withField("end", col("best.end"))
    )
    return (
        lookup_join(_pack_rows(docs), leaks_df, _ROW_KEY, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, leaving the columns unchanged."""
    contaminated_df = find_leaks(docs, items, rules).select(*_ROW_KEY)
    return lookup_join(_pack_rows(docs), contaminated_df, _ROW_KEY, "left_anti").select(
        "row.*"
    )


def _row_key() -> list[Column]:
    return [col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash")]


def _pack_rows(docs: DataFrame) -> DataFrame:
    return docs.select(*_row_key(), struct("*").alias("row"))


def _deduplicate_items(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Deduplicate items by word sequence, adding their seeds and the join key ``item``."""
    schema = "item_words array<bigint>, seeds array<bigint>"
    compute_hashes = partial(_hash_words_and_seeds, rules.seed_words)
    items = items.select("item_id", col("text").cast("string"))
    return checkpoint(
        with_computed_columns(items, [col("text")], schema, compute_hashes)
        .filter(size("item_words") >= rules.min_run_words)
        .groupBy("item_words", array_distinct("seeds").alias("seeds"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("item_words"))
    )


def _flag_rare_seeds(
    docs: DataFrame, items: DataFrame, rules: LeakRules
) -> tuple[DataFrame, Broadcast]:
    """Return all item seeds, flagged if rare across documents and items, and their Bloom filter."""
    seeds, seed_filter = _broadcast_seed_filter(
        items.select("item", explode("seeds").alias("seed"))
    )
    hash_contexts = partial(_hash_seed_contexts, seed_filter, rules)
    counts_df = (
        map_batches(
            docs.select("text"), "seed bigint, surroundings bigint", hash_contexts
        )
        .union(seeds.select("seed", "item"))
        .groupBy("seed")
        .agg(count_distinct("surroundings").alias("count"))
    )
    item_window = Window.partitionBy("item")
    threshold = greatest(
        lit(max(rules.rare_count, rules.rare_rate * docs.count())),
        rules.rare_medians * median("count").over(item_window),
    )
    flagged_df = lookup_join(seeds, counts_df, ["seed"]).withColumn(
        "is_rare", col("count") <= threshold
    )
    totals = {
        "n_seeds": count("*").over(item_window),
        "n_rare": count_if("is_rare").over(item_window),
    }
    return flagged_df.withColumns(totals).drop("count"), seed_filter


def _find_candidates(
    passages: DataFrame, seeds: DataFrame, rules: LeakRules
) -> DataFrame:
    """Find passage spans that share enough seeds with an item, separately for all and rare seeds."""

    def seed_span(condition: Column, total_col: str) -> Column:
        shared_count = size(collect_set(when(condition, col("seed"))))
        position = when(condition, col("place"))
        bounds = struct(F.min(position).alias("first"), F.max(position).alias("last"))
        required_count = least(F.min(total_col), lit(rules.min_seeds))
        return when((shared_count > 0) & (shared_count >= required_count), bounds)

    passage_seeds_df = passages.select("passage", inline(arrays_zip("seeds", "places")))
    return (
        lookup_join(passage_seeds_df.toDF("passage", "seed", "place"), seeds, ["seed"])
        .repartition("passage", "item")
        .groupBy("passage", "item")
        .agg(
            seed_span(lit(True), "n_seeds").alias("all"),
            seed_span(col("is_rare"), "n_rare").alias("rare"),
        )
        .withColumn(
            "span", explode(array_distinct(array_compact(array("all", "rare"))))
        )
        .selectExpr("passage", "item", "span.*", "span <=> rare AS is_rare")
    )


def _broadcast_seed_filter(seeds: DataFrame) -> tuple[DataFrame, Broadcast]:
    seeds, metrics = checkpoint_with_metrics(seeds, count=count("*"))
    seed_filter = HashFilter.of(seeds, "seed", metrics["count"])
    return seeds, seeds.sparkSession.sparkContext.broadcast(seed_filter)


def _hash_words_and_seeds(seed_words: int, texts: pa.Array) -> Columns:
    terms = split_terms(texts)
    _, seeds = terms.shingles(seed_words)
    return {
        "item_words": to_list_array(terms.counts, terms.hashes.view(np.int64)),
        "seeds": to_list_array(
            np.maximum(terms.counts - seed_words + 1, 0), seeds.view(np.int64)
        ),
    }


def _hash_seed_contexts(
    seed_filter: Broadcast, rules: LeakRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each seed occurrence with a hash of the n-grams within ``reach_words`` of it."""
    for batch in slice_batches(batches):
        terms = split_terms(batch["text"])
        positions, ngrams = terms.shingles(rules.seed_words)
        hits = seed_filter.value.passing(ngrams)
        row_ids = terms.owners[positions]
        starts = np.maximum(
            hits - rules.reach_words, row_ids.searchsorted(row_ids[hits])
        )
        ends = np.minimum(
            hits + rules.reach_words + 1, row_ids.searchsorted(row_ids[hits], "right")
        )
        prefix_sums = np.r_[np.uint64(0), np.cumsum(ngrams)]
        context_hashes = mix64(prefix_sums[ends] - prefix_sums[starts])
        yield {
            "seed": ngrams[hits].view(np.int64),
            "surroundings": context_hashes.view(np.int64),
        }


def _extract_passages(
    seed_filter: Broadcast, rules: LeakRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield passages with at least ``min_seeds`` nearby seed hits, including their context."""
    for batch in slice_batches(batches):
        terms = split_terms(batch["text"])
        positions, ngrams = terms.shingles(rules.seed_words)
        hits = seed_filter.value.passing(ngrams)
        positions = positions[hits]
        seeds = ngrams[hits].view(np.int64)

        exceeds_max_gap = np.diff(positions, prepend=0) > rules.reach_words
        first_hits = np.flatnonzero(
            exceeds_max_gap | is_run_start(terms.owners[positions])
        )
        hit_counts = np.diff(first_hits, append=len(positions))
        first_hits, hit_counts = (
            first_hits[hit_counts >= rules.min_seeds],
            hit_counts[hit_counts >= rules.min_seeds],
        )
        row_ids = terms.owners[positions[first_hits]]
        starts = np.maximum(
            positions[first_hits] - rules.reach_words, terms.bounds[row_ids]
        )
        ends = (
            positions[first_hits + hit_counts - 1]
            + rules.seed_words
            + rules.reach_words
        )
        lengths = np.minimum(ends, terms.bounds[row_ids + 1]) - starts

        passage_ids, offsets = spread(hit_counts)
        hits = first_hits[passage_ids] + offsets
        seed_cols = {
            "seeds": seeds[hits],
            "places": positions[hits] - starts[passage_ids],
        }
        passage_ids, offsets = spread(lengths)
        word_positions = starts[passage_ids] + offsets
        spans = terms.spans(word_positions, word_positions)
        yield {
            **{name: batch[name].take(row_ids) for name in _ROW_KEY},
            **{
                name: to_list_array(hit_counts, values)
                for name, values in seed_cols.items()
            },
            "words": to_list_array(
                lengths, terms.hashes[word_positions].view(np.int64)
            ),
            "starts": to_list_array(lengths, spans["start"]),
            "ends": to_list_array(lengths, spans["end"]),
        }


def _align_pairs(passages: pa.ListArray, items: pa.ListArray) -> Columns:
    alignments = [
        align(item.values.to_numpy(), passage.values.to_numpy())
        for passage, item in zip(passages, items)
    ]
    return dict(zip(("points", "first", "stop"), zip(*alignments)))
