"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Generate compact windows for each text: about one row per hash for every 24 words.
2. Link each window to the earliest occurrence of its signature, avoiding pairwise comparisons.
3. Use an interval join to find the document segments where enough hashes are linked.
4. Verify those segments against their sources by the exact Jaccard similarity of their shingles.
5. For windows that match none of those sources, run an exact search over all step 3 segments.

A source that shares enough min-hashes is either the earliest occurrence of one of them (checked
in step 4) or has all of them linked itself (found in step 5). Step 4 aligns the two passages on
the min-hash, and may pick the wrong occurrence when a passage repeats its own shingles.
Only the tiles around candidates are shuffled for verification.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from yardbook.llm import passage_search as search
from yardbook.llm.passage_search import SPAN_BITS, TILE_SIZE, TOKEN_BYTES, PassageRules
from yardbook.llm.stretch_search import match_segments
from yardbook.llm.tables import read_documents
from yardbook.llm.tasks import map_batches, map_rows, with_computed_columns
from yardbook.operators.joins import lookup_join
from yardbook.workspace import checkpoint, checkpoint_with_metrics


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document deduplicated against earlier ones, along with the removed spans."""
    return remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove from each full ``text`` the passages that also occur in a document with a lower id.

    Adds or replaces ``n_removed_words`` and ``removed``, which holds each removed span's ``start``
    and ``end`` (code points in the original text) and the ids of its ``sources``. Other columns
    are preserved. Words are split on ASCII whitespace, with A to Z lower-cased. Duplicates within
    a single document are not removed.

    Null, empty and short texts are unchanged, and empty input yields empty output. A row with a
    null or duplicate id gets a surrogate key, hashed from its id and text, that sorts after all
    other rows. Rows with the same id and text count as one document and get the same result.
    """
    numbered_docs, texts = _assign_doc_numbers(docs)
    windows = map_batches(
        texts, search.WINDOW_SCHEMA, partial(search.list_windows, rules)
    )
    candidates = checkpoint(_build_candidates(_link_to_earliest(windows), rules))
    findings = checkpoint(_verify_candidates(candidates, texts, rules))
    duplicates = (
        findings.filter(col("source").isNotNull())
        .select("doc", "first", "stop", "source")
        .union(
            _find_copies_between_segments(
                findings.filter(col("digest").isNotNull()), rules
            )
        )
        .groupBy("doc")
        .agg(collect_list(struct("first", "stop", "source")).alias("copies"))
        .select("doc", "copies.first", "copies.stop", "copies.source")
        .toDF("doc", "firsts", "stops", "sources")
    )
    passages = map_rows(
        duplicates, search.PASSAGE_SCHEMA, partial(search.unite_copies, rules)
    )
    input_cols = [col("row.text").cast("string"), col("passages")]
    docs_with_passages = lookup_join(numbered_docs, passages, ["doc"], "left")
    deduplicated = with_computed_columns(
        docs_with_passages, input_cols, search.REWRITTEN_SCHEMA, search.cut_passages
    )
    row = col("row")
    for name in ("text", "n_removed_words", "removed"):
        row = row.withField(name, col(name))
    return deduplicated.select(row.alias("row")).select("row.*")


def _assign_doc_numbers(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return every ``row`` keyed by document number ``doc``, and one ``text`` per number."""
    doc = col("doc")
    text = col("row.text").cast("string").alias("text")
    packed = docs.select(
        col("doc_id").cast("bigint").alias("doc"), struct("*").alias("row")
    )
    invalid_ids = (
        packed.groupBy("doc").count().filter(doc.isNull() | (col("count") > 1))
    )
    invalid_ids, metrics = checkpoint_with_metrics(invalid_ids, ids=count("*"))
    if not metrics["ids"]:
        return packed, packed.select("doc", text)

    has_valid_id = col("count").isNull()
    surrogate_key = shiftrightunsigned(xxhash64("doc", "row.text"), 2).bitwiseOR(
        1 << 62
    )
    numbered_docs = lookup_join(packed, invalid_ids, ["doc"], "left")
    numbered_docs = numbered_docs.withColumn(
        "doc", when(has_valid_id, doc).otherwise(surrogate_key)
    )
    rekeyed_texts = numbered_docs.filter(~has_valid_id).select("doc", text).distinct()
    return numbered_docs.drop("count"), numbered_docs.filter(has_valid_id).select(
        "doc", text
    ).union(rekeyed_texts)


def _link_to_earliest(windows: DataFrame) -> DataFrame:
    """Return windows whose signature occurred earlier, with its first occurrence as ``source``.

    The first pass takes the minimum across a signature's leaders. The second propagates it from
    each leader to its followers.
    """
    position = struct("doc", "place")
    leader = coalesce("leader", position)
    leader_window = Window.partitionBy("signature", "leader")
    linked = windows.withColumn("source", F.min(leader).over(leader_window))
    linked = linked.filter(col("source") < position).withColumn("leader", leader)
    return linked.withColumn("source", F.min("source").over(leader_window))


def _build_candidates(links: DataFrame, rules: PassageRules) -> DataFrame:
    packed_position = col("place")
    span_mask = (1 << SPAN_BITS) - 1
    centre = shiftright(packed_position, 2 * SPAN_BITS)
    start = centre - shiftright(packed_position, SPAN_BITS).bitwiseAND(span_mask)
    link = struct(
        start.alias("first"),
        (start + packed_position.bitwiseAND(span_mask)).alias("stop"),
        col("source.doc").alias("source"),
        (shiftright("source.place", 2 * SPAN_BITS) - centre).alias("shift"),
    )
    # Partial aggregation cannot shrink collected lists, so shuffle the packed rows directly.
    links_by_doc = (
        links.repartition("doc")
        .groupBy("doc")
        .agg(collect_list(link).alias("links"))
        .filter(size("links") >= rules.min_shared_hashes)
    )
    return map_batches(
        links_by_doc, search.CANDIDATE_SCHEMA, partial(search.join_intervals, rules)
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Join each document tile to the source tokens of its candidates and verify the matches."""

    def tile_index(start_col: str) -> Column:
        return floor(col(start_col) / TILE_SIZE).cast("int").alias("tile")

    required_tiles = (
        candidates.select("doc", tile_index("first"))
        .union(candidates.select("source", tile_index("source_first")).dropna())
        .groupBy("doc")
        .agg(collect_set("tile").alias("tiles"))
    )
    extract_tiles = partial(search.cut_tiles, rules)
    tiles = checkpoint(
        map_batches(
            lookup_join(texts, required_tiles, ["doc"]),
            search.TILE_SCHEMA,
            extract_tiles,
        )
    )

    has_source = col("source").isNotNull()
    with_source = candidates.filter(has_source).select("*", tile_index("source_first"))
    with_source = lookup_join(
        with_source, tiles.withColumnRenamed("doc", "source"), ["source", "tile"]
    )
    offset = col("source_first") % TILE_SIZE * TOKEN_BYTES + 1
    length = (col("stop") - col("first") + rules.width - 1) * TOKEN_BYTES
    candidates_by_tile = (
        with_source.withColumn("tokens", substring("tokens", offset, length))
        .unionByName(candidates.filter(~has_source), allowMissingColumns=True)
        .groupBy("doc", tile_index("first"))
        .agg(collect_list(struct("first", "stop", "source", "tokens")).alias("claims"))
    )
    joined = candidates_by_tile.join(tiles.hint("merge"), ["doc", "tile"])
    return map_rows(joined, search.FINDING_SCHEMA, partial(search.verify_claims, rules))


def _find_copies_between_segments(
    segments: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find duplicate spans across segments, deduplicating identical segments to the earliest."""
    distinct_segments = checkpoint(
        segments.groupBy(
            "digest", "tokens", (col("stop") - col("first")).alias("words")
        ).agg(
            F.min("doc").alias("doc"),
            F.max("doc").alias("latest"),
            F.max("is_open").alias("is_open"),
        )
    )
    exact_matches = distinct_segments.filter("doc < latest").select(
        "digest", lit(0), "words", "doc"
    )
    matches = match_segments(distinct_segments.drop("words", "latest"), rules).union(
        exact_matches
    )
    occurrences = segments.select("doc", "digest", col("first").alias("origin"))
    duplicates = lookup_join(occurrences, matches, ["digest"]).filter("source < doc")
    return duplicates.selectExpr("doc", "origin + first", "origin + stop", "source")
