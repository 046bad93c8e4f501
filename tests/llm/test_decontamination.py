import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_words,
    text,
)
from tests.support import collect_sorted_rows
from yardbook.llm.alignment import GAP, MATCH, MISMATCH, align
from yardbook.llm.decontamination import drop_contaminated, with_contamination

ITEM_SCHEMA = "item_id bigint, text string"


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


def embed_in_filler(words, seed=0, padding=80):
    return f"{text(1000 + seed, padding)} {' '.join(words)} {text(2000 + seed, 80)}"


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 4), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_flags_edited_copies_but_not_incidental_overlaps(spark, either_size):
    item = generate_words(1, 40)
    long_item = generate_words(2, 400)
    leaked_texts = [
        embed_in_filler(item),
        embed_in_filler([f"{word.upper()}," for word in item]),
        embed_in_filler(
            ["other" if i % 4 == 3 else word for i, word in enumerate(item)]
        ),
        embed_in_filler(item[:12] + generate_words(3, 6) + item[12:25] + item[29:]),
        embed_in_filler(item[20:] + item[:20]),
        embed_in_filler(long_item[100:130]),
        embed_in_filler(item, padding=200_000),
    ]
    clean_texts = [
        embed_in_filler(item[:12]),
        embed_in_filler(item[::-1]),
        embed_in_filler(long_item[:15]),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_rows = [
        (8, text(1, 40)),
        (7, text(1, 40)),
        (9, text(2, 400)),
        (3, None),
        (4, "one"),
    ]
    docs = create_documents_df(spark, enumerate(leaked_texts + clean_texts))
    rows_by_id = collect_by_id(
        with_contamination(docs, spark.createDataFrame(benchmark_rows, ITEM_SCHEMA))
    )

    assert [rows_by_id[i].item_id for i in range(len(leaked_texts))] == [
        7,
        7,
        7,
        7,
        7,
        9,
        7,
    ]
    assert sorted(i for i, row in rows_by_id.items() if row.contaminated) == list(
        range(len(leaked_texts))
    )
    assert [rows_by_id[i].score for i in (0, 1, 2, len(leaked_texts))] == [
        1,
        1,
        pytest.approx(51 / 80),
        0,
    ]
    for row in (rows_by_id[0], rows_by_id[6]):
        assert row.text[row.start : row.end] == " ".join(item)


def test_drops_frequently_copied_items_but_keeps_boilerplate_matches(spark):
    boilerplate = generate_words(1, 30)
    question = generate_words(2, 60)
    frequent_item = generate_words(3, 20)
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(boilerplate + question)), (2, " ".join(frequent_item))],
        ITEM_SCHEMA,
    )
    texts = [
        embed_in_filler(boilerplate if i < 50 else frequent_item, i) for i in range(100)
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, enumerate([*texts, embed_in_filler(question)])),
        benchmark_df,
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(i,) for i in range(50)]


def test_flags_edited_and_partial_leaks_with_many_duplicates(spark, either_size):
    item = generate_words(1, 40)
    other_item = generate_words(2, 40)
    long_item = generate_words(3, 400)
    # Apply synthetic edits by replacing every fourth word.
    edited, other_edited = (
        ["other" if i % 4 == 3 else word for i, word in enumerate(words)]
        for words in (item, other_item)
    )
    texts = [
        *[embed_in_filler(edited)] * 2000,
        *[embed_in_filler(other_edited, i) for i in range(100)],
        *[f"{i} {embed_in_filler(long_item[100:125])}" for i in range(100)],
        *[embed_in_filler(item[:12])] * 100,
    ]
    benchmark_df = spark.createDataFrame(
        enumerate(map(" ".join, (item, other_item, long_item))), ITEM_SCHEMA
    )
    result_df = with_contamination(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert {
        tuple(row) for row in result_df.groupBy("item_id", "score").count().collect()
    } == {
        (0, 51 / 80, 2000),
        (1, 51 / 80, 100),
        (2, 25 / 400, 100),
        (None, 0, 100),
    }


def test_rows_with_duplicate_or_null_ids_are_scored_independently(spark):
    leaked_text = embed_in_filler(generate_words(1, 20))
    clean_text = text(5, 60)
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (1, clean_text),
        (None, leaked_text),
        (None, clean_text),
        (None, None),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"text_hash": lit("own"), "score": lit("own")}
    )
    benchmark_df = spark.createDataFrame([(None, text(1, 20))] * 2, ITEM_SCHEMA)
    expected = [(1, clean_text), (None, clean_text), (None, None)]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark_df)) == [
        (*row, "own", "own") for row in expected
    ]
    assert (
        collect_sorted_rows(with_contamination(docs, benchmark_df.limit(0)), "score")
        == [(0.0,)] * 6
    )
