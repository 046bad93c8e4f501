import numpy as np
import pyarrow as pa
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
from yardbook.llm.arrays import mix64, spread
from yardbook.llm.compact_windows import (
    compute_pairwise_jaccard,
    build_compact_windows,
    compute_aligned_jaccard,
)
from yardbook.llm.repeated_passages import remove_repeated_passages
from yardbook.llm.words import split_words


def pad_with_unique_words(seed, words, prefix_length=70):
    """Surround the words with unique filler so that a duplicate match cannot extend past them."""
    return f"{text(1000 + seed, prefix_length)} ({seed} {' '.join(words)} {seed}) {text(2000 + seed, 70)}"


def changed(words, *positions):
    """Return a copy of the words with synthetic edits at the given positions."""
    return [f"changed{i}" if i in positions else word for i, word in enumerate(words)]


def find_copies_brute_force(texts, min_shared_hashes):
    """Flag texts with a window that matches an earlier text on Jaccard and shared MinHash count."""
    seen_windows, has_duplicate, salts = [], [], mix64(np.arange(1, 7))[:, None]
    for content in texts:
        _, shingles = split_words(pa.array([content])).shingles(5)
        windows = [shingles[i : i + 46] for i in range(len(shingles) - 45)]
        hashed_windows = [
            (set(w), ((w ^ salts) * (salts | 1)).min(axis=1)) for w in windows
        ]
        has_duplicate.append(
            any(
                len(a & b) / len(a | b) >= 0.8
                and sum(minhash_a == minhash_b) >= min_shared_hashes
                for a, minhash_a in hashed_windows
                for b, minhash_b in seen_windows
            )
        )
        seen_windows += hashed_windows
    return has_duplicate


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(1, 9), max_size=30), max_size=4), st.integers(1, 6)
)
def test_each_window_maps_to_one_compact_window_with_its_min_hash(texts, width):
    hashes = mix64(np.array(sum(texts, []), int))
    doc_indices, positions = spread(np.array(list(map(len, texts)), int))
    actual = sorted(
        (start, hashes[min_index], start <= min_index < start + width)
        for min_index, first, stop in zip(
            *build_compact_windows(hashes, positions, width)
        )
        for start in range(first, stop)
    )
    starts = [
        i
        for i in range(len(hashes) - width + 1)
        if doc_indices[i] == doc_indices[i + width - 1]
    ]
    assert actual == [(i, hashes[i : i + width].min(), True) for i in starts]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=5, max_size=30)
)
def test_aligned_jaccard_matches_set_based_reference(pairs):
    left, right = np.array(pairs).T
    windows = [
        (set(left[i : i + 5]), set(right[i : i + 5])) for i in range(len(pairs) - 4)
    ]
    expected = [len(a & b) / len(a | b) for a, b in windows]
    assert compute_aligned_jaccard(left, right, 5) == pytest.approx(expected)


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 6), min_size=5, max_size=20)] * 2)
def test_pairwise_jaccard_matches_set_based_reference(left, right):
    left_sets, right_sets = (
        [set(s[i : i + 5]) for i in range(len(s) - 4)] for s in (left, right)
    )
    expected = [[len(a & b) / len(a | b) for b in right_sets] for a in left_sets]
    assert (
        compute_pairwise_jaccard(np.array(left), np.array(right), 5).tolist()
        == expected
    )


def test_removes_only_later_occurrences_of_a_passage(spark, either_size):
    passage = generate_words(1, 60)
    long_passage = generate_words(2, 3000)
    edited = [
        "changed" if i % 100 == 60 else word for i, word in enumerate(long_passage)
    ]
    cases = [
        (passage, False),
        (long_passage, False),
        (passage, True),
        ([word.replace("a", "A") for word in passage], True),
        (passage[:50], True),
        (passage[:49], False),
        (["changed" if i % 10 == 0 else word for i, word in enumerate(passage)], False),
        (long_passage[700:1900], True),
        (edited, True),
        *[(passage, True)] * 40,
    ]
    texts = [
        pad_with_unique_words(i, words, 150_000 if i == 2 else 70 + i)
        for i, (words, _) in enumerate(cases)
    ]
    rows_by_id = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
    )
    for doc_id, (words, is_removed) in enumerate(cases):
        row, passage_text = rows_by_id[doc_id], " ".join(words)
        assert [texts[doc_id][start:end] for start, end, _ in row.removed] == [
            passage_text
        ] * is_removed
        assert row.text == (
            texts[doc_id].replace(passage_text, "") if is_removed else texts[doc_id]
        )
        assert row.n_removed_words == len(words) * is_removed
    assert [rows_by_id[doc_id].removed[0].sources for doc_id in (2, 7)] == [[0], [1]]


def test_detects_duplicate_when_earlier_fragments_cover_all_its_shingles(spark):
    passage = generate_words(1, 80)
    fragments = [pad_with_unique_words(i, passage[i : i + 20]) for i in range(61)]
    texts = [
        *fragments,
        pad_with_unique_words(100, passage),
        pad_with_unique_words(101, passage),
    ]
    modified_df = remove_repeated_passages(
        create_documents_df(spark, enumerate(texts))
    ).filter("size(removed) > 0")
    assert collect_sorted_rows(
        modified_df, "doc_id", "n_removed_words", "removed.sources"
    ) == [(62, 80, [[61]])]


def test_detects_near_duplicates_preceded_by_edited_copies_and_excerpts(
    spark, either_size
):
    texts, is_similar, must_remove = [], [], []
    for seed in range(60):
        passage = generate_words(seed, 60)
        earlier_variants = [
            [changed(passage, 20)],
            [passage[i : i + 30] for i in (0, 15, 30)],
            [changed(passage, i) for i in (12, 18, 24, 30)],
        ][seed % 3]
        group_texts = [
            " ".join(words)
            for words in (*earlier_variants, passage, changed(passage, 40))
        ]
        texts += group_texts
        is_similar += find_copies_brute_force(group_texts, 0)
        must_remove += find_copies_brute_force(group_texts, 3)
    rows_by_id = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
    )
    modified_ids = {doc_id for doc_id, row in rows_by_id.items() if row.removed}
    assert len(modified_ids) >= 0.99 * sum(is_similar)
    assert (
        set(np.flatnonzero(must_remove))
        <= modified_ids
        <= set(np.flatnonzero(is_similar))
    )


def test_deduplicates_large_group_preceded_by_edited_copy(spark):
    passage = generate_words(1, 60)
    near_duplicates = [changed(passage, 20 + i % 20) for i in range(500)]
    earlier_variants = [
        changed(passage, 15, 30, 45),
        passage[:40],
        passage[20:],
        passage,
    ]
    texts = [
        pad_with_unique_words(i, words)
        for i, words in enumerate(earlier_variants + near_duplicates)
    ]
    rows_by_id = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, enumerate(texts)))
    )
    assert [rows_by_id[doc_id].n_removed_words for doc_id in range(504)] == [0] * 4 + [
        60
    ] * 500


def test_handles_edge_case_rows(spark):
    text_a, text_b = text(1, 60), text(2, 60)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text_b),
        (50, text_b),
        (60, text_a),
        (None, text_a),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"doc": lit("own"), "removed": lit("old")}
    )
    actual = collect_sorted_rows(
        remove_repeated_passages(docs), "doc_id", "text", "doc"
    )
    assert actual == [(*row, "own") for row in [*rows[:-1], (None, "")]]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
