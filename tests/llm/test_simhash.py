import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_words, text
from tests.support import settings, collect_sorted_rows
from yardbook.llm.gray_index import GrayIndex, gray_rank
from yardbook.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash_groups,
)
from yardbook.session import TASK_ROWS


def fingerprint(content):
    words = (content or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints):
    labels = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3 and labels[a] != labels[
            b
        ]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_edit_chain(seed, count):
    """Yield texts that each differ from the previous by one word, chaining near duplicates."""
    words = generate_words(seed, 400)
    rng = random.Random(seed)
    for edit in range(count):
        words[rng.randrange(400)] = f"edit{edit}"
        yield " ".join(words)


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@pytest.mark.parametrize("max_distance", [0, 3, 6])
def test_index_finds_exactly_the_same_bucket_pairs_within_hamming_distance(
    max_distance,
):
    rng = np.random.default_rng(1)
    codes = rng.choice(rng.integers(0, 2**64, 40, np.uint64), 1500)
    for _ in range(3):
        codes ^= np.uint64(1) << rng.integers(0, 64, 1500, np.uint64)
    codes[:20], buckets = codes[0], rng.integers(0, 3, 1500)

    batches = GrayIndex(codes, buckets).close_pairs(max_distance)
    actual = sorted(
        sorted(pair) for left, right in batches for pair in zip(left, right)
    )
    is_close = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    assert (
        actual
        == np.argwhere(np.triu(is_close & (buckets[:, None] == buckets), 1)).tolist()
    )


def test_index_prunes_most_pairs():
    codes = np.random.default_rng(2).integers(0, 2**64, 20_000, np.uint64)
    index = GrayIndex(codes, np.zeros(len(codes), int))
    assert not list(index.close_pairs(3))
    assert index.visits < len(codes) ** 2 / 2 / 5


def test_groups_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_edit_chain(1, 12),
        text(2, 20_000),
        text(3, 60),
        text(3, 60).upper(),
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = list(map(fingerprint, texts))
    labels = reference_connected_components(fingerprints)
    assert collect_sorted_rows(simhash_groups(spark, str(tmp_path))) == [
        (doc_id, f"{code:016x}", label, labels.count(label))
        for doc_id, (code, label) in enumerate(zip(fingerprints, labels))
    ]
    assert len(set(labels)) < len(set(fingerprints))


def test_splitting_skewed_buckets_preserves_connected_components(spark, as_if_huge):
    texts = [f"{text(4, 500)} {text(seed, 3)}" for seed in range(120)] + [
        text(5, 80)
    ] * 60
    with settings(spark, {TASK_ROWS: "25"}):
        groups_df = near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
    expected = reference_connected_components(list(map(fingerprint, texts)))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == list(
        enumerate(expected)
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d = (text(seed, 60) for seed in range(4))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (None, a),
        (2, b),
        (None, c),
        (None, c),
        (7, d),
        (8, None),
    ]
    docs = create_documents_df(spark, rows).withColumns(
        {"fingerprint": lit("own"), "row": lit(0)}
    )
    expected = [(1, a), (2, b), (7, d), (8, None), (None, c)]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, "own", 0) for row in expected
    ]
