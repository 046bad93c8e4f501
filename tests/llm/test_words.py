import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS
from yardbook.llm.tables import bounded_sample
from yardbook.llm.tasks import SLICE_BYTES, slice_bounds
from yardbook.llm.words import split_terms, split_words


def extract_word_strings(texts, words):
    indices = np.arange(len(words))
    spans = words.spans(indices, indices)
    return [
        texts[i][start:end]
        for i, start, end in zip(words.owners, spans["start"], spans["end"])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_TEXTS[:8]) | st.text("aab é😀\n", max_size=40),
        max_size=6,
    )
)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    flattened = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert extract_word_strings(texts, words) == flattened
    assert words.spaced().to_pylist() == [f"{word} ".encode() for word in flattened]
    assert (
        len(set(flattened))
        == len(set(words.hashes))
        == len(set(zip(flattened, words.hashes)))
    )


def test_split_terms_drops_punctuation_and_splits_chinese_characters():
    texts = ["«Élan», she said—twice: 漢字。x2", None]
    assert (
        extract_word_strings(texts, split_terms(pa.array(texts)))
        == "Élan she said twice 漢 字 x2".split()
    )


def test_slice_bounds_limit_size_without_splitting_texts():
    sizes = [SLICE_BYTES // 2, SLICE_BYTES // 2, 3 * SLICE_BYTES, 1, 0]
    texts = pa.array(["x" * size for size in sizes] + [None])
    assert list(slice_bounds(texts)) == [(0, 2), (2, 3), (3, 6)]


def test_bounded_sample_is_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(5000, numPartitions=n), 20, "id") for n in (1, 7)
    )
    assert len(single_partition_sample.collect()) == 20
    assert single_partition_sample.collect() == multi_partition_sample.collect()
