import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df, text
from tests.support import collect_sorted_rows
from yardbook.llm.repetition import drop_low_quality, with_quality
from yardbook.llm.suffix_array import build_suffix_array

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def count_words_in_repeated_windows(words, window_size):
    windows = [
        tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)
    ]
    window_counts = Counter(windows)
    repeat_starts = [i for i, window in enumerate(windows) if window_counts[window] > 1]
    return len(
        {start + offset for start in repeat_starts for offset in range(window_size)}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(tokens):
    suffix_starts, lcp = build_suffix_array(np.array(tokens, int))
    suffixes = sorted(tokens[i:] for i in range(len(tokens)))
    assert [tokens[i:] for i in suffix_starts] == suffixes
    assert lcp.tolist() == [
        len(commonprefix([*p])) for p in zip(suffixes, [*suffixes[1:], []])
    ]


def test_quality_metrics_match_brute_force(spark):
    passage = text(1, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage,
        f"{passage}\n{text(2, 150_000)}\n{passage}",
    ]
    rows_by_id = collect_by_id(
        with_quality(create_documents_df(spark, enumerate(texts)))
    )
    for doc_id, content in enumerate(texts):
        row, words, lines = (
            rows_by_id[doc_id],
            WORD_PATTERN.findall(content or ""),
            (content or "").split("\n"),
        )
        non_blank_lines = [line for line in lines if WORD_PATTERN.search(line)]
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert row.n_symbols == len(re.findall("[#*$%&|<>]", content or ""))
        assert row.n_dup_lines == len(non_blank_lines) - len(set(non_blank_lines))
        assert row.n_repeat_words == count_words_in_repeated_windows(words, 3)
        assert row.n_covered_words == count_words_in_repeated_windows(words, 15)
        assert not count_words_in_repeated_windows(words, row.longest_repeat + 1)
        assert not row.longest_repeat or count_words_in_repeated_windows(
            words, row.longest_repeat
        )
    assert [content[start:end] for start, end in row.repeat_spans] == [passage, passage]


def test_each_rule_rejects_just_past_its_threshold(spark):
    def build_repetitive_text(repeat_length, filler_length):
        return f"{text(1, repeat_length)} {text(2, filler_length)} {text(1, repeat_length)}"

    cases = {
        text(1, 49): (True, False),
        text(1, 50): (False, True),
        build_repetitive_text(14, 28): (False, True),
        build_repetitive_text(14, 27): (True, False),
        build_repetitive_text(15, 70): (False, True),
        build_repetitive_text(15, 69): (False, False),
        build_repetitive_text(200, 2000): (False, True),
        build_repetitive_text(201, 2000): (False, False),
    }
    rows = with_quality(create_documents_df(spark, enumerate(cases))).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == cases


def test_filtering_preserves_duplicate_rows_and_conflicting_columns(spark):
    valid_text = text(1, 60)
    docs = create_documents_df(
        spark, [(None, valid_text), (None, valid_text), (3, None)]
    ).withColumn("KEPT", lit("no"))
    assert collect_sorted_rows(drop_low_quality(docs)) == [(None, valid_text, "no")] * 2
    assert collect_sorted_rows(with_quality(docs), "kept") == [
        (False,),
        (True,),
        (True,),
    ]
    assert with_quality(docs.limit(0)).count() == 0
