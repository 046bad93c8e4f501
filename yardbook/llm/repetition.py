"""Quality filters that reject short or repetitive documents.

Each document is evaluated using a suffix array over its own words, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from yardbook.llm.arrays import count_interval_coverage
from yardbook.llm.suffix_array import find_maximal_repeats
from yardbook.llm.tables import read_documents
from yardbook.llm.tasks import Columns, to_list_array, with_computed_columns
from yardbook.llm.words import Words, as_binary, split_words

_SYMBOLS = b"#*$%&|<>"
_BASE_WINDOW_WORDS = 3

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, n_covered_words bigint, longest_repeat bigint,
    repeat_spans array<struct<start: int, end: int>>
"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet. All bounds are inclusive."""

    min_words: int = 50
    # Maximum percentage of words inside three-word windows that occur more than once.
    max_window_percent: int = 50
    # Shorter repeats tend to be common phrases, or a heading repeated in the page footer.
    min_repeat_words: int = 15
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return with_quality(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def with_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and flags for each full ``text``, splitting words on ASCII whitespace.

    Adds or replaces the following columns:

    - ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points and symbols.
    - ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts the words in repeats of three words or more.
    - ``n_covered_words`` and ``repeat_spans`` (code points, end exclusive) are the union of the
      repeats of at least ``min_repeat_words``. ``longest_repeat`` is measured in words.
    - ``base_failed`` is true if there are too few words or ``n_repeat_words`` is too high.
    - ``kept`` is true if the base checks pass and both the covered fraction and the longest
      repeat are within their thresholds.

    A null or empty text gets zero for every metric and is rejected. Rows are evaluated
    independently, so duplicate rows get the same result and empty input yields empty output.
    """
    metrics_fn = partial(_compute_metrics, rules.min_repeat_words)
    docs_with_metrics = with_computed_columns(
        docs, [col("text").cast("string")], _METRICS_SCHEMA, metrics_fn
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * n_words
    )
    is_repetitive = (col("n_covered_words") > rules.max_covered_fraction * n_words) | (
        col("longest_repeat") > rules.max_repeat_words
    )
    return docs_with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``with_quality``, with their original columns unchanged."""
    flagged_docs = with_quality(docs.select("text", struct("*").alias("row")), rules)
    return flagged_docs.filter("kept").select("row.*")


def _compute_metrics(min_repeat_words: int, texts: pa.Array) -> Columns:
    words = split_words(texts)
    spaced_words = words.spaced()
    starts, lengths = find_maximal_repeats(
        _factorize_per_text(spaced_words, words.owners)
    )
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[starts], lengths)

    def build_coverage_mask(min_length: int) -> np.ndarray:
        is_long = lengths >= min_length
        return (
            count_interval_coverage(
                starts[is_long], starts[is_long] + lengths[is_long], len(words)
            )
            > 0
        )

    is_covered = build_coverage_mask(min_repeat_words)
    symbol_offsets = np.flatnonzero(
        np.logical_or.reduce([words.data == byte for byte in _SYMBOLS])
    )
    return {
        "n_words": words.counts,
        "word_chars": words.totals(
            pc.utf8_length(spaced_words.view(pa.large_string())).to_numpy() - 1
        ),
        "n_symbols": np.diff(np.searchsorted(symbol_offsets, words.text_starts)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": words.totals(build_coverage_mask(_BASE_WINDOW_WORDS)),
        "n_covered_words": words.totals(is_covered),
        "longest_repeat": longest_repeat,
        "repeat_spans": _build_covered_spans(words, is_covered),
    }


def _factorize_per_text(values: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    """Encode values as integers, with one code per distinct (text, value) pair."""
    return text_indices * len(values) + values.dictionary_encode().indices.to_numpy()


def _count_duplicate_lines(words: Words) -> np.ndarray:
    offsets = np.r_[0, np.flatnonzero(words.data == ord("\n")) + 1]
    text_indices = np.searchsorted(words.text_starts, offsets[:-1], "right") - 1
    is_duplicate = np.diff(np.searchsorted(words.starts, offsets)) > 0
    _, first_indices = np.unique(
        _factorize_per_text(as_binary(words.data, offsets), text_indices),
        return_index=True,
    )
    is_duplicate[first_indices] = False
    return np.bincount(text_indices[is_duplicate], minlength=len(words.counts))


def _build_covered_spans(words: Words, is_covered: np.ndarray) -> pa.ListArray:
    positions = np.flatnonzero(is_covered)
    gapped_positions = positions + words.owners[positions]
    first_words = positions[np.diff(gapped_positions, prepend=-2) != 1]
    last_words = positions[np.diff(gapped_positions, append=-2) != 1]
    span_counts = np.bincount(words.owners[first_words], minlength=len(words.counts))
    return to_list_array(span_counts, words.spans(first_words, last_words))
