"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

A document is toxic if any of its sentences is, so its probability is the noisy-OR of the sentence
probabilities. Each sentence is scored by a logistic model over binary features (``cues``): words
and word prefixes that a Spark job selects for their association with toxic documents. Scoring
takes a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    greatest,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
)

from yardbook.llm.descent import Adam, sigmoid
from yardbook.llm.tables import bounded_sample, read_documents, read_labels
from yardbook.llm.tasks import (
    Columns,
    to_list_array,
    map_batches,
    slice_batches,
    with_computed_columns,
)
from yardbook.llm.words import Words, is_whitespace, split_terms
from yardbook.operators.joins import lookup_join
from yardbook.workspace import checkpoint_with_metrics

THRESHOLD = 0.7
SAMPLE_DOCS = 20_000
SAMPLE_FEATURE_HITS = 1_000_000
MAX_FEATURES = 20_000

_PREFIX_BYTES = range(4, 13)

# A feature must be this many times more frequent in toxic documents and pass a G-test.
_MIN_LIFT = 3.0
_MIN_G_STATISTIC = 15.0
# Far fewer prefixes occur with multiple suffixes in one document, so they use a lower threshold.
_MIN_VARIED_G_STATISTIC = 8.0

_TRAINING_STEPS = 300
_L2_PENALTY = 1e-4
_HASH_SLOTS = 1 << 20

_COUNT_COLUMNS = ("toxic", "clean", "varied_toxic", "varied_clean")
_SCORE_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes, their weights, and the bias (the logit when no feature matches)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


class _SentenceFeatures(NamedTuple):
    """The index of each sentence's first word, and the distinct (sentence, feature) hits."""

    firsts: np.ndarray
    hit_sentences: np.ndarray
    hit_cues: np.ndarray


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding a third out of training based on the CRC32 of ``doc_id``."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "offending",
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, min_score: float = 0.5
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``offending`` sentences for each ``text``.

    Offending sentences score at least ``min_score`` and have ``start`` and ``end`` offsets in code
    points. Existing columns with these names are replaced. Null or empty text scores 0. Rows are
    scored independently, so duplicates get equal scores and empty input gives empty output.
    """
    score_fn = partial(_score, model, min_score)
    return with_computed_columns(
        docs, [col("text").cast("string")], _SCORE_SCHEMA, score_fn
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = SAMPLE_DOCS,
    sample_feature_hits: int = SAMPLE_FEATURE_HITS,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Train a model on the ``docs`` that ``labels`` marks as ``toxic`` (1) or clean (0).

    Uses at most ``sample_docs`` labelled documents. The final step collects their feature hits to
    the driver, downsampling documents to stay within roughly ``sample_feature_hits`` hits.
    Null ids and labels are dropped, texts are deduplicated, and a text is toxic if any of its
    labels is. If either class is missing, the model has no features and scores every text near 0.
    """
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    labels = labels.agg((F.max("toxic").cast("int") > 0).alias("toxic"))
    labelled_docs = lookup_join(
        docs.select("doc_id", col("text").cast("string")),
        bounded_sample(labels, sample_docs, "doc_id"),
        ["doc_id"],
    )
    sample, class_counts = checkpoint_with_metrics(
        labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic")),
        toxic=count_if("toxic"),
        clean=count_if(~col("toxic")),
    )
    if not (class_counts["toxic"] and class_counts["clean"]):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), bias=-30.0)

    cues = _select_features(
        sample, class_counts["toxic"], class_counts["clean"], max_features
    )
    schema = "sentences int, hits array<struct<sentence: int, cue: int>>"
    bags = with_computed_columns(
        sample, [col("text")], schema, partial(_build_sentence_bags, cues)
    )
    bags = bags.filter("sentences > 0").withColumn("lot", xxhash64("text")).drop("text")
    bags, metrics = checkpoint_with_metrics(bags, hits=F.sum(size("hits")))
    is_sampled = pmod("lot", lit(metrics["hits"] or 1)) < sample_feature_hits
    return _fit_noisy_or(cues, bags.filter(is_sampled).toArrow().sort_by("lot"))


def _select_features(
    sample: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features most associated with toxicity, using a G-test.

    Each feature is tested on its presence in a document, and on its presence in multiple distinct
    words of a document. Passing either test is enough. The second catches rare insults and those
    that share a prefix with harmless words.
    """
    schema = ", ".join(["cue bigint", *(f"{name} int" for name in _COUNT_COLUMNS)])
    counts = (
        map_batches(sample, schema, _count_features)
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )

    def x_log_x(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    def log_likelihood(count: Column, total: int) -> Column:
        return x_log_x(count) + x_log_x(total - count) - x_log_x(lit(total))

    def g_statistic(toxic_freq: Column, clean_freq: Column) -> Column:
        per_class_ll = log_likelihood(toxic_freq, n_toxic) + log_likelihood(
            clean_freq, n_clean
        )
        statistic = 2 * (
            per_class_ll - log_likelihood(toxic_freq + clean_freq, n_toxic + n_clean)
        )
        return when(toxic_freq / n_toxic >= _MIN_LIFT * clean_freq / n_clean, statistic)

    score = greatest(
        g_statistic(col("toxic"), col("clean")) / _MIN_G_STATISTIC,
        g_statistic(col("varied_toxic"), col("varied_clean")) / _MIN_VARIED_G_STATISTIC,
    )
    top_features = (
        counts.filter(score >= 1).orderBy(score.desc(), "cue").limit(max_features)
    )
    return np.sort(top_features.toArrow()["cue"].to_numpy().view(np.uint64))


def _fit_noisy_or(cues: np.ndarray, bags: pa.Table) -> ToxicityModel:
    """Fit the noisy-OR model by maximising the likelihood of the document labels.

    A document is clean with probability ``exp(-hazard)``, where ``hazard`` is the sum of
    ``softplus(logit)`` over its sentences. Sentences with no features share the same logit, so
    only their count is needed.
    """
    is_toxic = bags["toxic"].to_numpy()
    hits = bags["hits"].combine_chunks()
    sentence_idx, hit_features = (
        field.to_numpy() for field in hits.flatten().flatten()
    )
    keys = hits.value_parent_indices().to_numpy() << 32 | sentence_idx
    keys, hit_sentences = np.unique(keys, return_inverse=True)
    doc_idx = keys >> 32
    n_featureless = bags["sentences"].to_numpy() - np.bincount(
        doc_idx, minlength=len(bags)
    )

    weights = np.zeros(len(cues))
    bias = np.array([-6.0])
    optimiser = Adam([weights, bias], rate=0.1)
    for _ in range(_TRAINING_STEPS):
        logits = bias + np.bincount(hit_sentences, weights[hit_features], len(doc_idx))
        hazard = n_featureless * np.logaddexp(0, bias)
        hazard += np.bincount(doc_idx, np.logaddexp(0, logits), len(bags))
        grad_hazard = np.where(is_toxic, -1 / np.expm1(np.clip(hazard, 1e-9, 50)), 1.0)
        grad_logits = grad_hazard[doc_idx] * sigmoid(logits)
        grad_weights = np.bincount(hit_features, grad_logits[hit_sentences], len(cues))
        grad_bias = grad_logits.sum() + sigmoid(bias) * (grad_hazard @ n_featureless)
        optimiser.step(
            [grad_weights + _L2_PENALTY * weights, grad_bias + _L2_PENALTY * bias]
        )
    return ToxicityModel(cues, weights, float(bias[0]))


def _hash_features(terms: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, hashes) for whole words, then for each prefix length."""
    yield np.arange(len(terms)), terms.hashes
    yield from terms.beginnings(_PREFIX_BYTES)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each feature's toxic and clean document frequencies per batch slice.

    The ``varied_*`` columns count documents where the feature occurs in multiple distinct words.
    """
    for batch in slice_batches(batches):
        terms = split_terms(batch["text"])
        word_idx, hashes = map(np.concatenate, zip(*_hash_features(terms)))
        encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
        keys = terms.owners[word_idx] << 32 | encoded.indices.to_numpy()

        # Deduplicate words within each document using the whole-word features, which come first.
        is_first = np.zeros(len(terms), bool)
        is_first[np.unique(keys[: len(terms)], return_index=True)[1]] = True
        keys, n_forms = np.unique(keys[is_first[word_idx]], return_counts=True)

        features, n_features = keys & 0xFFFFFFFF, len(encoded.dictionary)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[keys >> 32]
        is_varied = n_forms > 1
        masks = is_toxic, ~is_toxic, is_varied & is_toxic, is_varied & ~is_toxic
        counts = (np.bincount(features[mask], minlength=n_features) for mask in masks)
        yield {"cue": encoded.dictionary} | dict(zip(_COUNT_COLUMNS, counts))


def _extract_sentence_features(cues: np.ndarray, terms: Words) -> _SentenceFeatures:
    """Split the texts into sentences and find the distinct features in each.

    A sentence ends at a newline, or at ``.``, ``!`` or ``?`` followed by whitespace.
    """
    data = terms.data
    is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    ends = np.flatnonzero(
        (data == ord("\n")) | (is_terminator & np.roll(is_whitespace(data), -1))
    )
    is_sentence_start = np.zeros(len(terms) + 1, bool)
    is_sentence_start[np.r_[0, np.searchsorted(terms.starts, ends)]] = True
    first_words = np.flatnonzero(is_sentence_start[:-1])

    is_slot_used = np.zeros(_HASH_SLOTS, bool)
    is_slot_used[cues.view(np.int64) & (_HASH_SLOTS - 1)] = True
    hits = []
    for word_idx, hashes in _hash_features(terms):
        candidates = np.flatnonzero(
            is_slot_used[hashes.view(np.int64) & (_HASH_SLOTS - 1)]
        )
        feature_idx = np.minimum(
            np.searchsorted(cues, hashes[candidates]), len(cues) - 1
        )
        sentence_idx = np.searchsorted(first_words, word_idx[candidates], "right") - 1
        hits.append(
            (sentence_idx << 32 | feature_idx)[cues[feature_idx] == hashes[candidates]]
        )
    hits = np.unique(np.concatenate(hits))
    return _SentenceFeatures(first_words, hits >> 32, hits & 0xFFFFFFFF)


def _build_sentence_bags(cues: np.ndarray, texts: pa.Array) -> Columns:
    terms = split_terms(texts)
    first_words, hit_sentences, hit_features = _extract_sentence_features(cues, terms)
    doc_idx = terms.owners[first_words]
    hit_counts = np.bincount(doc_idx[hit_sentences], minlength=len(texts))
    return {
        "sentences": np.bincount(doc_idx, minlength=len(texts)),
        "hits": to_list_array(
            hit_counts, {"sentence": hit_sentences, "cue": hit_features}
        ),
    }


def _score(model: ToxicityModel, min_score: float, texts: pa.Array) -> Columns:
    terms = split_terms(texts)
    first_words, hit_sentences, hit_features = _extract_sentence_features(
        model.cues, terms
    )
    logits = model.bias + np.bincount(
        hit_sentences, model.weights[hit_features], len(first_words)
    )
    doc_idx = terms.owners[first_words]
    probabilities = sigmoid(logits)
    hazard = np.bincount(doc_idx, np.logaddexp(0, logits), len(texts))

    offending = np.flatnonzero(probabilities >= min_score)
    spans = terms.spans(
        first_words[offending], np.r_[first_words, len(terms)][offending + 1] - 1
    )
    counts = np.bincount(doc_idx[offending], minlength=len(texts))
    return {
        "score": np.abs(np.expm1(-hazard.astype(float))),
        "offending": to_list_array(counts, spans | {"score": probabilities[offending]}),
    }
