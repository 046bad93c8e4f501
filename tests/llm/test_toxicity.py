"""The toxic terms in these tests are synthetic nonsense words."""

import math
import random
import zlib

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents_df, text
from tests.support import collect_sorted_rows
from yardbook.llm.toxicity import document_toxicity, fit_toxicity, with_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"
TOXIC_STEMS = ["grumx", "skrel", "thwack", "blorch"]
LABELS = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]


def make_document(doc_id):
    """Generate a document. Every fourth one includes a toxic stem with a random suffix."""
    rng = random.Random(doc_id)
    sentences = [f"{text(doc_id * 100 + n, 9)}." for n in range(rng.randint(2, 20))]
    if doc_id % 4 == 0:
        toxic_sentence = f"{rng.choice(TOXIC_STEMS)}{text(doc_id, 4)}!"
        sentences.insert(rng.randrange(len(sentences)), toxic_sentence)
    return " ".join(sentences)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(
        spark, ((doc_id, make_document(doc_id)) for doc_id in range(600))
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels_df = spark.createDataFrame(
        [*LABELS, *LABELS[:9], (None, 1), (1, None), (9999, 1)], LABEL_SCHEMA
    )
    return fit_toxicity(
        corpus.union(create_documents_df(spark, [(0, None), (None, "a")])), labels_df
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, corpus, tmp_path):
    flipped_labels = [(doc_id, toxic ^ is_held_out(doc_id)) for doc_id, toxic in LABELS]
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(flipped_labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    actual = collect_sorted_rows(
        document_toxicity(spark, str(tmp_path)), "doc_id", "held_out", "predicted"
    )
    assert actual == [(doc_id, is_held_out(doc_id), toxic) for doc_id, toxic in LABELS]


def test_locates_toxic_sentence_in_long_text(spark, model):
    padding = "\n".join(make_document(doc_id) for doc_id in range(1001, 3000, 4))
    texts = [f"{padding} Änä SKRELxy, la 2.5 la? {padding}", padding]
    actual = collect_by_id(
        with_toxicity(create_documents_df(spark, enumerate(texts)), model)
    )
    toxic_sentences = [texts[0][start:end] for start, end, _ in actual[0].offending]
    assert toxic_sentences == ["Änä SKRELxy, la 2.5 la"]
    assert actual[0].score > 0.9 and actual[1].score < 0.1


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    weak_model = type(model)(model.cues, model.weights / 10, bias=-2.0)
    (row,) = with_toxicity(
        create_documents_df(spark, [(0, make_document(0))]), weak_model, min_score=0
    ).collect()
    assert row.score == pytest.approx(
        1 - math.prod(1 - span.score for span in row.offending)
    )


def test_learns_rare_toxic_stem_from_varied_suffixes(spark, corpus):
    rare_docs = [
        (1000 + n, f"Vrunk{n}a {text(n, 8)}. Vrunk{n}o {text(n + 9, 8)}.")
        for n in range(4)
    ]
    labels_df = spark.createDataFrame(
        [*LABELS, *((doc_id, 1) for doc_id, _ in rare_docs)], LABEL_SCHEMA
    )
    fitted_model = fit_toxicity(
        corpus.union(create_documents_df(spark, rare_docs)), labels_df
    )
    texts = [f"{make_document(1)} Vrunkish {text(99, 8)}.", make_document(1)]
    actual = collect_by_id(
        with_toxicity(create_documents_df(spark, enumerate(texts)), fitted_model)
    )
    assert actual[0].score > 0.7 and actual[1].score < 0.1


def test_edge_case_texts_score_near_zero(spark, model):
    docs_df = create_documents_df(
        spark, [(None, content) for content in EDGE_CASE_TEXTS * 2]
    )
    scored_df = with_toxicity(docs_df.withColumn("score", lit("old")), model)
    scores = [row.score for row in scored_df.collect()]
    assert scores == pytest.approx([0] * 2 * len(EDGE_CASE_TEXTS), abs=0.01)


def test_model_fitted_without_labels_flags_no_documents(spark, corpus):
    empty_model = fit_toxicity(corpus, spark.createDataFrame([], LABEL_SCHEMA))
    assert with_toxicity(corpus, empty_model).filter("score > 0.01").count() == 0
    assert with_toxicity(corpus.limit(0), empty_model).count() == 0
