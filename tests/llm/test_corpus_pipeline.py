from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def data_folder(spark, folder, rows, **extra_cols):
    rows = [(doc_id, content, None, None, None) for doc_id, content in rows]
    docs = (
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2).withColumns(extra_cols)
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, text(99, 30))], "item_id bigint, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address is synthetic.
    pii_text = f"{text(4, 60)} jo@mail.example.com"
    rows = [(1, text(1, 3000)), (1, text(1, 3000)), (2, f"{text(1, 3000)} more")]
    rows += [(3, f"{text(3, 60)} {text(99, 30)}"), (4, pii_text), (None, text(5, 60))]
    rows += enumerate(EDGE_CASE_TEXTS, start=10)
    extra_cols = dict.fromkeys(
        ["kept", "fingerprint", "row", "others", "n_replaced"], lit("own")
    )
    result_df = corpus_pipeline.run(
        spark, data_folder(spark, tmp_path, rows, **extra_cols)
    )

    rows_by_id = collect_by_id(result_df)
    assert result_df.count() == 3 and set(rows_by_id) == {1, 4, None}
    assert result_df.columns[:10] == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *extra_cols,
    ]
    assert rows_by_id[1].text == text(1, 3000)
    assert (
        rows_by_id[4].text.startswith(text(4, 60))
        and "jo@mail" not in rows_by_id[4].text
    )
    for row in rows_by_id.values():
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        assert row.round_trips and {row[name] for name in extra_cols} == {"own"}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, data_folder(spark, tmp_path, [])).count() == 0
