"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, text
from tests.support import get_executed_plan, collect_sorted_rows
from yardbook.llm.secret_scan import (
    document_secrets,
    fit_randomness_model,
    generate_labelled_samples,
    with_secrets,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile("[0-9a-f]+"), 0, 32),
]
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByClassName MAX_CONCURRENT_DOWNLOADS
    internationalization usr/local/share/applications text-decoration-color XMLHttpRequestUpload
    annual_report_2021_final Donaudampfschifffahrtsgesellschaft -------------------------
    calculate_average_strokes_gained 2022-10-05-release-notes
""".split()


def find_secrets_by_regex(content):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in pattern.finditer(content or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        generate_labelled_samples(
            create_documents_df(spark, [(1, text(1, 3000)), (None, None)])
        )
    )


def test_pattern_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
    ]
    parts += [
        "AKIA",
        "EXAMPLE0",
        "0123456789abcdef",
        "0123456789abcdef" * 2,
        "passwd=",
        "short",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret: abcdefghij",
        "é password=notverysecret " * 3000,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    for content, row in zip(
        texts, sorted(document_secrets(spark, str(tmp_path)).collect())
    ):
        spans = find_secrets_by_regex(content)
        assert row[1:4] == tuple(
            sum(s.startswith(rule[0]) for s in spans) for rule in RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans


def test_assignment_span_starts_at_keyword_but_detection_uses_value(spark, tmp_path):
    texts = [
        f'😀 Token = "{"0" * 32}"',
        "password: 1234567",
        "apikey=q7ZxK2vJ9wQp4XbT8mHc3RzY",
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(document_secrets(spark, str(tmp_path)).collect())
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (spans, hashlib.sha256(spans.encode()).hexdigest())
        for spans in ("assign:2:43,hex:11:43", "", "assign:0:31")
    ]


def test_distinguishes_random_strings_from_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]
    content = " é ".join(keys + IDENTIFIERS)
    (row,) = with_secrets(create_documents_df(spark, [(1, content)]), model).collect()
    detected = {content[start:end] for _, start, end in row.secrets}
    assert detected <= set(keys)
    assert len(detected) >= 0.95 * len(keys)


def test_scan_handles_edge_cases_without_python_udfs_or_shuffles(spark, model):
    docs = create_documents_df(spark, [(None, "token=notverysecret")] * 2).withColumn(
        "secrets", lit(1)
    )
    scanned_df = with_secrets(docs, model)
    assert collect_sorted_rows(scanned_df, "secrets") == [([("assign", 6, 19)],)] * 2
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(scanned_df))
    assert (
        with_secrets(
            docs.limit(0),
            fit_randomness_model(generate_labelled_samples(docs.limit(0))),
        ).count()
        == 0
    )
