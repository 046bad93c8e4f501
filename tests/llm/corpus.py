"""Synthetic documents for testing the text operators."""

import random

import pyarrow as pa

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu än éo ñu".split()

_DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


def generate_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random synthetic words with few duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def text(seed: int, word_count: int) -> str:
    return " ".join(generate_words(seed, word_count))


def create_documents_df(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(_DOCUMENT_SCHEMA.names, row)) for row in rows], _DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "no break wide\x1cseparator\x85next \x00 nul",
    "İstanbul ÉCOLE straße 😀 漢字かな é ΣΊΣΥΦΟΣ",
    "a\na\n\n \n \nb #*$ %&|<>\r\nb #*$ %&|<>\na",
    "la " * 300,
    "x" * 30_000,
]
