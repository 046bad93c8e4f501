"""Prepare training tokens from raw documents: filter, deduplicate, decontaminate, mask, tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is
checkpointed as Parquet on the cluster's shared storage and read back as the next stage's input, so
losing an executor recomputes at most one stage. Every stage except the last preserves its input
columns, including any extra ones, and empty input produces empty output at every stage.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from yardbook.llm import (
    decontamination,
    repetition,
    sentence_pieces,
    simhash,
    surrogates,
)
from yardbook.llm.tables import read_benchmark, read_documents
from yardbook.session import build_session
from yardbook.workspace import create_unique_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, including those with null or empty text."""
    return repetition.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near duplicates, choosing the lowest ID (nulls last)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Rows with null text are kept."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def disguise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``. Null text stays null."""
    other_cols = struct("*").withField("text", lit(None).cast("string")).alias("others")
    session_key = surrogates.get_session_key(spark)
    masked_df = surrogates.replace_personal_data(
        docs.select("text", other_cols), session_key
    )
    text_length = length("text").cast("bigint")
    row_struct = (
        col("others").withField("text", col("text")).withField("n_chars", text_length)
    )
    return masked_df.select(row_struct.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids``, ``n_tokens`` and ``round_trips``. Null text has no tokens."""
    return sentence_pieces.encode(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", disguise_personal_data),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage on the documents in ``sf_dir`` and return the final checkpointed output."""
    docs = read_documents(spark, sf_dir)
    checkpoint_dir = create_unique_folder(spark, "corpus")
    for stage_name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{checkpoint_dir}/{stage_name}")
        docs = spark.read.schema(stage_df.schema).parquet(
            f"{checkpoint_dir}/{stage_name}"
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_folder", help="a new folder for the tokenised documents"
    )
    args = parser.parse_args()
    run(build_session(), args.data_folder).write.parquet(args.output_folder)


if __name__ == "__main__":
    main()
