"""Readers for the text tables in a data directory, and deterministic sampling for model fitting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

_HASH_RANGE = 2**62


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark items that must be excluded from the corpus: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for some documents: ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def bounded_sample(df: DataFrame, size: int, *key_cols: Column | str) -> DataFrame:
    """Sample the ``size`` rows with the lowest hashes of ``key_cols``, regardless of partitioning.

    Rows are prefiltered by a hash threshold, so only about twice that many are shuffled.
    """
    row_hash = pmod(xxhash64(*key_cols), lit(_HASH_RANGE))
    fraction = min((2 * size + 100) / max(df.count(), 1), 1.0)
    return (
        df.filter(row_hash < int(fraction * _HASH_RANGE)).orderBy(row_hash).limit(size)
    )
