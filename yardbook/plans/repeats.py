"""Audits of duplicate (tournament, player) keys in the raw results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, size, split

from yardbook.catalog import job
from yardbook.operators.joins import lookup_join
from yardbook.operators.keys import (
    compare_duplicates,
    count_rows_per_key,
    measure_uniqueness,
    repeated_keys,
)
from yardbook.operators.ordering import top_n_rows
from yardbook.rules import RESULT_KEY
from yardbook.sources.layout import FILLER_COLUMNS
from yardbook.sources.tables import read_results


@job
def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of the (tournament, player) key in the raw results."""
    return measure_uniqueness(read_results(spark, data_dir), RESULT_KEY)


@job
def most_repeated_keys(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the (tournament, player) keys with the most rows."""
    counts_df = count_rows_per_key(read_results(spark, data_dir), RESULT_KEY)
    top_keys_df = top_n_rows(counts_df, [desc("copies"), *RESULT_KEY], count)
    return top_keys_df.withColumnRenamed("copies", "row_count")


@job
def most_repeated_rows(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the full rows of the most duplicated keys for side-by-side comparison."""
    top_keys_df = most_repeated_keys(spark, data_dir, count)
    return lookup_join(
        read_results(spark, data_dir).drop(*FILLER_COLUMNS), top_keys_df, RESULT_KEY
    )


@job
def repeated_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicates dropped by cleaning, with columns that may identify the correct row."""
    results_df = read_results(spark, data_dir)
    return lookup_join(
        results_df, repeated_keys(results_df, RESULT_KEY), RESULT_KEY
    ).select(
        *RESULT_KEY,
        "copies",
        "season",
        "player",
        "made_cut",
        "no_cut",
        "finish",
        "sg_total"
    )


@job
def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which duplicate keys have identical rows and which columns conflict in the rest."""
    return compare_duplicates(read_results(spark, data_dir), RESULT_KEY)


@job
def repeat_conflict_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicting duplicate keys per column to find columns that may help resolve them."""
    conflicts_df = repeated_key_conflicts(spark, data_dir).filter(col("versions") > 1)
    columns = split("differing_columns", ",")
    return (
        conflicts_df.select(
            explode(columns).alias("column_name"), size(columns).alias("columns")
        )
        .groupBy("column_name")
        .agg(
            F.count("*").alias("conflicting_pairs"),
            count_if(col("columns") == 1).alias("sole_conflicts"),
        )
    )
