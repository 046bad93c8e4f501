"""Data profiling for the results: column profiles, summary statistics and measure correlations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, regr_count, struct, when

from yardbook.catalog import job
from yardbook.functions.measures import correlation
from yardbook.functions.parsing import finish_position
from yardbook.operators.ordering import top_n_rows, nulls_last
from yardbook.operators.profiling import describe, profile_columns
from yardbook.plans.cleaning import clean_results
from yardbook.rules import SG_MEASURES
from yardbook.sources.tables import read_results


@job
def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw results: row and column counts, data types and missing values."""
    return profile_columns(read_results(spark, data_dir))


@job
def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each non-id numeric column."""
    results_df = read_results(spark, data_dir)
    return describe(
        results_df,
        [name for name, dtype in results_df.dtypes if dtype in ("int", "double")],
    )


@job
def pos_finish_pairs(spark: SparkSession, data_dir: str, count: int = 30) -> DataFrame:
    """Return the first distinct pairs of source position and finish text in ascending order."""
    pairs_df = read_results(spark, data_dir).select("pos", "finish").distinct()
    return top_n_rows(pairs_df, nulls_last(*pairs_df.columns), count)


def audit_finishes(results_df: DataFrame) -> DataFrame:
    """Parse each distinct finish text and count rows where ``pos`` is null, matches or differs."""
    source_pos = col("pos")
    parsed_pos = col("finish_position")
    checks = {
        "pos_missing": source_pos.isNull(),
        "pos_agrees": source_pos == parsed_pos,
        "pos_differs": source_pos.isNotNull() & ~source_pos.eqNullSafe(parsed_pos),
    }
    return (
        results_df.groupBy("finish", "pos")
        .count()
        .withColumn("finish_position", finish_position(col("finish")))
        .groupBy("finish", "finish_position")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in checks.items()
            ),
        )
    )


@job
def finish_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each finish text is parsed and how often the source position differs."""
    return audit_finishes(read_results(spark, data_dir))


def correlate_measures(cleaned_df: DataFrame) -> DataFrame:
    """Compute pairwise SG correlations per season over rows where both measures are non-null."""
    measures_a, measures_b = zip(*combinations(sorted(SG_MEASURES), 2))
    pair_structs = [
        struct(lit(pair_idx).alias("pair"), col(a).alias("x"), col(b).alias("y"))
        for pair_idx, (a, b) in enumerate(zip(measures_a, measures_b))
    ]
    return (
        cleaned_df.select("season", inline(array(*pair_structs)))
        .groupBy("season", "pair")
        .agg(
            lit(list(measures_a))[col("pair")].alias("measure_a"),
            lit(list(measures_b))[col("pair")].alias("measure_b"),
            regr_count("x", "y").alias("pair_rows"),
            correlation(col("x"), col("y")).alias("correlation"),
        )
        .drop("pair")
    )


@job
def sg_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the strokes-gained measures correlate with each other and with the total."""
    return correlate_measures(clean_results(spark, data_dir))
