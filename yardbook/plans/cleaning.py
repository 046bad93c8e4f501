"""Data cleaning rules shared by all reports, and audits of the rows they remove."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from yardbook.catalog import job
from yardbook.functions.measures import rounded_mean
from yardbook.functions.parsing import finish_position
from yardbook.operators.keys import drop_duplicated_keys, flag_duplicates
from yardbook.operators.ordering import top_n_rows, nulls_last
from yardbook.rules import FIRST_SEASON, MIN_TOURNAMENTS, PLAYER_SEASON_KEY, RESULT_KEY
from yardbook.sources.layout import FILLER_COLUMNS
from yardbook.sources.tables import read_results


def is_reported_season(first_season: int = FIRST_SEASON) -> Column:
    """Return a filter for the seasons covered by the reports. Null seasons are excluded."""
    return col("season") >= first_season


def clean(results_df: DataFrame, first_season: int = FIRST_SEASON) -> DataFrame:
    """Drop duplicated and out-of-range results, and add the numeric ``finish_position``.

    All rows with a duplicated tournament and player are dropped, as there is no way to tell which
    is correct. Duplicates are detected before the season filter, so a row is dropped even if its
    duplicate is in an excluded season.
    """
    return clean_rows(drop_duplicated_keys(results_df, RESULT_KEY), first_season)


def clean_rows(results_df: DataFrame, first_season: int = FIRST_SEASON) -> DataFrame:
    """Apply the row-level cleaning rules. ``pos`` is dropped as it often contradicts ``finish``."""
    return (
        results_df.filter(is_reported_season(first_season))
        .drop("pos", *FILLER_COLUMNS)
        .withColumn("finish_position", finish_position(col("finish")))
    )


@job
def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored results and drop duplicates, early seasons and unreliable columns."""
    return clean(read_results(spark, data_dir))


@job
def preview_rows(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return a deterministic preview of the cleaned results, regardless of partitioning."""
    columns = ("season", *RESULT_KEY, "player", "course", "finish", "sg_total")
    return top_n_rows(
        clean_results(spark, data_dir).select(*columns), nulls_last(*columns), count
    )


def audit_cleaning(
    results_df: DataFrame, first_season: int = FIRST_SEASON
) -> DataFrame:
    """Count the rows per season that ``clean`` keeps, drops as duplicates or drops as too early."""
    unique_count = count_if(~col("is_repeat"))
    cleaned_count = count_if(~col("is_repeat") & is_reported_season(first_season))
    return (
        flag_duplicates(results_df, RESULT_KEY)
        .groupBy("season")
        .agg(
            F.count("*").alias("raw_rows"),
            count_if("is_repeat").alias("dropped_repeats"),
            unique_count.alias("before_season_cut"),
            (unique_count - cleaned_count).alias("dropped_by_season"),
            cleaned_count.alias("cleaned_rows"),
        )
    )


@job
def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stored rows each cleaning step keeps and drops, per season."""
    return audit_cleaning(read_results(spark, data_dir))


def measure_duplicate_impact(
    results_df: DataFrame, min_tournaments: int = MIN_TOURNAMENTS
) -> DataFrame:
    """Compare row count and mean SG with and without duplicates for each affected player-season."""
    is_unique = ~col("is_repeat")
    rows_before = col("rows_before")
    rows_after = col("rows_after")
    return (
        flag_duplicates(results_df, RESULT_KEY)
        .filter(is_reported_season())
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            F.count("*").alias("rows_before"),
            count_if(is_unique).alias("rows_after"),
            rounded_mean("sg_total").alias("avg_before"),
            rounded_mean(when(is_unique, col("sg_total"))).alias("avg_after"),
        )
        .filter(rows_after < rows_before)
        .withColumn(
            "lost_qualification",
            (rows_before >= min_tournaments) & (rows_after < min_tournaments),
        )
    )


@job
def repeat_removal_impact(
    spark: SparkSession, data_dir: str, min_tournaments: int = MIN_TOURNAMENTS
) -> DataFrame:
    """Report how dropping duplicates affects each player-season, including ranking eligibility."""
    return measure_duplicate_impact(read_results(spark, data_dir), min_tournaments)
