"""Approximate statistics from fixed-size sketches, for when exact computation is too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    struct,
)

from yardbook.catalog import job
from yardbook.operators.joins import lookup_join
from yardbook.plans.cleaning import clean_results
from yardbook.plans.player_seasons import summarise_seasons
from yardbook.rules import PLAYER_SEASON_KEY, SG_MEASURES
from yardbook.workspace import checkpoint

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog registers: a standard error of 0.8% in 8 kB, and less for small counts.
_REGISTER_BITS = 14


def estimate_quantiles(cleaned_df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Estimate quantiles of each SG measure per season, with a rank error of at most 0.1%."""
    probabilities = [percent / 100 for percent in percents]
    measure_structs = (
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            percentile_approx(measure, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for measure in SG_MEASURES
    )
    quantiles_df = (
        cleaned_df.groupBy("season")
        .agg(array(*measure_structs).alias("measures"))
        .select("season", inline("measures"))
    )
    exploded_estimates = explode(map_from_arrays(lit(list(percents)), "estimates"))
    return quantiles_df.select(
        "*", exploded_estimates.alias("percent", "estimate")
    ).select("season", "measure", "percent", "value_count", "estimate")


@job
def approx_sg_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of each strokes-gained measure per season."""
    return estimate_quantiles(
        clean_results(spark, data_dir), percents=(10, 25, 50, 75, 90)
    )


def estimate_course_counts(cleaned_df: DataFrame) -> DataFrame:
    """Estimate distinct player and tournament counts per course without shuffling the ids."""
    return cleaned_df.groupBy("course").agg(
        count("*").alias("row_count"),
        _approx_distinct_count("player_id").alias("approx_players"),
        _approx_distinct_count("tournament_id").alias("approx_tournaments"),
    )


@job
def approx_course_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players and tournaments each course has hosted."""
    return estimate_course_counts(clean_results(spark, data_dir))


def estimate_standings(summary_df: DataFrame) -> DataFrame:
    """Estimate each player's percentile rank by SG sum within the season, to within 0.011.

    This is the fraction of players with SG data whose sum is equal or lower. To avoid a sort,
    each sum is compared with the season's 100 approximate percentiles.
    """
    probabilities = [percent / 100 for percent in range(1, 101)]
    totals_df = checkpoint(
        summary_df.select(*PLAYER_SEASON_KEY, "sum_sg_total").dropna()
    )
    percentiles_df = totals_df.groupBy("season").agg(
        count("*").alias("season_players"),
        percentile_approx("sum_sg_total", probabilities, _QUANTILE_ACCURACY).alias(
            "percentiles"
        ),
    )
    percentiles_at_or_below = F.filter(
        "percentiles", lambda percentile: percentile <= col("sum_sg_total")
    )
    return (
        lookup_join(totals_df, percentiles_df, ["season"])
        .withColumn("standing", size(percentiles_at_or_below) / len(probabilities))
        .drop("percentiles")
    )


@job
def approx_season_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the season percentile rank of every player with SG data."""
    return estimate_standings(summarise_seasons(clean_results(spark, data_dir)))


def _approx_distinct_count(column: str) -> Column:
    return hll_sketch_estimate(hll_sketch_agg(column, _REGISTER_BITS))
