"""Shrinkage estimates and rank intervals for season averages based on small samples."""

from collections.abc import Callable
from operator import ge, gt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from yardbook.catalog import job
from yardbook.functions.measures import settled
from yardbook.operators.joins import lookup_join
from yardbook.operators.ordering import with_exclusive_prefix_sums
from yardbook.operators.ranking import Ranking, with_ranks
from yardbook.plans.cleaning import clean_results
from yardbook.plans.player_seasons import is_known_player, is_regular
from yardbook.rules import MIN_TOURNAMENTS, PLAYER_SEASON_KEY
from yardbook.workspace import checkpoint

CONFIDENCE = 0.8

# Equally probable z-scores that approximate the posterior distribution of a player's true mean.
_NORMAL_QUANTILES = [NormalDist().inv_cdf((i + 0.5) / 15) for i in range(15)]


def with_variance_components(results: DataFrame, min_tournaments: int = 1) -> DataFrame:
    """Return the ``mean`` of each player-season with SG data, plus three season-level statistics.

    ``season_mean`` is the mean of the player means, ``luck`` is the pooled within-player variance,
    and ``skill`` is the between-player variance net of sampling variance.
    """
    starts = col("measured_starts")
    player_stats = checkpoint(
        results.groupBy(*PLAYER_SEASON_KEY)
        .agg(
            count("*").alias("tournaments_played"),
            count("sg_total").alias("measured_starts"),
            avg("sg_total").alias("mean"),
            var_pop("sg_total").alias("variance"),
        )
        .filter((starts > 0) & is_regular(min_tournaments))
    )
    within_var = try_divide(F.sum(starts * col("variance")), F.sum(starts - 1))
    season_stats = player_stats.groupBy("season").agg(
        avg("mean").alias("season_mean"),
        within_var.alias("luck"),
        (var_samp("mean") - within_var * avg(1 / starts)).alias("skill"),
    )
    return lookup_join(player_stats, season_stats, ["season"])


def shrink_averages(results: DataFrame) -> DataFrame:
    """Shrink each known player's mean towards the season mean, more strongly for fewer starts."""
    between_var = col("skill")
    season_mean = col("season_mean")
    sampling_var = col("luck") / col("measured_starts")
    reliability = when(
        between_var > 0, between_var / (between_var + sampling_var)
    ).otherwise(0.0)
    return with_variance_components(results.filter(is_known_player())).select(
        *PLAYER_SEASON_KEY,
        "measured_starts",
        settled("mean").alias("avg_sg_total"),
        settled(reliability).alias("reliability"),
        settled(season_mean + reliability * (col("mean") - season_mean)).alias(
            "shrunk_avg"
        ),
    )


@job
def shrunk_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shrunk season averages, comparable without excluding players with few starts."""
    return shrink_averages(clean_results(spark, data_dir))


def estimate_rank_intervals(
    results: DataFrame,
    min_tournaments: int = MIN_TOURNAMENTS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Rank each regular with SG data by mean SG and estimate an interval for their true rank.

    ``avg_low`` and ``avg_high`` bound the true mean at the given ``confidence``, after shrinking
    the player's season mean towards the mean of all regulars. ``best_rank`` and ``worst_rank``
    rank those bounds against the other players' posterior distributions, and the interval always
    includes ``board_rank``. If sampling noise explains all of a season's variance, any rank is
    plausible. Ranks come from one prefix sum over a few quantiles per player, avoiding a self-join.
    """
    if not 0 < confidence < 1:
        raise ValueError("confidence must lie between 0 and 1.")
    z_critical = NormalDist().inv_cdf((1 + confidence) / 2)
    between_var = col("skill")
    sampling_var = col("luck") / col("measured_starts")
    reliability = when(
        between_var > 0, between_var / (between_var + sampling_var)
    ).otherwise(0.0)
    regulars = with_variance_components(results, min_tournaments).select(
        *PLAYER_SEASON_KEY,
        "measured_starts",
        settled("mean").alias("avg_sg_total"),
        (reliability * col("mean") + (1 - reliability) * col("season_mean")).alias(
            "centre"
        ),
        sqrt(reliability * zeroifnull(sampling_var)).alias("spread"),
    )
    leaderboard = with_ranks(
        regulars, [Ranking("board_rank", "avg_sg_total")], ["season"]
    )

    def value_at(z_score: Column | float) -> Column:
        return settled(col("centre") + z_score * col("spread"))

    # On ties, upper bounds sort first and lower bounds last, which widens the interval.
    upper, quantile, lower = range(3)
    points = [
        (upper, z_critical),
        *((quantile, z) for z in _NORMAL_QUANTILES),
        (lower, -z_critical),
    ]
    point_structs = (
        struct(lit(role).alias("role"), lit(z).alias("z")) for role, z in points
    )
    value, role = value_at(col("z")), col("role")
    cumulative_counts = with_exclusive_prefix_sums(
        leaderboard.select("*", inline(array(*point_structs))).withColumn(
            "value", value
        ),
        ["season"],
        [desc("value"), "role", "player_id"],
        {"above": (role == quantile).cast("int")},
    )

    def estimate_rank(
        bound_role: int, precedes: Callable[[Column, Column], Column]
    ) -> Column:
        own_count = sum(
            precedes(value_at(z), col("value")).cast("int") for z in _NORMAL_QUANTILES
        )
        return 1 + F.max(when(role == bound_role, col("above") - own_count)) / len(
            _NORMAL_QUANTILES
        )

    return (
        cumulative_counts.filter(is_known_player() & (role != quantile))
        .groupBy(*PLAYER_SEASON_KEY, "measured_starts", "avg_sg_total", "board_rank")
        .agg(
            F.min("value").alias("avg_low"),
            F.max("value").alias("avg_high"),
            least(floor(estimate_rank(upper, gt)), "board_rank")
            .cast("int")
            .alias("best_rank"),
            greatest(ceil(estimate_rank(lower, ge)), "board_rank")
            .cast("int")
            .alias("worst_rank"),
        )
    )


@job
def leaderboard_rank_intervals(
    spark: SparkSession,
    data_dir: str,
    min_tournaments: int = MIN_TOURNAMENTS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Estimate a rank interval for each player on the mean SG leaderboard."""
    return estimate_rank_intervals(
        clean_results(spark, data_dir), min_tournaments, confidence
    )
