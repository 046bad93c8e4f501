"""Weekly leaderboard snapshots for each season."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    lag,
    lead,
    trunc,
    try_divide,
    zeroifnull,
)

from yardbook.catalog import job
from yardbook.functions.measures import settled, total
from yardbook.functions.parsing import parse_date
from yardbook.operators.joins import lookup_join
from yardbook.operators.ranking import Ranking, with_ranks
from yardbook.plans.cleaning import clean_results
from yardbook.plans.player_seasons import is_regular
from yardbook.rules import MIN_TOURNAMENTS, PLAYER_SEASON_KEY
from yardbook.session import partition_rows, partitions_for, task_rows
from yardbook.workspace import checkpoint

_WEEK_KEY = ("season", "week_start")
_STANDING_KEY = (*_WEEK_KEY, "player_id")


def replay_standings(
    cleaned_df: DataFrame, min_tournaments: int = MIN_TOURNAMENTS
) -> DataFrame:
    """Compute each player's running totals and ranks per week of play, from their first week on.

    Weeks start on Monday. Results without a player id or a parseable date are dropped. Results are
    pre-aggregated by week, so a player's window has at most one row per week. Inactive weeks are
    forward-filled after the totals are computed, so those rows are shuffled only for ranking.
    """
    week_start = trunc(parse_date(col("event_date")), "week").alias("week_start")
    weekly_df = checkpoint(
        cleaned_df.select(*PLAYER_SEASON_KEY, week_start, "sg_total")
        .dropna(subset=_STANDING_KEY)
        .groupBy(*_STANDING_KEY)
        .agg(
            count("*").alias("starts"),
            count("sg_total").alias("measured"),
            F.sum("sg_total").alias("gained"),
        )
    )
    # Forward-filling yields far more rows than the input, so size partitions by estimated output.
    season_counts_df = weekly_df.groupBy("season").agg(
        approx_count_distinct("player_id").alias("players"),
        approx_count_distinct("week_start").alias("weeks"),
    )
    estimated_rows, max_rows_per_week = season_counts_df.agg(
        total(col("players") * col("weeks")), zeroifnull(F.max("players"))
    ).first()
    spark = cleaned_df.sparkSession
    num_partitions = partitions_for(spark, estimated_rows)

    def repartition_by_player(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, *PLAYER_SEASON_KEY)

    player_window = Window.partitionBy(*PLAYER_SEASON_KEY).orderBy("week_start")
    running_sg = F.sum("gained").over(player_window)
    totals = {
        "tournaments_played": F.sum("starts").over(player_window),
        "sum_sg_total": settled(running_sg),
        "avg_sg_total": settled(
            try_divide(running_sg, F.sum("measured").over(player_window))
        ),
    }
    active_weeks_df = (
        repartition_by_player(weekly_df)
        .withColumns(totals | {"debut": F.min("week_start").over(player_window)})
        .select(
            *PLAYER_SEASON_KEY,
            *totals,
            "debut",
            col("week_start").alias("played"),
            lead("week_start").over(player_window).alias("next_played"),
            lag("sum_sg_total").over(player_window).alias("sum_before"),
        )
    )
    standings_df = (
        lookup_join(
            active_weeks_df, weekly_df.select(*_WEEK_KEY).distinct(), ["season"]
        )
        .filter(
            "week_start >= played AND (next_played IS NULL OR week_start < next_played)"
        )
        .select(
            *_STANDING_KEY,
            *totals,
            expr("if(week_start = played, sum_before, sum_sg_total)").alias(
                "sum_before"
            ),
            expr("week_start > debut").alias("listed_before"),
        )
    )

    rankings = [
        Ranking("total_rank", "sum_sg_total"),
        Ranking("average_rank", "avg_sg_total", among=is_regular(min_tournaments)),
    ]
    if max_rows_per_week <= min(task_rows(spark), partition_rows(spark)):
        # Players never leave the standings, so one task can rank both a week and the previous one.
        previous_ranking = Ranking(
            "rank_before", "sum_before", among=col("listed_before")
        )
        ranked_df = with_ranks(
            standings_df, [*rankings, previous_ranking], _WEEK_KEY, narrow=True
        )
    else:
        # When a week spans multiple tasks, a third ranking would shuffle more data than lag() does.
        ranked_df = with_ranks(
            standings_df.select(*_STANDING_KEY, *totals),
            rankings,
            _WEEK_KEY,
            narrow=True,
        )
        ranked_df = repartition_by_player(ranked_df).withColumn(
            "rank_before", lag("total_rank").over(player_window)
        )
    places_gained = (col("rank_before") - col("total_rank")).alias("places_gained")
    return ranked_df.select(
        *_STANDING_KEY, *totals, "total_rank", "average_rank", places_gained
    )


@job
def weekly_standings(
    spark: SparkSession, data_dir: str, min_tournaments: int = MIN_TOURNAMENTS
) -> DataFrame:
    """Return the weekly total and average leaderboards, with week-over-week rank changes."""
    return replay_standings(clean_results(spark, data_dir), min_tournaments)
