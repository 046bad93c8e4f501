"""Player leaderboards. Season leaderboard jobs accept a raw data folder or a published folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    rank,
    size,
    struct,
    try_divide,
    when,
)

from yardbook.catalog import job
from yardbook.functions.measures import settled, rounded_sum
from yardbook.operators.ordering import (
    top_n_per_group,
    nulls_last,
    with_previous_period,
)
from yardbook.operators.ranking import Ranking, top_ranked, with_ranks
from yardbook.plans.cleaning import clean_results
from yardbook.plans.player_seasons import (
    is_known_player,
    is_regular,
    summarise_seasons,
    summarise_seasons_with_names,
    usual_spelling,
)
from yardbook.rules import MIN_TOURNAMENTS, PLAYER_SEASON_KEY, SG_MEASURES
from yardbook.sources.published import PLAYER_TABLE, read_published
from yardbook.sources.tables import is_published_folder

_ENTRANT_COLUMNS = (*PLAYER_SEASON_KEY, "player", "tournaments_played")


def build_season_leaderboards(
    summary_df: DataFrame,
    board_columns: Mapping[str, str],
    places: int,
    min_tournaments: int = MIN_TOURNAMENTS,
) -> DataFrame:
    """Return each season's top ``places``, with ties, for every ``{board: column}`` in one pass.

    Ranks match the player table: average leaderboards require ``min_tournaments``, and the
    null ``player_id`` group is removed from them after ranking.
    """
    is_avg_board = col("board").isin(
        [name for name in board_columns if board_columns[name].startswith("avg_")]
    )
    value_columns = [col(column).alias(name) for name, column in board_columns.items()]
    entries_df = (
        summary_df.select(*_ENTRANT_COLUMNS, *value_columns)
        .unpivot(list(_ENTRANT_COLUMNS), list(board_columns), "board", "sg_value")
        .filter(~is_avg_board | is_regular(min_tournaments))
    )
    return (
        top_ranked(
            entries_df, Ranking("board_rank", "sg_value"), ["season", "board"], places
        )
        .filter(~is_avg_board | is_known_player())
        .orderBy(*nulls_last("season", "board", "board_rank", "player_id"))
    )


def build_sg_leaderboards(
    summary_df: DataFrame,
    statistic: str,
    places: int,
    min_tournaments: int = MIN_TOURNAMENTS,
) -> DataFrame:
    """Build a leaderboard per season and SG measure. ``statistic`` is ``"sum"`` or ``"avg"``."""
    board_columns = {measure: f"{statistic}_{measure}" for measure in SG_MEASURES}
    return build_season_leaderboards(
        summary_df, board_columns, places, min_tournaments
    ).select(
        "season",
        col("board").alias("measure"),
        "player_id",
        "player",
        "tournaments_played",
        col("sg_value").alias(f"{statistic}_sg"),
        "board_rank",
    )


@job
def total_leaderboard(
    spark: SparkSession, data_dir: str, places: int = 50
) -> DataFrame:
    """Return each season's top players by total strokes gained for all six measures."""
    return build_sg_leaderboards(_load_summaries(spark, data_dir), "sum", places)


@job
def average_leaderboard(
    spark: SparkSession,
    data_dir: str,
    places: int = 50,
    min_tournaments: int = MIN_TOURNAMENTS,
) -> DataFrame:
    """Return each season's top eligible players by average strokes gained for all six measures."""
    return build_sg_leaderboards(
        _load_summaries(spark, data_dir), "avg", places, min_tournaments
    )


@job
def top_three_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top three by average and by total strokes gained, including ties."""
    board_columns = {"average": "avg_sg_total", "total": "sum_sg_total"}
    return build_season_leaderboards(
        _load_summaries(spark, data_dir), board_columns, places=3
    ).select(
        "board",
        *PLAYER_SEASON_KEY,
        "player",
        "sg_value",
        "board_rank",
        "tournaments_played",
    )


def best_averages(summary_df: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` players per season by average SG.

    No tournament minimum applies. Ties are broken by the lower player id.
    """
    avg_sg_desc = desc_nulls_last("avg_sg_total")
    order_by = [avg_sg_desc, *nulls_last("player_id")]
    top_players_df = top_n_per_group(summary_df, ["season"], order_by, count)
    season_rank = rank().over(Window.partitionBy("season").orderBy(avg_sg_desc))
    return top_players_df.select(
        "season",
        "row_no",
        "player_id",
        "player",
        "tournaments_played",
        "avg_sg_total",
        season_rank.alias("season_rank"),
    ).orderBy("season", "row_no")


@job
def top_three_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly three players per season by average SG, with no tournament minimum."""
    return best_averages(_load_summaries(spark, data_dir), count=3)


@job
def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's average SG leaders, with tournament counts to expose small samples."""
    output_columns = (
        *PLAYER_SEASON_KEY,
        "player",
        "avg_sg_total",
        "tournaments_played",
    )
    entries_df = _load_summaries(spark, data_dir).select(*output_columns)
    leaders_df = top_ranked(
        entries_df, Ranking("place", "avg_sg_total"), ["season"], places=1
    )
    return leaders_df.select(*output_columns).orderBy(*nulls_last(*PLAYER_SEASON_KEY))


def rank_careers(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate all seasons per non-null player id and rank by total strokes gained."""
    careers_df = (
        cleaned_df.filter(is_known_player())
        .groupBy(*PLAYER_SEASON_KEY, "player")
        .agg(
            F.count("*").alias("tournaments_played"),
            count_if(col("finish_position") == 1).alias("wins"),
            F.sum("sg_total").alias("gained"),
            F.count("sg_total").alias("measured"),
        )
        .groupBy("player_id")
        .agg(
            usual_spelling(),
            size(collect_set("season")).cast("bigint").alias("seasons_played"),
            F.sum("tournaments_played").alias("tournaments_played"),
            F.sum("wins").alias("wins"),
            rounded_sum("gained").alias("sum_sg_total"),
            settled(try_divide(F.sum("gained"), F.sum("measured"))).alias(
                "avg_sg_total"
            ),
        )
    )
    return with_ranks(careers_df, [Ranking("career_rank", "sum_sg_total")])


@job
def career_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by total strokes gained across all reported seasons."""
    return rank_careers(clean_results(spark, data_dir))


def rank_movers(
    summary_df: DataFrame, places: int, min_tournaments: int = MIN_TOURNAMENTS
) -> DataFrame:
    """Rank the largest gains and drops in average SG among players eligible in both seasons."""
    lag_columns = {
        "prev_season": "season",
        "prev_avg": "avg_sg_total",
        "was_regular": "regular",
    }
    seasons_df = summary_df.filter(is_known_player()).withColumn(
        "regular", is_regular(min_tournaments)
    )
    delta = col("sg_total_delta")
    movers_df = (
        with_previous_period(seasons_df, "player_id", "season", lag_columns)
        .withColumn("sg_total_delta", settled(col("avg_sg_total") - col("prev_avg")))
        .filter(col("regular") & col("was_regular") & (delta != 0))
        .select(
            *PLAYER_SEASON_KEY,
            "prev_season",
            "avg_sg_total",
            "sg_total_delta",
            when(delta > 0, "up").otherwise("down").alias("direction"),
            F.abs(delta).alias("distance"),
        )
    )
    return (
        top_ranked(
            movers_df,
            Ranking("mover_rank", "distance"),
            ["season", "direction"],
            places,
        )
        .drop("distance")
        .orderBy("season", desc("direction"), "mover_rank", "player_id")
    )


@job
def biggest_movers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the eligible players who improved or declined the most in each season."""
    return rank_movers(summarise_seasons(clean_results(spark, data_dir)), places)


def leaders_by_min_tournaments(
    summary_df: DataFrame, minimums: Sequence[int]
) -> DataFrame:
    """Count eligible players with SG data and find the leader per season and tournament minimum."""
    leader = F.min(struct(-col("avg_sg_total"), "player_id", "tournaments_played"))
    return (
        summary_df.dropna(subset=["player_id", "avg_sg_total"])
        .withColumn("min_tournaments", explode(lit(list(minimums))))
        .filter(col("tournaments_played") >= col("min_tournaments"))
        .groupBy("season", "min_tournaments")
        .agg(
            F.count("*").alias("eligible_players"),
            leader["player_id"].alias("leader_id"),
            F.max("avg_sg_total").alias("leader_avg"),
            leader["tournaments_played"].alias("leader_tournaments"),
        )
    )


@job
def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the tournament minimum affects the average leaderboard."""
    summary_df = summarise_seasons(clean_results(spark, data_dir))
    return leaders_by_min_tournaments(summary_df, minimums=(1, 5, 10, 15, 20))


def _load_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    if is_published_folder(spark, data_dir):
        return read_published(spark, data_dir, PLAYER_TABLE)
    return summarise_seasons_with_names(clean_results(spark, data_dir))
