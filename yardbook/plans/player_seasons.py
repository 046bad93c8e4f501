"""The player-season table: strokes gained, finishes, ranks and season-over-season change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide, when

from yardbook.catalog import job
from yardbook.functions.measures import alias_columns, settled
from yardbook.operators.ordering import with_previous_period
from yardbook.operators.profiling import describe
from yardbook.operators.ranking import Ranking, with_ranks
from yardbook.plans.cleaning import clean, clean_results
from yardbook.rules import MIN_TOURNAMENTS, PLAYER_SEASON_KEY, SG_MEASURES
from yardbook.sources.tables import read_results

TREND_COLUMNS = ("sg_total_prev_season", "sg_total_delta")


def is_regular(min_tournaments: int = MIN_TOURNAMENTS) -> Column:
    """Check whether a player-season has enough tournaments to be eligible for average ranks."""
    return col("tournaments_played") >= min_tournaments


def is_known_player() -> Column:
    """Check that ``player_id`` is not null. Summaries aggregate null ids into a single group."""
    return col("player_id").isNotNull()


def summarise_seasons(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate to one row per season and player. Spark prunes columns the caller does not use.

    ``tournaments_played`` includes tournaments without SG data, so a sum does not always equal
    the average times that count.
    """
    aggregated_df = cleaned_df.groupBy(*PLAYER_SEASON_KEY).agg(
        *alias_columns(_additive_aggregates())
    )
    return aggregated_df.select(*PLAYER_SEASON_KEY, *_summary_columns())


def summarise_seasons_with_names(cleaned_df: DataFrame) -> DataFrame:
    """Build the season summaries with the most frequent ``player`` name (see ``usual_spelling``).

    Aggregating strings forces a sort aggregate. Results are therefore pre-aggregated per spelling
    with a hash aggregate, so only the partial aggregates are sorted.
    """
    aggregates = _additive_aggregates()
    return (
        cleaned_df.groupBy(*PLAYER_SEASON_KEY, "player")
        .agg(*alias_columns(aggregates))
        .groupBy("player_id", "season")
        .agg(usual_spelling(), *(F.sum(name).alias(name) for name in aggregates))
        .select(*PLAYER_SEASON_KEY, "player", *_summary_columns())
    )


def usual_spelling() -> Column:
    """Select the ``player`` name with the most tournaments from per-spelling aggregates.

    Ties are broken by name in ascending order.
    """
    sort_key = struct(col("player").isNull(), -col("tournaments_played"), "player")
    return F.min(sort_key)["player"].alias("player")


def with_trend(summary_df: DataFrame) -> DataFrame:
    """Compare ``avg_sg_total`` with the player's most recent prior season, regardless of gaps."""
    prev_column, delta_column = TREND_COLUMNS
    lagged_df = with_previous_period(
        summary_df, "player_id", "season", {prev_column: "avg_sg_total"}
    )
    return lagged_df.withColumn(delta_column, col("avg_sg_total") - col(prev_column))


def with_season_ranks(
    summary_df: DataFrame,
    min_tournaments: int = MIN_TOURNAMENTS,
    measures: Sequence[str] = SG_MEASURES,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank each measure per season: averages among eligible players, sums among all players.

    Null values tie for last. The null ``player_id`` group occupies a position in the average
    ranking if it has enough rows, but its own average rank is set to null. ``within`` lists extra
    partition columns for ranking several tables at once.
    """
    is_eligible = is_regular(min_tournaments)
    avg_rankings = [
        Ranking(f"avg_{name}_rank", f"avg_{name}", among=is_eligible)
        for name in measures
    ]
    sum_rankings = [Ranking(f"sum_{name}_rank", f"sum_{name}") for name in measures]
    return with_ranks(
        summary_df, avg_rankings + sum_rankings, [*within, "season"]
    ).withColumns(
        {
            ranking.name: when(is_known_player(), col(ranking.name))
            for ranking in avg_rankings
        }
    )


def player_season_table(
    cleaned_df: DataFrame, min_tournaments: int = MIN_TOURNAMENTS
) -> DataFrame:
    """Build the published player table: summary columns, twelve ranks, then trend columns."""
    ranked_df = with_season_ranks(
        with_trend(summarise_seasons_with_names(cleaned_df)), min_tournaments
    )
    return ranked_df.select(*ranked_df.drop(*TREND_COLUMNS).columns, *TREND_COLUMNS)


@job
def player_season_stats(
    spark: SparkSession, data_dir: str, min_tournaments: int = MIN_TOURNAMENTS
) -> DataFrame:
    """Compute SG averages and sums, finishes, ranks and trend for every player-season."""
    return player_season_table(clean_results(spark, data_dir), min_tournaments)


def short_and_long_game_columns() -> dict[str, Column]:
    """Return expressions for a summary's average short-game and long-game strokes gained."""
    return {
        "short_game": col("avg_sg_putt") + col("avg_sg_arg"),
        "long_game": col("avg_sg_app") + col("avg_sg_ott"),
    }


def split_by_game(summary_df: DataFrame) -> DataFrame:
    """Split each player-season's SG into short game and long game, excluding null player ids."""
    return with_trend(summary_df.filter(is_known_player())).select(
        "player_id",
        "season",
        "player",
        "tournaments_played",
        "avg_sg_total",
        *alias_columns(short_and_long_game_columns()),
        "sg_total_delta",
    )


@job
def player_trend(
    spark: SparkSession, data_dir: str, player_id: int | None = None
) -> DataFrame:
    """Return short-game, long-game and total SG for the trends page, for one or all players.

    Duplicate keys never span players, so the player filter can be pushed down to the scan.
    """
    results_df = read_results(spark, data_dir)
    filtered_df = (
        results_df
        if player_id is None
        else results_df.filter(col("player_id") == player_id)
    )
    return split_by_game(summarise_seasons_with_names(clean(filtered_df)))


@job
def rank_threshold_check(
    spark: SparkSession, data_dir: str, min_tournaments: int = MIN_TOURNAMENTS
) -> DataFrame:
    """List player-seasons below the minimum, which must have a sum rank but no average rank."""
    base_columns = (*PLAYER_SEASON_KEY, "player", "tournaments_played")
    summary_df = summarise_seasons_with_names(clean_results(spark, data_dir))
    projected_df = summary_df.select(*base_columns, "avg_sg_total", "sum_sg_total")
    return (
        with_season_ranks(projected_df, min_tournaments, ["sg_total"])
        .filter(~is_regular(min_tournaments))
        .select(*base_columns, "avg_sg_total_rank", "sum_sg_total_rank")
    )


@job
def events_played_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the distribution of tournaments per player-season to inform the ranking minimum."""
    percents = (10, 25, 50, 75, 90)
    summary_df = summarise_seasons(clean_results(spark, data_dir))
    return describe(summary_df, ["tournaments_played"], percents).select(
        col("value_count").alias("player_seasons"),
        col("mean_value").alias("mean_events"),
        col("stddev_value").alias("stddev_events"),
        col("min_value").cast("bigint").alias("min_events"),
        *(f"p{percent}" for percent in percents),
        col("max_value").cast("bigint").alias("max_events"),
    )


def _additive_aggregates() -> dict[str, Column]:
    """Return a summary's counts and sums. They are additive, so partial results can be summed."""
    position = col("finish_position")
    return {
        "tournaments_played": count("*"),
        **{f"sum_{measure}": F.sum(measure) for measure in SG_MEASURES},
        **{f"count_{measure}": count(measure) for measure in SG_MEASURES},
        "wins": count_if(position == 1),
        "top_5_finishes": count_if(position <= 5),
        "top_10_finishes": count_if(position <= 10),
        "cuts_made": F.sum("made_cut"),
    }


def _summary_columns() -> list[Column | str]:
    means = {
        f"avg_{sg}": settled(try_divide(f"sum_{sg}", f"count_{sg}"))
        for sg in SG_MEASURES
    }
    sums = {f"sum_{sg}": settled(f"sum_{sg}") for sg in SG_MEASURES}
    finish_columns = ("wins", "top_5_finishes", "top_10_finishes", "cuts_made")
    return ["tournaments_played", *alias_columns(means | sums), *finish_columns]
