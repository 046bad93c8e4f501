"""Lookups that drill down from a player name or an anomalous summary to the underlying rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from yardbook.catalog import job
from yardbook.operators.joins import lookup_join
from yardbook.operators.keys import count_rows_per_key
from yardbook.plans.cleaning import clean_results
from yardbook.plans.player_seasons import (
    TREND_COLUMNS,
    summarise_seasons_with_names,
    with_season_ranks,
    with_trend,
)
from yardbook.rules import RESULT_KEY, SKILLS
from yardbook.sources.layout import FILLER_COLUMNS
from yardbook.sources.tables import read_feed, read_results
from yardbook.workspace import checkpoint


def search_players(rows: DataFrame, pattern: str) -> DataFrame:
    """Return the distinct (season, player) pairs whose name matches a case-insensitive regex."""
    matched_df = rows.filter(col("player").rlike(f"(?iu){pattern}"))
    return matched_df.select("season", "player").distinct()


@job
def player_name_search(
    spark: SparkSession, data_dir: str, pattern: str = "tovr|ölv"
) -> DataFrame:
    """Find players by a name pattern, and list the reported seasons of each name."""
    return search_players(clean_results(spark, data_dir), pattern)


def filter_by_values(rows: DataFrame, **column_values: object) -> DataFrame:
    """Filter rows by exact column values, using predicates that are pushed down to the scan."""
    for name, value in column_values.items():
        rows = rows.filter(col(name) == value)
    return rows


@job
def player_season_lookup(
    spark: SparkSession,
    data_dir: str,
    season: int = 2022,
    player: str = "Tovrik Quellmar",
) -> DataFrame:
    """Return the raw rows for a player's season, including duplicates and same-name players."""
    return filter_by_values(
        read_results(spark, data_dir), season=season, player=player
    ).select(
        "player_id",
        "tournament_id",
        "tournament_name",
        "course",
        "strokes",
        "made_cut",
        "finish",
        "sg_total",
        *SKILLS,
    )


def find_summaries_by_name(
    cleaned_df: DataFrame, season: int, player: str
) -> DataFrame:
    """Return a season's player table rows for every player with a result under the given name.

    Only that season is ranked. Earlier seasons are aggregated only for the matching players.
    """
    season_df = cleaned_df.filter(col("season") == season)
    player_ids_df = checkpoint(
        filter_by_values(season_df, player=player).select("player_id").distinct()
    )
    prior_seasons_df = cleaned_df.filter(col("season") < season)
    history_df = lookup_join(
        prior_seasons_df, player_ids_df, ["player_id"], "left_semi"
    )
    summary_df = with_trend(
        summarise_seasons_with_names(season_df.unionByName(history_df))
    )
    ranked_df = with_season_ranks(summary_df.filter(col("season") == season))
    matched_df = lookup_join(ranked_df, player_ids_df, ["player_id"], "left_semi")
    return matched_df.select(*matched_df.drop(*TREND_COLUMNS).columns, *TREND_COLUMNS)


@job
def player_summary_lookup(
    spark: SparkSession,
    data_dir: str,
    season: int = 2022,
    player: str = "Tovrik Quellmar",
) -> DataFrame:
    """Look up a season's player table rows by any spelling of the player's name."""
    return find_summaries_by_name(clean_results(spark, data_dir), season, player)


def fetch_pairs(results_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the raw rows for each (tournament, player) key, with their count in ``stored_rows``.

    Keys are deduplicated, and keys with a null id are ignored. An unmatched key yields one row
    with null result columns.
    """
    unique_keys_df = checkpoint(keys_df.select(*RESULT_KEY).dropna().distinct())
    matched_df = checkpoint(
        lookup_join(
            results_df.drop(*FILLER_COLUMNS), unique_keys_df, RESULT_KEY, "left_semi"
        )
    )
    counts_df = unique_keys_df.join(
        count_rows_per_key(matched_df, RESULT_KEY), list(RESULT_KEY), "left"
    )
    counts_df = checkpoint(
        counts_df.select(*RESULT_KEY, zeroifnull("copies").alias("stored_rows"))
    )
    # Only duplicate keys need their counts joined back, and they may be few enough to broadcast.
    joined_df = lookup_join(
        matched_df,
        counts_df.filter("stored_rows > 1"),
        RESULT_KEY,
        "left",
        hot="stored_rows",
    )
    joined_df = joined_df.fillna({"stored_rows": 1})
    return counts_df.filter("stored_rows = 0").unionByName(
        joined_df, allowMissingColumns=True
    )


def fetch_pair(results_df: DataFrame, tournament_id: int, player_id: int) -> DataFrame:
    """Run ``fetch_pairs`` for a single key, pushing the filter down to the scan."""
    key_values = dict(zip(RESULT_KEY, (tournament_id, player_id)))
    key_columns = {
        name: lit(value).cast("bigint") for name, value in key_values.items()
    }
    key_df = results_df.sparkSession.range(1).withColumns(key_columns)
    return fetch_pairs(filter_by_values(results_df, **key_values), key_df)


@job
def tournament_player_lookup(
    spark: SparkSession,
    data_dir: str,
    tournament_id: int | None = None,
    player_id: int | None = None,
) -> DataFrame:
    """Return the full raw rows for one (tournament, player) key, or for every key in the feed."""
    results_df = read_results(spark, data_dir)
    if tournament_id is None and player_id is None:
        return fetch_pairs(results_df, read_feed(spark, data_dir))
    if tournament_id is None or player_id is None:
        raise ValueError("Give both a tournament and a player, or neither.")
    return fetch_pair(results_df, tournament_id, player_id)
