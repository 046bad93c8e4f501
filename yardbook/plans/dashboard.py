"""Metrics for the four dashboard pages, built only from the published tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, asc_nulls_last, col, desc, inline, lit, struct

from yardbook.catalog import job
from yardbook.plans.player_seasons import short_and_long_game_columns, is_known_player
from yardbook.plans.publishing import publish_results
from yardbook.rules import PLAYER_SEASON_KEY, SG_MEASURES
from yardbook.sources.published import COURSE_TABLE, PLAYER_TABLE, read_published
from yardbook.sources.tables import read_results
from yardbook.workspace import create_unique_folder

_SUBJECT_COLUMNS = {"season": "int", "player_id": "bigint", "course": "string"}


def dashboard(
    spark: SparkSession, published_folder: str, player_id: int | None
) -> DataFrame:
    """Return one row per metric value for both leaderboards, the courses and one player's trend.

    Uses the stored ranks, so no shuffle is needed. Nothing is written to the folder.
    """
    players = read_published(spark, published_folder, PLAYER_TABLE)
    courses = read_published(spark, published_folder, COURSE_TABLE)

    def build_leaderboard(page_name: str, statistic: str) -> DataFrame:
        columns = {measure: f"{statistic}_{measure}" for measure in SG_MEASURES}
        metrics = {
            measure: (col(c), col(f"{c}_rank")) for measure, c in columns.items()
        }
        return _build_page(page_name, players, PLAYER_SEASON_KEY, metrics).dropna(
            subset="board_rank"
        )

    difficulty_metrics = {
        "sg_total": (col("avg_sg_total"), col("difficulty_rank")),
        "strokes_vs_par": (col("avg_strokes_vs_par"), col("avg_strokes_vs_par_rank")),
    }
    trend_columns = {"sg_total": col("avg_sg_total"), **short_and_long_game_columns()}
    trend_metrics = {
        measure: (value, lit(None).cast("int"))
        for measure, value in trend_columns.items()
    }
    pages = [
        build_leaderboard("total", "sum"),
        build_leaderboard("average", "avg"),
        _build_page("course", courses, ("course",), difficulty_metrics),
        _build_page(
            "trend",
            players.filter(col("player_id") == player_id),
            PLAYER_SEASON_KEY,
            trend_metrics,
        ),
    ]
    return reduce(DataFrame.union, pages)


def find_latest_leader(players: DataFrame) -> int | None:
    """Return the ID of the latest season's top known player by total SG (lowest ID on ties)."""
    sort_order = desc("season"), asc_nulls_last("sum_sg_total_rank"), "player_id"
    leader = (
        players.filter(is_known_player())
        .orderBy(*sort_order)
        .select("player_id")
        .first()
    )
    return leader.player_id if leader else None


@job
def dashboard_from_published(
    spark: SparkSession, data_dir: str, output_folder: str = ""
) -> DataFrame:
    """Publish both tables, then build the dashboard from them with the latest leader's trend."""
    output_folder = output_folder or create_unique_folder(spark, "published")
    publish_results(read_results(spark, data_dir), output_folder)
    leader_id = find_latest_leader(read_published(spark, output_folder, PLAYER_TABLE))
    return dashboard(spark, output_folder, leader_id)


def _build_page(
    page_name: str,
    df: DataFrame,
    key_columns: tuple[str, ...],
    metrics: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Unpivot ``df`` to one row per input row and ``{measure: (value, rank)}`` entry."""
    dimensions = (
        (col(column) if column in key_columns else lit(None))
        .cast(data_type)
        .alias(column)
        for column, data_type in _SUBJECT_COLUMNS.items()
    )
    metric_structs = (
        struct(
            lit(measure).alias("measure"),
            value.alias("figure"),
            rank.alias("board_rank"),
        )
        for measure, (value, rank) in metrics.items()
    )
    return df.select(
        lit(page_name).alias("page"), *dimensions, inline(array(*metric_structs))
    )
