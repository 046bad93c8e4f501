"""Clustering and similarity search on regulars' mean strokes gained in the four skills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yardbook.catalog import job
from yardbook.functions.measures import is_finite
from yardbook.operators.clustering import find_centres, with_nearest_centre
from yardbook.operators.neighbours import nearest_neighbours
from yardbook.plans.cleaning import clean_results
from yardbook.plans.player_seasons import is_known_player, is_regular, summarise_seasons
from yardbook.rules import MIN_TOURNAMENTS, PLAYER_SEASON_KEY, SKILLS
from yardbook.workspace import checkpoint

SKILL_MEANS = tuple(f"avg_{skill}" for skill in SKILLS)

# Maximum distance, in strokes, between a cluster centre and the mean of its members.
_CENTRE_TOLERANCE = 0.008


def build_skill_profiles(
    summaries: DataFrame, min_tournaments: int = MIN_TOURNAMENTS
) -> DataFrame:
    """Select regulars' seasons that have all four skill means and checkpoint them for reuse."""
    is_eligible = (
        is_known_player() & is_regular(min_tournaments) & is_finite(*SKILL_MEANS)
    )
    return checkpoint(
        summaries.filter(is_eligible).select(*PLAYER_SEASON_KEY, *SKILL_MEANS)
    )


def assign_styles(profiles: DataFrame, styles: int) -> DataFrame:
    """Cluster profiles across all seasons and label each with its style and cluster centre."""
    centres = find_centres(profiles, SKILL_MEANS, styles, _CENTRE_TOLERANCE)
    centre_cols = (
        col("centre")[axis].alias(skill.replace("sg_", "centre_"))
        for axis, skill in enumerate(SKILLS)
    )
    assignments = with_nearest_centre(profiles, SKILL_MEANS, centres)
    return assignments.select(
        *PLAYER_SEASON_KEY, col("cluster").alias("style"), *centre_cols
    )


@job
def player_style_clusters(
    spark: SparkSession, data_dir: str, styles: int = 4
) -> DataFrame:
    """Cluster regulars' seasons into playing styles."""
    return assign_styles(
        build_skill_profiles(summarise_seasons(clean_results(spark, data_dir))), styles
    )


@job
def similar_players(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each regular's nearest neighbours by skill profile within the same season."""
    profiles = build_skill_profiles(summarise_seasons(clean_results(spark, data_dir)))
    neighbours = nearest_neighbours(
        profiles, ["season"], "player_id", SKILL_MEANS, count
    )
    return neighbours.withColumnRenamed("neighbour", "similar_player_id")
