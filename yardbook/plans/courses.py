"""Course difficulty, overall and by season, and player performance at each course."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from yardbook.catalog import job
from yardbook.functions.measures import (
    correlation,
    settled,
    rounded_mean,
    strokes_vs_par,
)
from yardbook.operators.joins import lookup_join
from yardbook.operators.ordering import (
    nulls_last,
    with_previous_period,
    with_row_numbers,
)
from yardbook.operators.ranking import Ranking, with_ranks
from yardbook.plans.cleaning import clean_results
from yardbook.rules import SKILLS
from yardbook.sources.published import COURSE_TABLE, read_published
from yardbook.sources.tables import is_published_folder
from yardbook.workspace import checkpoint

# Needs no shot tracking, so it also covers the courses that have no difficulty rank.
STROKES_VS_PAR_RANKING = Ranking(
    "avg_strokes_vs_par_rank", "avg_strokes_vs_par", rank_missing=False
)


def difficulty_ranking(
    name: str = "difficulty_rank", measure: str = "avg_sg_total"
) -> Ranking:
    """Build a ranking with the lowest strokes gained first. Courses without SG are unranked."""
    return Ranking(name, measure, highest_first=False, rank_missing=False)


def summarise_courses(cleaned: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate tournament counts and mean scores by exact course name, weighting rows equally."""
    return cleaned.groupBy(*group_columns, "course").agg(
        count_distinct("tournament_id").alias("tournaments_hosted"),
        rounded_mean(strokes_vs_par()).alias("avg_strokes_vs_par"),
        *(
            rounded_mean(measure).alias(f"avg_{measure}")
            for measure in ("sg_total", *SKILLS)
        ),
    )


def course_table(cleaned: DataFrame) -> DataFrame:
    """Build the published course table over all seasons, ranked by SG and by strokes over par."""
    return with_ranks(
        summarise_courses(cleaned), [difficulty_ranking(), STROKES_VS_PAR_RANKING]
    )


@job
def course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scoring averages and both difficulty ranks for every course."""
    return course_table(clean_results(spark, data_dir))


def with_display_order(courses: DataFrame) -> DataFrame:
    """Add row numbers: tracked courses hardest first, then the rest by strokes over par."""
    rank_columns = ("difficulty_rank", "avg_strokes_vs_par_rank")
    projected = courses.select(
        "course", "avg_sg_total", "avg_strokes_vs_par", *rank_columns
    )
    numbered = with_row_numbers(
        projected, nulls_last(*rank_columns, "course"), "row_no"
    )
    return numbered.select(col("row_no").cast("int"), *projected.columns)


@job
def course_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all courses, hardest first, from a source data folder or a published folder."""
    if is_published_folder(spark, data_dir):
        return with_display_order(read_published(spark, data_dir, COURSE_TABLE))
    return with_display_order(course_difficulty(spark, data_dir))


def rank_courses_by_season(cleaned: DataFrame) -> DataFrame:
    """Rank courses within each season and add the scoring change since their last season played."""
    summaries = summarise_courses(cleaned, "season").select(
        "season", "course", "tournaments_hosted", "avg_sg_total", "avg_strokes_vs_par"
    )
    lagged = with_previous_period(
        summaries, "course", "season", {"before": "avg_strokes_vs_par"}
    )
    return (
        with_ranks(lagged, [difficulty_ranking()], ["season"])
        .withColumn("strokes_vs_par_delta", col("avg_strokes_vs_par") - col("before"))
        .drop("before")
    )


@job
def course_season_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute course difficulty separately for each season."""
    return rank_courses_by_season(clean_results(spark, data_dir))


def compare_difficulty_measures(courses: DataFrame) -> DataFrame:
    """Correlate strokes lost with strokes over par across courses (Pearson and Spearman)."""
    measures = courses.select(
        (-col("avg_sg_total")).alias("lost"), col("avg_strokes_vs_par").alias("over")
    ).dropna()
    rankings = [
        Ranking(f"{name}_{direction}", name, highest_first=direction == "top")
        for name in measures.columns
        for direction in ("top", "bottom")
    ]
    # Ascending minus descending rank is a linear transform of the tie-averaged rank.
    scaled_ranks = (
        col(f"{name}_bottom") - col(f"{name}_top") for name in measures.columns
    )
    return with_ranks(measures, rankings).agg(
        count("*").alias("courses"),
        correlation(col("lost"), col("over")).alias("pearson"),
        correlation(*scaled_ranks).alias("spearman"),
    )


@job
def course_rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate strokes over par as a proxy for strokes gained at courses that have both."""
    return compare_difficulty_measures(
        summarise_courses(clean_results(spark, data_dir))
    )


def compare_with_other_courses(cleaned: DataFrame, min_starts: int) -> DataFrame:
    """Compare each player's mean SG at a course with their mean at all other courses."""
    player_course_totals = checkpoint(
        cleaned.dropna(subset=["player_id", "course", "sg_total"])
        .groupBy("player_id", "course")
        .agg(count("*").alias("starts"), F.sum("sg_total").alias("gained"))
    )
    player_totals = player_course_totals.groupBy("player_id").agg(
        F.sum("starts").alias("all_starts"), F.sum("gained").alias("all_gained")
    )
    starts, gained = col("starts"), col("gained")
    other_courses_avg = try_divide(
        col("all_gained") - gained, col("all_starts") - starts
    )
    return (
        lookup_join(
            player_course_totals.filter(starts >= min_starts),
            player_totals,
            ["player_id"],
        )
        .select(
            "player_id",
            "course",
            "starts",
            settled(gained / starts).alias("avg_here"),
            settled(other_courses_avg).alias("avg_elsewhere"),
        )
        .withColumn("course_fit", col("avg_here") - col("avg_elsewhere"))
    )


@job
def player_course_fit(
    spark: SparkSession, data_dir: str, min_starts: int = 3
) -> DataFrame:
    """Measure each player's performance at a course relative to all other courses."""
    return compare_with_other_courses(clean_results(spark, data_dir), min_starts)
