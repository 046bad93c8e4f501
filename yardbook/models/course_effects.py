"""Course difficulty adjusted for player ability."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    monotonically_increasing_id,
    zeroifnull,
)

from yardbook.catalog import job
from yardbook.operators.components import link_by, with_component
from yardbook.operators.fixed_point import solve
from yardbook.operators.joins import HotKeys, find_hot_keys, lookup_join
from yardbook.operators.keys import has_complete_key
from yardbook.plans.cleaning import clean_results
from yardbook.workspace import Scratch, checkpoint

STANDARD_PAR = 72

# Relative error tolerance for an adjusted score.
_TOLERANCE = 3e-5


def fit_course_effects(results: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate an average player's score at each course, normalised to par 72.

    Each score is modelled as the overall mean plus a player effect plus a course effect, fitted by
    ridge regression with the given ``penalty``. Iterations run over one row per player and course,
    with a numeric surrogate key in place of the long course name.
    """
    score = (col("strokes") / col("hole_par") * STANDARD_PAR).alias("score")
    is_valid = (
        has_complete_key(["player_id", "course"])
        & (col("strokes") > 0)
        & (col("hole_par") > 0)
    )
    scores = results.filter(is_valid).select("player_id", "course", score)
    row_count = col("row_count")
    avg_score = col("avg_score")
    with Scratch(results.sparkSession) as scratch:
        courses, metrics = scratch.store_with(
            "courses",
            scores.groupBy("course")
            .agg(count("*").alias("row_count"), avg("score").alias("avg_score"))
            .withColumn("course_no", monotonically_increasing_id()),
            mean=zeroifnull(F.sum(row_count * avg_score) / F.sum(row_count)),
        )
        global_mean = metrics["mean"]
        visits = scratch.store(
            "visits",
            lookup_join(scores, courses.select("course", "course_no"), ["course"])
            .groupBy("player_id", "course_no")
            .agg(
                count("*").alias("starts"),
                F.sum(col("score") - global_mean).alias("over_mean"),
            ),
        )
        initial_state = courses.withColumn(
            "value", (avg_score - global_mean) * row_count / (row_count + penalty)
        )
        adjusted_score = global_mean + col("value")
        hot_keys = {
            key: find_hot_keys(visits, [key]) for key in ("player_id", "course_no")
        }
        update_fn = partial(_update_effects, visits, hot_keys, penalty)
        solution = solve(
            initial_state, update_fn, _TOLERANCE * F.abs(adjusted_score), scratch
        )
        return checkpoint(
            solution.select(
                "course", row_count, avg_score, adjusted_score.alias("adjusted_score")
            )
        )


@job
def adjusted_course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate player-adjusted course difficulty from scores alone, so every course is covered."""
    return fit_course_effects(clean_results(spark, data_dir))


def group_courses(results: DataFrame) -> DataFrame:
    """Group courses into connected components, linking courses that share a player."""
    visits = checkpoint(
        results.select("player_id", "course").dropna(subset="course").distinct()
    )
    edges = link_by(visits.dropna(), "course", shared="player_id")
    courses = checkpoint(
        with_component(
            visits.select("course").distinct(), "course", edges, "group_name"
        )
    )
    group_sizes = courses.groupBy("group_name").agg(count("*").alias("group_size"))
    return lookup_join(courses, group_sizes, ["group_name"])


@job
def comparable_course_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of comparable courses. Scores cannot be compared across groups."""
    return group_courses(clean_results(spark, data_dir))


def _update_effects(
    visits: DataFrame, hot: dict[str, HotKeys], penalty: float, courses: DataFrame
) -> DataFrame:
    """Fit player effects given the course effects in ``value``, then refit the course effects."""
    starts = col("starts")
    weight = F.sum(starts) + penalty

    def estimate_effect(other_effect_col: str) -> Column:
        return F.sum(col("over_mean") - starts * col(other_effect_col)) / weight

    player_effects = (
        lookup_join(
            visits,
            courses.select("course_no", "value"),
            ["course_no"],
            hot=hot["course_no"],
        )
        .groupBy("player_id")
        .agg(estimate_effect("value").alias("effect"), (penalty / weight).alias("held"))
    )
    # The step reflects only the fraction of a course-effect shift not absorbed by player effects.
    # Dividing by that fraction, the diagonal dominance margin, bounds the error (Varah, 1975).
    dominance_margin = (penalty + F.sum(starts * col("held"))) / weight
    targets = (
        lookup_join(visits, player_effects, ["player_id"], hot=hot["player_id"])
        .groupBy("course_no")
        .agg(
            estimate_effect("effect").alias("target"), dominance_margin.alias("visible")
        )
    )
    step = col("target") - col("value")
    return courses.join(targets, "course_no").withColumns(
        {"step": step, "error": F.abs(step) / col("visible")}
    )
