"""Find missing strokes gained (SG) and attribute it to untracked courses, events or players.

Gaps are detected in the cleaned rows, matching what consumers of the published tables see. They
are then traced in the *detail* rows (the reported seasons before deduplication), because a value
dropped during cleaning may explain the gap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from yardbook.catalog import job
from yardbook.operators.joins import lookup_join
from yardbook.operators.keys import has_complete_key
from yardbook.operators.profiling import describe, missing_rate
from yardbook.plans.cleaning import clean, clean_results, is_reported_season
from yardbook.rules import EVENT_KEY, PLAYER_SEASON_KEY, SG_MEASURES
from yardbook.sources.tables import read_results
from yardbook.workspace import checkpoint


def find_keys_without_sg(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null ``keys`` whose rows all lack ``sg_total``, with their ``row_count``."""
    rates = missing_rate(df.filter(has_complete_key(keys)), "sg_total", keys)
    return rates.filter(col("missing_rows") == col("row_count")).select(
        *keys, "row_count"
    )


def filter_uncovered_courses(results: DataFrame) -> DataFrame:
    """Return the detail rows for courses that have no mean SG in the course table."""
    courses = find_keys_without_sg(clean(results), ["course"]).select("course")
    return lookup_join(
        results.filter(is_reported_season()), courses, ["course"], "left_semi"
    )


@job
def uncovered_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List courses without strokes gained, with the missing rate in their detail rows."""
    return missing_rate(
        filter_uncovered_courses(read_results(spark, data_dir)), "sg_total", ["course"]
    )


@job
def uncovered_course_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events at courses without strokes gained, with any SG value found in duplicate rows."""
    return (
        filter_uncovered_courses(read_results(spark, data_dir))
        .groupBy("course", "tournament_name", "season")
        .agg(count("*").alias("row_count"), F.max("sg_total").alias("sg_total"))
    )


def describe_scores(df: DataFrame) -> DataFrame:
    """Summarise par and score, using strokes versus par if available and raw strokes otherwise."""
    score_column = (
        "avg_strokes_vs_par" if "avg_strokes_vs_par" in df.columns else "strokes"
    )
    return describe(df, [score_column, "hole_par"])


@job
def uncovered_course_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile scores and par at untracked courses to assess if they can be ranked by strokes."""
    return describe_scores(filter_uncovered_courses(read_results(spark, data_dir)))


def trace_single_event_gaps(results: DataFrame) -> DataFrame:
    """Return the detail rows for player-seasons whose only cleaned result has no SG."""
    keys_without_sg = find_keys_without_sg(clean(results), PLAYER_SEASON_KEY).filter(
        col("row_count") == 1
    )
    return lookup_join(
        results.filter(is_reported_season()),
        keys_without_sg,
        PLAYER_SEASON_KEY,
        "left_semi",
    ).select(*PLAYER_SEASON_KEY, "player", "course", "tournament_name", "sg_total")


@job
def single_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the course and event for players whose only start in a season has no SG."""
    return trace_single_event_gaps(read_results(spark, data_dir))


def find_isolated_gaps(detail_rows: DataFrame) -> DataFrame:
    """Join each player-season without any SG to its events where other players have SG."""
    keys_without_sg = (
        detail_rows.filter(has_complete_key(PLAYER_SEASON_KEY))
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            count("*").alias("season_rows"),
            count_if(col("finish").isNull()).alias("missing_finishes"),
            count("sg_total").alias("measured_rows"),
        )
        .filter(col("measured_rows") == 0)
    )
    tracked_events = (
        missing_rate(
            detail_rows.filter(has_complete_key(EVENT_KEY)), "sg_total", EVENT_KEY
        )
        .filter(col("missing_rows").between(1, col("row_count") - 1))
        .select(*EVENT_KEY, col("missing_rate").alias("event_missing_rate"))
    )
    missing_sg_rows = lookup_join(
        detail_rows.filter(col("sg_total").isNull()), tracked_events, EVENT_KEY
    )
    output_columns = (
        "tournament_id",
        "season_rows",
        "missing_finishes",
        "event_missing_rate",
    )
    return (
        lookup_join(missing_sg_rows, keys_without_sg, PLAYER_SEASON_KEY)
        .select(*PLAYER_SEASON_KEY, *output_columns)
        .distinct()
    )


@job
def isolated_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List players with no strokes gained in a season despite playing in tracked events."""
    return find_isolated_gaps(_read_detail_rows(spark, data_dir))


@job
def course_search_coverage(
    spark: SparkSession, data_dir: str, pattern: str = "Velmora"
) -> DataFrame:
    """Compute the SG missing rate by season for courses matching a case-sensitive regex."""
    matching_rows = _read_detail_rows(spark, data_dir).filter(
        col("course").rlike(pattern)
    )
    return missing_rate(matching_rows, "sg_total", ["season"])


@job
def event_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the SG missing rate by season and event name."""
    return missing_rate(
        _read_detail_rows(spark, data_dir), "sg_total", ["season", "tournament_name"]
    )


@job
def sg_coverage_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SG measure's missing rate per stored season, to justify the season cutoff."""
    null_counts = (
        read_results(spark, data_dir)
        .groupBy("season")
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(col(measure).isNull()).alias(measure)
                for measure in SG_MEASURES
            ),
        )
    )
    rate = (col("missing_rows") / col("row_count")).alias("missing_rate")
    by_measure = null_counts.unpivot(
        ["season", "row_count"], None, "measure", "missing_rows"
    )
    return by_measure.select("season", "measure", "row_count", "missing_rows", rate)


def classify_coverage(cleaned: DataFrame) -> DataFrame:
    """Classify courses by when SG tracking began and count later seasons without SG."""
    season = col("season")
    sg_count = col("measured")
    first_sg_season = col("first_measured_season")
    season_counts = cleaned.groupBy("course", "season").agg(
        count("*").alias("rows"), count("sg_total").alias("measured")
    )
    first_sg_season_expr = F.min(when(sg_count > 0, season)).over(
        Window.partitionBy("course")
    )
    coverage = (
        when(F.min(first_sg_season).isNull(), "none")
        .when(F.min(first_sg_season) > F.min(season), "late")
        .otherwise("from_start")
    )
    return (
        season_counts.withColumn("first_measured_season", first_sg_season_expr)
        .groupBy("course")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(sg_count).alias("measured_rows"),
            F.min(season).alias("first_season"),
            F.min(first_sg_season).alias("first_measured_season"),
            coverage.alias("coverage"),
            count_if((season > first_sg_season) & (sg_count == 0)).alias(
                "lapsed_seasons"
            ),
        )
    )


@job
def course_coverage_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each course as never tracked, tracked late or tracked from its first season."""
    return classify_coverage(clean_results(spark, data_dir))


def explain_missing_sg(cleaned: DataFrame) -> DataFrame:
    """Attribute each missing ``sg_total`` to the row's broadest group that has no SG at all."""
    keys_by_level = {
        "course": ["course"],
        "event": EVENT_KEY,
        "player_season": PLAYER_SEASON_KEY,
    }
    cleaned = checkpoint(cleaned.select("course", *EVENT_KEY, "player_id", "sg_total"))
    missing_sg_rows = cleaned.filter(col("sg_total").isNull())
    cause = when(
        ~has_complete_key(["course", "tournament_id", "player_id"]), "unknown_key"
    )
    for level, keys in keys_by_level.items():
        keys_without_sg = find_keys_without_sg(cleaned, keys).select(
            *keys, lit(True).alias(f"blame_{level}")
        )
        missing_sg_rows = lookup_join(missing_sg_rows, keys_without_sg, keys, "left")
        cause = cause.when(col(f"blame_{level}"), level)
    season_total = F.sum("missing_rows").over(Window.partitionBy("season"))
    return (
        missing_sg_rows.groupBy("season", cause.otherwise("single_row").alias("cause"))
        .agg(count("*").alias("missing_rows"))
        .withColumn("missing_share", col("missing_rows") / season_total)
    )


@job
def missing_sg_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each season's missing SG into course, event, player and single-row gaps."""
    return explain_missing_sg(clean_results(spark, data_dir))


def _read_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_results(spark, data_dir).filter(is_reported_season())
