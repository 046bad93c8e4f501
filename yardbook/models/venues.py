"""Entity resolution for venues. Courses have no identifier other than a free-text name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    try_divide,
)

from yardbook.catalog import job
from yardbook.functions.measures import settled
from yardbook.functions.names import normalise_name, typo_signatures
from yardbook.operators.components import link_by, with_component
from yardbook.operators.joins import lookup_join
from yardbook.operators.ordering import with_previous_period
from yardbook.operators.ranking import with_ranks
from yardbook.plans.cleaning import clean_results
from yardbook.plans.courses import difficulty_ranking
from yardbook.workspace import checkpoint

# Course names have the format "Name - Town, Region".
_LOCATION_PATTERN = r"(?s).*\h-\h(.*)"

# Distinguishes layouts at the same club: a number, or a label in parentheses or quotes.
_LAYOUT_PATTERN = r'[0-9]+|\([^)]*\)|"[^"]*"'


def match_venues(results: DataFrame) -> DataFrame:
    """Map each course name to a canonical venue and rank the venues by pooled mean SG.

    Names match if they differ only in case, accents, punctuation and spacing, or by a typo, or if
    the venue was renamed. The canonical name is the spelling with the most results.
    """
    events = checkpoint(
        results.filter(col("course").isNotNull())
        .groupBy("course", "tournament_name", "season")
        .agg(
            count("*").alias("row_count"),
            count("sg_total").alias("measured"),
            F.sum("sg_total").alias("gained"),
        )
        .withColumn("name", normalise_name(col("course")))
    )
    spellings = events.groupBy("course", "name").agg(
        *(F.sum(metric).alias(metric) for metric in ("row_count", "measured", "gained"))
    )
    edges = _link_misspellings(events).union(_link_renamed_venues(events))
    spellings = checkpoint(with_component(spellings, "name", edges, "venue_key"))
    venues = spellings.groupBy("venue_key").agg(
        F.min(struct(-col("row_count"), "course"))["course"].alias("venue"),
        count("*").alias("spellings"),
        F.sum("row_count").alias("venue_rows"),
        settled(try_divide(F.sum("gained"), F.sum("measured"))).alias("avg_sg_total"),
    )
    courses = spellings.select("course", "row_count", "venue_key")
    return lookup_join(
        courses, with_ranks(venues, [difficulty_ranking()]), ["venue_key"]
    ).drop("venue_key")


@job
def match_course_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge misspelt and renamed courses so that each venue has one difficulty rank."""
    return match_venues(clean_results(spark, data_dir))


def _link_misspellings(events: DataFrame) -> DataFrame:
    names = events.select("name").distinct()
    signatures = names.withColumn("signature", explode(typo_signatures(col("name"))))
    return link_by(checkpoint(signatures), "name", shared="signature")


def _link_renamed_venues(events: DataFrame) -> DataFrame:
    """Link two course names when one replaces the other for the same event, location and layout.

    The old name's last season across all events must precede the new name's first. This avoids
    merging neighbouring courses that alternate as hosts.
    """
    season_ranges = events.groupBy("name").agg(
        F.min("season").alias("first_used"), F.max("season").alias("last_used")
    )
    match_key = struct(
        normalise_name(col("tournament_name")).alias("event"),
        normalise_name(regexp_extract("course", _LOCATION_PATTERN, 1)).alias("place"),
        normalise_name(
            array_join(regexp_extract_all("course", lit(_LAYOUT_PATTERN), 0), " ")
        ),
    )
    single_host_events = (
        events.withColumn("fixture", match_key)
        .filter((col("fixture.event") != "") & (col("fixture.place") != ""))
        .groupBy("fixture", "season")
        .agg(F.min("name").alias("name"), F.max("name").alias("other"))
        .filter(col("name") == col("other"))
    )
    lag_cols = {"old_name": "name", "old_last_used": "last_used"}
    return (
        with_previous_period(
            lookup_join(single_host_events, season_ranges, ["name"]),
            "fixture",
            "season",
            lag_cols,
        )
        .filter(col("old_last_used") < col("first_used"))
        .select("name", "old_name")
    )
