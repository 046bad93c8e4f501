"""Performance over time: rolling player form, cut streaks and tournament field strength."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    struct,
    try_add,
    when,
)

from yardbook.catalog import job
from yardbook.functions.measures import settled, rounded_mean
from yardbook.functions.parsing import parse_date
from yardbook.operators.joins import lookup_join
from yardbook.operators.keys import has_complete_key
from yardbook.operators.ranking import Ranking, with_ranks
from yardbook.operators.sequences import with_lookback_columns, with_run_numbers
from yardbook.plans.cleaning import clean_results
from yardbook.rules import EVENT_KEY, PLAYER_SEASON_KEY
from yardbook.workspace import checkpoint

# Sort order for a player's starts; the ID breaks ties between events ending on the same day.
_SCHEDULE_ORDER = ("event_date", "tournament_id")


def dated_starts(cleaned: DataFrame, *columns: str) -> DataFrame:
    """Return the results that have a player ID, a tournament ID and a parseable date."""
    event_date = parse_date(col("event_date")).alias("event_date")
    starts = cleaned.select("player_id", "tournament_id", event_date, *columns)
    return starts.filter(has_complete_key(["player_id", *_SCHEDULE_ORDER]))


def with_form(cleaned: DataFrame, starts: int) -> DataFrame:
    """Add each player's rolling mean SG over the previous ``starts`` and days since last start."""

    def build_lookback_columns(player_window: WindowSpec) -> dict[str, Column]:
        trailing_window = player_window.rowsBetween(-starts, -1)
        return {
            "measured_starts": count("sg_total").over(trailing_window),
            "form": avg("sg_total").over(trailing_window),
            "days_since_last": datediff(
                "event_date", lag("event_date").over(player_window)
            ),
        }

    dated = dated_starts(cleaned, "sg_total")
    with_history = with_lookback_columns(
        dated, ["player_id"], _SCHEDULE_ORDER, starts, build_lookback_columns
    )
    return with_history.withColumn("form", settled("form"))


@job
def rolling_form(spark: SparkSession, data_dir: str, starts: int = 10) -> DataFrame:
    """Compute each player's rolling mean SG before every tournament."""
    return with_form(clean_results(spark, data_dir), starts)


def find_cut_streaks(cleaned: DataFrame) -> DataFrame:
    """Find each player's longest streak of cuts made (earliest on ties) and current streak."""
    made_cut = col("made_cut").eqNullSafe(1)
    streak_length = col("length")
    # Gaps and islands: each run is a streak plus the missed cut that ends it.
    dated = dated_starts(cleaned, "made_cut")
    numbered = with_run_numbers(
        dated, ["player_id"], _SCHEDULE_ORDER, ends_run=~made_cut, name="run"
    )
    runs = numbered.groupBy("player_id", "run").agg(
        count("*").alias("starts"),
        count_if(made_cut).alias("length"),
        F.min(when(made_cut, col("event_date"))).alias("first_date"),
        F.max(when(made_cut, col("event_date"))).alias("last_date"),
    )
    longest_streak = F.min(struct(-streak_length, "run", "first_date", "last_date"))
    is_active = streak_length == col("starts")
    return runs.groupBy("player_id").agg(
        F.sum("starts").alias("starts"),
        F.max(streak_length).alias("longest_streak"),
        longest_streak["first_date"].alias("streak_start"),
        longest_streak["last_date"].alias("streak_end"),
        F.max(when(is_active, streak_length).otherwise(0)).alias("current_streak"),
    )


@job
def cut_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest and current streak of consecutive cuts made."""
    return find_cut_streaks(clean_results(spark, data_dir))


def rank_field_strength(cleaned: DataFrame) -> DataFrame:
    """Rank each season's tournaments by their entrants' mean SG in the preceding season."""
    cleaned = checkpoint(cleaned.select(*EVENT_KEY, "player_id", "sg_total"))
    ratings = (
        cleaned.filter(has_complete_key(["player_id", "sg_total"]))
        .groupBy(try_add("season", lit(1)).alias("season"), "player_id")
        .agg(avg("sg_total").alias("rating"))
    )
    event_stats = (
        lookup_join(
            cleaned.filter(has_complete_key(EVENT_KEY)),
            ratings,
            PLAYER_SEASON_KEY,
            "left",
        )
        .groupBy(*EVENT_KEY)
        .agg(
            count("*").alias("entrants"),
            count("rating").alias("rated_entrants"),
            rounded_mean("rating").alias("strength"),
        )
    )
    strength_ranking = Ranking("strength_rank", "strength", rank_missing=False)
    return with_ranks(event_stats, [strength_ranking], ["season"])


@job
def field_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tournament's field strength, since strokes gained is relative to the field."""
    return rank_field_strength(clean_results(spark, data_dir))
