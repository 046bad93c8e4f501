"""Data quality checks for the stored results and the player table derived from them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
)

from yardbook.catalog import job
from yardbook.functions.parsing import is_placed, parse_date
from yardbook.operators.keys import count_rows_per_key, has_complete_key
from yardbook.plans.player_seasons import (
    is_known_player,
    is_regular,
    player_season_stats,
)
from yardbook.rules import MIN_TOURNAMENTS
from yardbook.sources.published import PLAYER_TABLE, read_published
from yardbook.sources.tables import is_published_folder, read_results

# Source SG values have two or three decimals, so a total may differ from its components' sum.
SG_TOLERANCE = 0.05

# Columns that should be constant within a tournament, keyed by their distinct-count alias.
_EVENT_ATTRIBUTES = {
    "seasons": "season",
    "courses": "course",
    "tournament_names": "tournament_name",
    "event_dates": "event_date",
}


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule for rows with no nulls in ``columns``; ``fails`` flags violations."""

    name: str
    columns: tuple[str, ...]
    fails: Column


def result_rules() -> list[Rule]:
    """Return the row-level validation rules for results."""
    made_cut = col("made_cut")
    finish = col("finish")
    invalid_cut_flag = (
        ~made_cut.isin(0, 1)
        | ((made_cut == 1) & (finish == "CUT"))
        | ((made_cut == 0) & is_placed(finish))
    )
    return [
        _sum_rule("t2g_sum", "sg_t2g", parts=("sg_arg", "sg_app", "sg_ott")),
        _sum_rule("total_sum", "sg_total", parts=("sg_putt", "sg_t2g")),
        Rule("cut_flag", ("made_cut", "finish"), invalid_cut_flag),
        Rule("rounds", ("n_rounds",), ~col("n_rounds").between(1, 4)),
        Rule("date", ("event_date",), parse_date(col("event_date")).isNull()),
    ]


def player_table_rules(min_tournaments: int = MIN_TOURNAMENTS) -> list[Rule]:
    """Return the player table's invariants. Invalid source results can violate the last two."""
    played, top_10, cuts = map(
        col, ("tournaments_played", "top_10_finishes", "cuts_made")
    )
    counts_ordered = col("top_5_finishes").between(col("wins"), top_10) & (
        top_10 <= played
    )
    qualifies = is_regular(min_tournaments) & is_known_player()
    return [
        Rule(
            "average_rank",
            ("season",),
            col("avg_sg_total_rank").isNotNull() != qualifies,
        ),
        Rule("total_rank", ("season",), col("sum_sg_total_rank").isNull()),
        Rule("finish_counts", ("season",), ~counts_ordered),
        Rule("cut_count", ("cuts_made",), ~cuts.between(top_10, played)),
        _sum_rule("total_sum", "avg_sg_total", parts=("avg_sg_putt", "avg_sg_t2g")),
    ]


def check_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Count checked and failed rows per season and rule in a single scan."""
    rule_counts = [
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(has_complete_key(rule.columns)).alias("checked_rows"),
            count_if(has_complete_key(rule.columns) & rule.fails).alias("failed_rows"),
        )
        for rule in rules
    ]
    per_season = df.groupBy("season").agg(array(*rule_counts).alias("outcomes"))
    return per_season.select("season", inline("outcomes"))


@job
def result_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count result rows that fail the SG sum, cut flag, round count or date checks."""
    return check_rules(read_results(spark, data_dir), result_rules())


@job
def player_table_checks(
    spark: SparkSession, data_dir: str, min_tournaments: int = MIN_TOURNAMENTS
) -> DataFrame:
    """Count rule violations in a computed or published player table."""
    if is_published_folder(spark, data_dir):
        player_table = read_published(spark, data_dir, PLAYER_TABLE)
    else:
        player_table = player_season_stats(spark, data_dir, min_tournaments)
    return check_rules(player_table, player_table_rules(min_tournaments))


def find_name_variants(results: DataFrame) -> DataFrame:
    """Find players with multiple name spellings and pick the most frequent one.

    Ties are broken by name in ascending order.
    """
    most_frequent = F.min(struct(-col("copies"), "player"))
    return (
        count_rows_per_key(results, ["player_id", "player"])
        .groupBy("player_id")
        .agg(
            count("*").alias("spellings"),
            most_frequent["player"].alias("usual_name"),
            F.max("copies").alias("usual_rows"),
            (F.sum("copies") - F.max("copies")).alias("other_rows"),
        )
        .filter(col("spellings") > 1)
    )


@job
def player_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List players with multiple name spellings, with one display name for each."""
    return find_name_variants(read_results(spark, data_dir))


def find_inconsistent_events(results: DataFrame) -> DataFrame:
    """Find tournaments with more than one season, course, name or date, ignoring nulls."""
    # Pre-aggregate duplicates, because four distinct counts expand the input four times.
    variants = (
        results.filter(col("tournament_id").isNotNull())
        .groupBy("tournament_id", *_EVENT_ATTRIBUTES.values())
        .count()
    )
    return (
        variants.groupBy("tournament_id")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                count_distinct(column).alias(name)
                for name, column in _EVENT_ATTRIBUTES.items()
            ),
        )
        .filter(greatest(*_EVENT_ATTRIBUTES) > 1)
    )


@job
def event_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tournaments whose conflicting attributes distort hosting counts and season totals."""
    return find_inconsistent_events(read_results(spark, data_dir))


def _sum_rule(name: str, total_column: str, parts: tuple[str, ...]) -> Rule:
    difference = col(total_column) - sum(col(part) for part in parts)
    return Rule(
        name, (total_column, *parts), F.round(F.abs(difference), 6) > SG_TOLERANCE
    )
