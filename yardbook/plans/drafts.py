"""Validate player tables against the rules their consumers rely on before publishing them.

A *draft* is one complete player table. Its source results are not available, so its ranks and
trend are recomputed from its own stored means and sums.
"""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count_if,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    rint,
    size,
    struct,
    try_divide,
    when,
)

from yardbook.catalog import job
from yardbook.functions.measures import settled
from yardbook.operators.joins import lookup_join
from yardbook.operators.profiling import nan_to_null
from yardbook.plans.cleaning import is_reported_season
from yardbook.plans.player_seasons import TREND_COLUMNS, with_season_ranks
from yardbook.rules import FIRST_SEASON, MIN_TOURNAMENTS, PLAYER_SEASON_KEY, SG_MEASURES
from yardbook.sources.published import PLAYER_TABLE, read_published
from yardbook.sources.tables import read_drafts
from yardbook.workspace import checkpoint, create_unique_folder

RULES = ("key", "counts", "means", "sum_ranks", "avg_ranks", "trend")
TOLERANCE = 1e-6

_DRAFT_KEY = ("draft_id", *PLAYER_SEASON_KEY)


def find_invalid_rows(
    drafts: DataFrame,
    first_season: int = FIRST_SEASON,
    min_tournaments: int = MIN_TOURNAMENTS,
) -> DataFrame:
    """Return ``draft_id``, ``row_id`` and ``broken_rules`` per invalid row. NaN counts as null.

    - ``key``: the season is a reported season and the player-season is unique within the draft.
      Rows that fail are excluded from the other rules.
    - ``counts``: wins <= top fives <= top tens <= starts, and cuts made do not exceed starts.
    - ``means``: each mean equals its sum divided by a possible number of starts with SG data.
    - ``sum_ranks``, ``avg_ranks``, ``trend``: the stored values match the recomputed ones.
    """
    df = nan_to_null(drafts)
    duplicate_keys = (
        df.groupBy(*_DRAFT_KEY).agg(F.count("*").alias("copies")).filter("copies > 1")
    )
    df = lookup_join(df, duplicate_keys, _DRAFT_KEY, "left", hot="copies")
    has_valid_key = col("copies").isNull() & is_reported_season(
        first_season
    ).eqNullSafe(True)
    key_violations = df.filter(~has_valid_key).select(
        "draft_id", "row_id", array(lit("key"))
    )

    metric_columns = [
        f"{statistic}_{measure}"
        for statistic in ("sum", "avg")
        for measure in SG_MEASURES
    ]
    derived_columns = [*(f"{column}_rank" for column in metric_columns), *TREND_COLUMNS]
    valid_key_rows = df.filter(has_valid_key).select(
        "row_id",
        *_DRAFT_KEY,
        "tournaments_played",
        *(settled(column).alias(column) for column in metric_columns),
        struct(*derived_columns).alias("stated"),
        _counts_are_valid().alias("counts"),
        reduce(and_, map(_mean_matches_sum, SG_MEASURES)).alias("means"),
    )
    player_window = Window.partitionBy("draft_id", "player_id").orderBy("season")
    previous_avg = lag("avg_sg_total").over(player_window)
    trend = dict(zip(TREND_COLUMNS, [previous_avg, col("avg_sg_total") - previous_avg]))
    recomputed = with_season_ranks(
        valid_key_rows.withColumns(trend), min_tournaments, within=["draft_id"]
    )

    def matches_stored(prefix: str) -> Column:
        names = (name for name in derived_columns if name.startswith(prefix))
        return reduce(
            and_, (_is_close(col(name), col("stated")[name]) for name in names)
        )

    checks = [
        col("counts"),
        col("means"),
        *map(matches_stored, ("sum_", "avg_", "sg_total_")),
    ]
    failures = (
        when(~passed.eqNullSafe(True), name) for name, passed in zip(RULES[1:], checks)
    )
    broken_rules = array_compact(array(*failures)).alias("broken_rules")
    checked_rows = recomputed.select("draft_id", "row_id", broken_rules)
    return checked_rows.filter(size("broken_rules") > 0).union(key_violations)


def validate_and_publish_drafts(drafts: DataFrame, output_folder: str) -> DataFrame:
    """Publish valid drafts unchanged, quarantine invalid rows and return a per-rule report.

    Nothing is written until every row has been checked. The outputs are ``published.parquet`` and
    ``quarantine.parquet``, and each run overwrites both.
    """
    violations = checkpoint(find_invalid_rows(drafts))
    rejected_draft_ids = violations.select("draft_id").distinct()
    outputs = {
        "quarantine": lookup_join(drafts, violations.drop("draft_id"), ["row_id"]),
        "published": lookup_join(drafts, rejected_draft_ids, ["draft_id"], "left_anti"),
    }
    for name, df in outputs.items():
        df.write.parquet(f"{output_folder}/{name}.parquet", mode="overwrite")

    def summarise_rule(rule: str) -> Column:
        violates_rule = array_contains("broken_rules", rule)
        return struct(
            lit(rule).alias("rule_name"),
            count_if(col("broken_rules").isNull()).alias("row_count"),
            count_if(violates_rule).alias("failed_rows"),
            F.min(when(violates_rule, col("row_id"))).alias("first_failed_row"),
            (F.count("broken_rules") == 0).alias("published"),
        )

    return (
        drafts.select("draft_id")
        .unionByName(violations, allowMissingColumns=True)
        .groupBy("draft_id")
        .agg(array(*map(summarise_rule, RULES)).alias("outcomes"))
        .select("draft_id", inline("outcomes"))
    )


def audit_published(
    spark: SparkSession,
    published_folder: str,
    first_season: int = FIRST_SEASON,
    min_tournaments: int = MIN_TOURNAMENTS,
) -> DataFrame:
    """Return the invalid rows of a published player table, with their ``broken_rules``."""
    id_columns = {"draft_id": lit(0), "row_id": monotonically_increasing_id()}
    player_table = checkpoint(
        read_published(spark, published_folder, PLAYER_TABLE).withColumns(id_columns)
    )
    violations = find_invalid_rows(player_table, first_season, min_tournaments)
    return lookup_join(player_table, violations.drop("draft_id"), ["row_id"]).drop(
        *id_columns
    )


@job
def publish_checked_drafts(
    spark: SparkSession, data_dir: str, output_folder: str = ""
) -> DataFrame:
    """Publish the draft player tables that pass validation and report why the others failed."""
    return validate_and_publish_drafts(
        read_drafts(spark, data_dir),
        output_folder or create_unique_folder(spark, "drafts"),
    )


def _counts_are_valid() -> Column:
    played = col("tournaments_played")
    cuts = col("cuts_made")
    counts = [lit(0), *map(col, ("wins", "top_5_finishes", "top_10_finishes")), played]
    counts_ordered = reduce(
        and_, (lower <= upper for lower, upper in zip(counts, counts[1:]))
    )
    return counts_ordered & (played > 0) & (cuts.isNull() | cuts.between(0, played))


def _mean_matches_sum(measure: str) -> Column:
    """Check that the mean matches ``sum / k`` for a possible start count k, or both are null.

    ``sum / k`` is monotonic, so only values near ``sum / mean`` and the largest k need testing.
    """
    mean = col(f"avg_{measure}")
    total = col(f"sum_{measure}")
    played = col("tournaments_played")
    estimated_count = rint(try_divide(total, mean))
    candidates = [
        played,
        *(
            least(greatest(estimated_count + offset, lit(1)), played)
            for offset in (-1, 0, 1)
        ),
    ]
    has_match = reduce(
        or_, (_is_close(mean, try_divide(total, count)) for count in candidates)
    )
    return (mean.isNull() & total.isNull()) | ((played >= 1) & has_match)


def _is_close(left: Column, right: Column) -> Column:
    return left.eqNullSafe(right) | (F.abs(left.cast("double") - right) <= TOLERANCE)
