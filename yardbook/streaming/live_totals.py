"""Season and course aggregates, updated incrementally as corrections replace earlier results."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from yardbook.catalog import job
from yardbook.functions.measures import alias_columns, settled, strokes_vs_par
from yardbook.operators.joins import lookup_join, size_in_bytes, with_join_hint
from yardbook.operators.ranking import Ranking, with_ranks
from yardbook.plans.cleaning import is_reported_season
from yardbook.plans.corrections import MESSAGE_ORDER, latest_messages, message_version
from yardbook.plans.courses import difficulty_ranking
from yardbook.rules import PLAYER_SEASON_KEY, RESULT_KEY
from yardbook.sources.layout import build_schema
from yardbook.sources.tables import read_feed
from yardbook.streaming.arrivals import replay_feed, create_checkpointed_writer
from yardbook.streaming.upsert_table import UpsertTable
from yardbook.workspace import Scratch, checkpoint_with_metrics, create_unique_folder

# Decimal sums are exact, so retracting a result leaves no rounding error.
# An amount that overflows the type (infinite or beyond 10**13) is tracked as ``outsized``. It is
# counted but not summed, and is added from the stored latest messages when the totals are read.
_AMOUNT, _SUM = "decimal(28,15)", "decimal(38,15)"


@dataclass(frozen=True)
class LiveTotals:
    """Sums per group over the latest message of each tournament and player, in reported seasons.

    Maintains two tables in a folder: the latest messages (``winners``) and the sums (``totals``).
    Each micro-batch adds its latest messages and retracts the ones they supersede. It reads only
    the affected buckets and shuffles only the affected keys and groups, so a course with many
    results costs no more than any other.
    """

    group_by: Sequence[str]
    columns: Sequence[str]
    amounts: Callable[[], Mapping[str, Column]]

    def follow(self, feed: DataFrame, folder: str) -> DataStreamWriter:
        """Return a stream writer that updates the totals in ``folder`` from ``feed``."""
        return create_checkpointed_writer(self._narrow(feed), folder).foreachBatch(
            lambda batch_df, batch_id: self.apply_batch(batch_df, batch_id, folder)
        )

    def replay(self, archive_df: DataFrame, folder: str) -> None:
        """Build the totals in ``folder`` by streaming archived messages."""
        replay_feed(self._narrow(archive_df), lambda feed: self.follow(feed, folder))

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return ``row_count`` and each amount's ``NAME_count`` and two-part sum, per group.

        ``NAME_sum`` is the exact decimal sum, and ``NAME_outsized`` sums any overflowing values.
        """
        totals_table = self._totals(spark, folder)
        batch_id = totals_table.next_batch()
        totals_df, metrics = checkpoint_with_metrics(
            totals_table.before(batch_id).filter(col("row_count") > 0),
            outsized=F.sum("outsized"),
        )
        overflow_sums = {
            f"{name}_outsized": F.sum(
                when(_is_amount_overflow(amount), amount.cast("double"))
            )
            for name, amount in self.amounts().items()
        }
        if not metrics["outsized"]:
            return totals_df.withColumns(
                dict.fromkeys(overflow_sums, lit(None).cast("double"))
            )
        latest_df = self._winners(spark, folder).before(batch_id)
        latest_df = latest_df.filter(
            is_reported_season() & (self._outsized_amounts() > 0)
        )
        overflow_df = latest_df.groupBy(*self.group_by).agg(
            *alias_columns(overflow_sums)
        )
        return lookup_join(totals_df, overflow_df, self.group_by, "left")

    def apply_batch(self, batch_df: DataFrame, batch_id: int, folder: str) -> None:
        """Apply one micro-batch to both tables. This operation is idempotent."""
        spark = batch_df.sparkSession
        latest_table = self._winners(spark, folder)
        totals_table = self._totals(spark, folder)
        with Scratch(spark) as scratch:
            incoming_df, metrics = scratch.store_with(
                "offered", latest_messages(batch_df), size=size_in_bytes(batch_df)
            )
            existing_df = latest_table.before(
                batch_id, only=with_join_hint(incoming_df, metrics["size"])
            )
            changelog_df, metrics = scratch.store_with(
                "changes",
                _compute_changelog(incoming_df, existing_df),
                size=size_in_bytes(batch_df),
            )
            latest_table.upsert(changelog_df.filter("added").drop("added"), batch_id)

            reported_df = changelog_df.filter(is_reported_season())
            groups_df = with_join_hint(
                reported_df.select(*self.group_by).distinct(), metrics["size"]
            )
            terms_df = self._signed_terms(reported_df).unionByName(
                totals_table.before(batch_id, only=groups_df)
            )
            sums = (
                F.sum(name).alias(name)
                for name in terms_df.columns
                if name not in self.group_by
            )
            totals_table.upsert(terms_df.groupBy(*self.group_by).agg(*sums), batch_id)

    def _narrow(self, feed: DataFrame) -> DataFrame:
        return feed.select(*RESULT_KEY, *MESSAGE_ORDER, *self.columns)

    def _signed_terms(self, changelog_df: DataFrame) -> DataFrame:
        terms = {"row_count": lit(1), "outsized": self._outsized_amounts()}
        for name, amount in self.amounts().items():
            decimal_amount = amount.try_cast(_AMOUNT)
            terms |= {
                f"{name}_sum": decimal_amount,
                f"{name}_count": amount.isNotNull().cast("int"),
            }
        deltas = (
            when(col("added"), x).otherwise(-x).alias(name) for name, x in terms.items()
        )
        return changelog_df.select(*self.group_by, *deltas)

    def _outsized_amounts(self) -> Column:
        return sum(
            _is_amount_overflow(amount).cast("int")
            for amount in self.amounts().values()
        )

    def _winners(self, spark: SparkSession, folder: str) -> UpsertTable:
        schema = build_schema(*RESULT_KEY, *MESSAGE_ORDER, *self.columns)
        return UpsertTable(spark, f"{folder}/winners", schema, RESULT_KEY)

    def _totals(self, spark: SparkSession, folder: str) -> UpsertTable:
        amount_fields = (
            f"{name}_sum {_SUM}, {name}_count bigint" for name in self.amounts()
        )
        count_fields = "row_count bigint, outsized bigint"
        schema = ", ".join([build_schema(*self.group_by), count_fields, *amount_fields])
        return UpsertTable(spark, f"{folder}/totals", schema, self.group_by)


SEASON_TOTALS = LiveTotals(
    group_by=PLAYER_SEASON_KEY,
    columns=("season", "made_cut", "sg_total"),
    amounts=lambda: {"cuts": col("made_cut"), "sg": col("sg_total")},
)

# Grouped by tournament as well, so that each course's tournament count is exact.
COURSE_TOTALS = LiveTotals(
    group_by=("course", "tournament_id"),
    columns=("season", "course", "strokes", "hole_par", "sg_total"),
    amounts=lambda: {"over_par": strokes_vs_par(), "sg": col("sg_total")},
)


def read_live_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total leaderboard as of the last batch applied by ``SEASON_TOTALS``."""
    seasons_df = SEASON_TOTALS.read(spark, folder).select(
        *PLAYER_SEASON_KEY,
        col("row_count").alias("tournaments_played"),
        _sum("cuts").cast("bigint").alias("cuts_made"),
        settled(_sum("sg")).alias("sum_sg_total"),
        _mean("sg").alias("avg_sg_total"),
    )
    return with_ranks(
        seasons_df, [Ranking("sum_sg_total_rank", "sum_sg_total")], ["season"]
    )


def read_live_course_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Return the course ranking as of the last batch applied by ``COURSE_TOTALS``."""
    tournaments_df = COURSE_TOTALS.read(spark, folder)
    sums = (
        F.sum(name).alias(name)
        for name in tournaments_df.drop(*COURSE_TOTALS.group_by).columns
    )
    courses_df = (
        tournaments_df.groupBy("course")
        .agg(count("*").alias("tournaments_hosted"), *sums)
        .select(
            "course",
            "row_count",
            "tournaments_hosted",
            _mean("over_par").alias("avg_strokes_vs_par"),
            _mean("sg").alias("avg_sg_total"),
        )
    )
    return with_ranks(courses_df, [difficulty_ranking()])


@job
def stream_season_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed into season totals, and return the leaderboard."""
    folder = create_unique_folder(spark, "season-totals")
    SEASON_TOTALS.replay(read_feed(spark, data_dir), folder)
    return read_live_leaderboard(spark, folder)


@job
def stream_course_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed into course totals, and return the course ranking."""
    folder = create_unique_folder(spark, "course-totals")
    COURSE_TOTALS.replay(read_feed(spark, data_dir), folder)
    return read_live_course_difficulty(spark, folder)


def _compute_changelog(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return new or newer messages (``added`` true) and those they supersede (``added`` false)."""

    def pack_as_struct(messages_df: DataFrame, name: str, added: bool) -> DataFrame:
        row_struct = struct(*messages_df.columns, lit(added).alias("added")).alias(name)
        return messages_df.select(
            *RESULT_KEY, message_version().alias(f"{name}_version"), row_struct
        )

    return (
        pack_as_struct(incoming_df, "new", added=True)
        .join(pack_as_struct(existing_df, "old", added=False), list(RESULT_KEY), "left")
        .filter(col("old").isNull() | (col("new_version") > col("old_version")))
        .select(inline(array_compact(array("new", "old"))))
    )


def _is_amount_overflow(amount: Column) -> Column:
    return amount.isNotNull() & amount.try_cast(_AMOUNT).isNull()


def _sum(name: str) -> Column:
    total = zeroifnull(col(f"{name}_sum").cast("double")) + zeroifnull(
        f"{name}_outsized"
    )
    return when(col(f"{name}_count") > 0, total)


def _mean(name: str) -> Column:
    return settled(try_divide(_sum(name), col(f"{name}_count")))
