"""Apply the feed of late-arriving results and corrections to stored tables.

Each message contains a full result record. The latest message for a (tournament, player) key
replaces every stored row with that key, which also removes any stored duplicates of it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from yardbook.catalog import job
from yardbook.functions.measures import rounded_mean
from yardbook.operators.joins import lookup_join, split_by_bloom_filter
from yardbook.operators.keys import count_rows_per_key, has_complete_key, latest_per_key
from yardbook.operators.ranking import with_ranks
from yardbook.plans.cleaning import clean, is_reported_season
from yardbook.plans.courses import difficulty_ranking
from yardbook.plans.player_seasons import (
    player_season_table,
    summarise_seasons_with_names,
    with_season_ranks,
    with_trend,
)
from yardbook.rules import FIRST_SEASON, MIN_TOURNAMENTS, RESULT_KEY, SG_MEASURES
from yardbook.sources.layout import ENVELOPE_COLUMNS, FILLER_COLUMNS
from yardbook.sources.season_table import SeasonTable
from yardbook.sources.tables import read_feed, read_results
from yardbook.workspace import checkpoint, checkpoint_with_metrics, create_unique_folder

# Sort columns that order messages from oldest to newest.
MESSAGE_ORDER = ("sent_at", "message_id")


def latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest message per tournament and player, ignoring incomplete keys."""
    return latest_per_key(
        feed.filter(has_complete_key(RESULT_KEY)), RESULT_KEY, MESSAGE_ORDER
    )


def message_version() -> Column:
    """Return a sortable version struct. Rows that did not come from the feed sort oldest."""
    return struct(*MESSAGE_ORDER)


def apply_feed(results: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``results`` with the latest message for each key upserted.

    Unique keys need no deduplication, so only messages with a possibly duplicate key are sorted.
    """
    messages = feed.filter(has_complete_key(RESULT_KEY))
    is_duplicate = col("copies") > 1
    key_counts, metrics = checkpoint_with_metrics(
        count_rows_per_key(messages, RESULT_KEY), contested=count_if(is_duplicate)
    )
    unchanged = lookup_join(
        results, key_counts.select(*RESULT_KEY), RESULT_KEY, "left_anti"
    )
    duplicate_keys = key_counts.filter(is_duplicate)
    possible_duplicates, unique = split_by_bloom_filter(
        messages, duplicate_keys, RESULT_KEY, metrics["contested"]
    )
    latest = latest_messages(possible_duplicates).unionByName(unique)
    return unchanged.unionByName(latest.select(*results.columns))


def store_results(results: DataFrame, location: str) -> SeasonTable:
    """Open or create a results table that records each row's source message, if any."""
    envelope = {
        name: lit(None).cast(data_type) for name, data_type in ENVELOPE_COLUMNS.items()
    }
    initial_rows = results.drop(*FILLER_COLUMNS).withColumns(envelope)
    return SeasonTable.open(
        results.sparkSession, location, lambda: initial_rows, ["tournament_id"]
    )


def upsert_feed(table: SeasonTable, feed: DataFrame) -> set[int | None]:
    """Upsert messages into a table from ``store_results`` and return the rewritten seasons.

    Only messages newer than the stored row are applied, so the feed can arrive in any order and
    in any number of batches, and replaying a batch writes nothing. Only the buckets for the
    feed's tournaments are read, and only changed buckets are written. Rows older than their key's
    latest message are deleted even if that message is already stored, so a rerun recovers from
    an interrupted merge.
    """
    latest = checkpoint(latest_messages(feed).select(*table.schema.names))
    incoming_versions = latest.select(*RESULT_KEY, message_version().alias("offered"))
    is_outdated = coalesce(message_version() < col("offered"), lit(False))
    matched_rows = lookup_join(
        table.read_buckets_of(latest), incoming_versions, RESULT_KEY
    )
    matched_keys = checkpoint(
        matched_rows.select(*RESULT_KEY, "season", is_outdated.alias("outdated"))
    )
    to_delete = matched_keys.filter("outdated")
    up_to_date = matched_keys.filter(~col("outdated"))
    to_insert = lookup_join(
        latest, up_to_date.select(*RESULT_KEY), RESULT_KEY, "left_anti"
    )
    partitions = table.parts_of(
        to_delete.drop("outdated").union(to_insert.select(*RESULT_KEY, "season"))
    )
    if partitions:
        unchanged = lookup_join(
            table.read(partitions), incoming_versions, RESULT_KEY, "left"
        ).filter(~is_outdated)
        table.replace(partitions, unchanged.drop("offered").unionByName(to_insert))
    return set(partitions.values())


def rejected_messages(feed: DataFrame) -> DataFrame:
    """Return the distinct messages that cannot be applied because their key is incomplete."""
    return feed.filter(~has_complete_key(RESULT_KEY)).distinct()


@job
def merge_result_feed(
    spark: SparkSession, data_dir: str, output_folder: str = ""
) -> DataFrame:
    """Store the results as a table, upsert the feed into it and return the merged rows."""
    output_folder = output_folder or create_unique_folder(spark, "merged")
    table = store_results(read_results(spark, data_dir), f"{output_folder}/results")
    feed = read_feed(spark, data_dir)
    upsert_feed(table, feed)
    rejected_messages(feed).write.parquet(f"{output_folder}/rejected", mode="overwrite")
    return table.read().drop("sent_at")


def refresh_seasons(
    table: SeasonTable,
    results: DataFrame,
    players: DataFrame,
    first_season: int = FIRST_SEASON,
    min_tournaments: int = MIN_TOURNAMENTS,
) -> set[int | None]:
    """Incrementally refresh a stored player table and return the rewritten seasons.

    Deduplication, summaries and trends depend only on a player's own results, so only ``players``,
    whose results changed, are recomputed. A season is re-ranked and rewritten only if one of its
    rows changed, including a trend change caused by an earlier season.
    """
    players = checkpoint(players.select("player_id").distinct())
    projected = results.select(
        *RESULT_KEY, "season", "player", "made_cut", "finish", *SG_MEASURES
    )
    affected_results = checkpoint(
        lookup_join(projected, players, ["player_id"], "left_semi")
    )
    summaries = summarise_seasons_with_names(clean(affected_results, first_season))
    current = checkpoint(with_trend(summaries))

    previous = lookup_join(
        table.read().select(*current.columns), players, ["player_id"], "left_semi"
    )
    partitions = _find_changed_partitions(table, checkpoint(previous), current)
    if partitions:
        stored = table.read(partitions).select(*current.columns)
        unaffected = lookup_join(stored, players, ["player_id"], "left_anti")
        merged = unaffected.unionByName(
            current.filter(col("season").isin(*partitions.values()))
        )
        table.replace(partitions, with_season_ranks(merged, min_tournaments))
    return set(partitions.values())


@job
def refresh_player_seasons(
    spark: SparkSession, data_dir: str, output_folder: str = ""
) -> DataFrame:
    """Store the player table by season, then rewrite only the partitions that the feed changes."""
    location = f"{output_folder or create_unique_folder(spark, 'refreshed')}/player_season_stats"
    results = read_results(spark, data_dir)
    feed = read_feed(spark, data_dir)
    table = SeasonTable.open(
        spark, location, lambda: player_season_table(clean(results))
    )
    refresh_seasons(
        table,
        apply_feed(results, feed),
        players=feed.filter(has_complete_key(RESULT_KEY)),
    )
    return table.read()


def compare_course_ranks(results: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each course's mean SG and difficulty rank before and after applying the feed.

    An upserted key has exactly one row, so the results only need cleaning once: the cleaned rows
    after the feed are the rows that were not replaced, plus the latest messages.
    """
    in_before = col("before")
    in_after = col("after")
    latest = latest_messages(feed)
    replaced_keys = latest.select(*RESULT_KEY, lit(True).alias("replaced"))
    stored = lookup_join(clean(results), replaced_keys, RESULT_KEY, "left").select(
        "course",
        "sg_total",
        lit(True).alias("before"),
        col("replaced").isNull().alias("after"),
    )
    incoming = latest.filter(is_reported_season()).select(
        "course", "sg_total", lit(False), lit(True)
    )
    status = when(~bool_or(in_before), "added").when(~bool_or(in_after), "removed")
    courses = (
        stored.union(incoming)
        .groupBy("course")
        .agg(
            status.otherwise("both").alias("status"),
            rounded_mean(when(in_before, col("sg_total"))).alias("avg_before"),
            rounded_mean(when(in_after, col("sg_total"))).alias("avg_after"),
        )
    )
    rankings = [
        difficulty_ranking(f"rank_{snapshot}", f"avg_{snapshot}")
        for snapshot in ("before", "after")
    ]
    rank_change = col("rank_after") - col("rank_before")
    return with_ranks(courses, rankings).withColumn("rank_change", rank_change)


@job
def course_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving results and corrections change the course difficulty ranking."""
    return compare_course_ranks(
        read_results(spark, data_dir), read_feed(spark, data_dir)
    )


def _find_changed_partitions(
    table: SeasonTable, previous: DataFrame, current: DataFrame
) -> dict[str, int | None]:
    """Return the partitions for seasons whose rows differ between ``previous`` and ``current``.

    Hashes of identical rows cancel under XOR, so a non-zero checksum proves a change without
    shuffling the rows. A zero checksum is inconclusive, so those seasons are compared row by row.
    """
    checksum = bit_xor(xxhash64(*current.columns)).alias("checksum")
    season_checksums = previous.unionByName(current).groupBy("season").agg(checksum)
    changed = table.parts_of(season_checksums.filter(col("checksum") != 0))
    needs_diff = ~col("season").isin(list(changed.values()))
    return changed | table.parts_of(
        _in_only_one(previous.filter(needs_diff), current.filter(needs_diff))
    )


def _in_only_one(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the symmetric difference of two DataFrames, assuming neither has duplicate rows."""
    return (
        first.unionByName(second)
        .groupBy(*first.columns)
        .count()
        .filter(col("count") == 1)
    )
