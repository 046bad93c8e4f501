"""Test that corrections are applied idempotently and rewrite only changed season partitions."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import xxhash64

from tests.made_up import message, make_result
from tests.support import (
    create_feed_df,
    create_results_df,
    assert_same_table,
    get_shuffle_row_counts,
    collect_sorted_rows,
)
from yardbook.plans import corrections
from yardbook.plans.cleaning import clean
from yardbook.plans.corrections import (
    apply_feed,
    refresh_seasons,
    rejected_messages,
    store_results,
    upsert_feed,
)
from yardbook.plans.player_seasons import player_season_table
from yardbook.sources.season_table import SeasonTable

STORED_RESULTS = [
    make_result(1, 1, 1.0, season=2018),
    make_result(2, 1, 2.0, season=2019),
    make_result(2, 1, 2.5, season=None),
    make_result(3, 1, 3.0, season=2020),
]
EARLIER_MESSAGES = [message(1, 0, 2, 1, 7.0, season=2019), message(2, 5, 3, 1, 7.0)]
LATER_MESSAGES = [
    message(3, 5, 3, 1, None),
    message(4, 1, 2, 1, 8.0),
    message(5, 0, 4, 1, season=2023),
]
NULL_KEY_MESSAGES = [message(6, 0, None, 1)] * 2
EXPECTED_MERGED_ROWS = [
    (1, 2018, 1.0, None),
    (2, 2020, 8.0, 4),
    (3, 2020, None, 3),
    (4, 2023, None, 5),
]


def get_partition_mtimes(table_path, season="*"):
    part_files = Path(table_path).glob(f"season={season}/**/*.parquet")
    return {path: path.stat().st_mtime_ns for path in part_files}


def read_table_rows(table):
    return collect_sorted_rows(
        table.read(), "tournament_id", "season", "sg_total", "message_id"
    )


def test_upsert_applies_latest_message_per_key_idempotently(spark, tmp_path):
    table = store_results(create_results_df(spark, STORED_RESULTS), str(tmp_path))
    feed_df = create_feed_df(
        spark, LATER_MESSAGES + EARLIER_MESSAGES + LATER_MESSAGES + NULL_KEY_MESSAGES
    )
    unaffected_mtimes = get_partition_mtimes(tmp_path, 2018)

    assert upsert_feed(table, feed_df) == {None, 2019, 2020, 2023}
    assert read_table_rows(table) == EXPECTED_MERGED_ROWS
    assert get_partition_mtimes(tmp_path, 2018) == unaffected_mtimes
    assert collect_sorted_rows(rejected_messages(feed_df), "message_id") == [(6,)]

    mtimes_after_upsert = get_partition_mtimes(tmp_path)
    assert upsert_feed(table, feed_df) == set()
    assert get_partition_mtimes(tmp_path) == mtimes_after_upsert


def test_late_arriving_message_does_not_overwrite_newer_record(spark, tmp_path):
    table = store_results(create_results_df(spark, STORED_RESULTS), str(tmp_path))
    upsert_feed(table, create_feed_df(spark, LATER_MESSAGES))
    assert upsert_feed(table, create_feed_df(spark, EARLIER_MESSAGES)) == set()
    assert read_table_rows(table) == EXPECTED_MERGED_ROWS


def fail_after_write(patch, write_count):
    """Patch the Parquet writer to raise InterruptedError once `write_count` writes complete."""
    original_write = DataFrameWriter.parquet
    completed_writes = []

    def write_and_count(*args, **kwargs):
        completed_writes.append(original_write(*args, **kwargs))
        if len(completed_writes) == write_count:
            raise InterruptedError

    patch.setattr(DataFrameWriter, "parquet", write_and_count)


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_retry_recovers_from_interrupted_upsert(spark, tmp_path, monkeypatch, writes):
    table = store_results(create_results_df(spark, STORED_RESULTS), str(tmp_path))
    feed_df = create_feed_df(spark, LATER_MESSAGES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_write(patch, writes)
        upsert_feed(table, feed_df)
    upsert_feed(table, feed_df)
    assert read_table_rows(table) == EXPECTED_MERGED_ROWS
    assert upsert_feed(table, feed_df) == set()


def test_initial_load_reruns_only_if_incomplete(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_after_write(patch, 1)
        SeasonTable.open(
            spark, str(tmp_path), lambda: create_results_df(spark, STORED_RESULTS[:1])
        )
    SeasonTable.open(
        spark, str(tmp_path), lambda: create_results_df(spark, STORED_RESULTS)
    )
    assert SeasonTable.open(spark, str(tmp_path), pytest.fail).read().count() == len(
        STORED_RESULTS
    )


def test_single_message_upsert_reads_and_writes_only_target_bucket(spark, tmp_path):
    table = store_results(
        create_results_df(spark, [make_result(event) for event in range(40)]),
        str(tmp_path),
    )
    feed_df = create_feed_df(spark, [message(1, 0, 7, 1, 2.0)])
    (target_partition,) = table.parts_of(feed_df)
    other_files = [
        path
        for path in get_partition_mtimes(tmp_path)
        if path.parent != tmp_path / target_partition
    ]
    for path in other_files:
        path.write_text("made unreadable for the test")

    assert upsert_feed(table, feed_df) == {2020}
    assert collect_sorted_rows(
        table.read([target_partition]).dropna(subset="sg_total"), "tournament_id"
    ) == [(7,)]
    assert {path.read_text() for path in other_files} == {
        "made unreadable for the test"
    }


def test_refresh_propagates_trend_only_to_next_played_season(spark, tmp_path):
    seasons = {1: (2017, 2018, 2020, 2021), 2: (2018, 2019)}
    rows = [
        make_result(year, player_id, player_id / 2, season=year)
        for player_id in seasons
        for year in seasons[player_id]
    ]
    results_df = create_results_df(spark, rows)
    feed_df = create_feed_df(spark, [message(1, 0, 2018, 1, 5.0, season=2018)])
    table = SeasonTable.open(
        spark, str(tmp_path), lambda: player_season_table(clean(results_df))
    )
    unaffected_mtimes = [
        get_partition_mtimes(tmp_path, season) for season in (2017, 2019, 2021)
    ]

    corrected_df = apply_feed(results_df, feed_df)
    assert refresh_seasons(table, corrected_df, players=feed_df) == {2018, 2020}
    assert [
        get_partition_mtimes(tmp_path, season) for season in (2017, 2019, 2021)
    ] == unaffected_mtimes
    assert_same_table(
        table.read().toArrow(), player_season_table(clean(corrected_df)).toArrow()
    )
    assert refresh_seasons(table, corrected_df, players=feed_df) == set()


def test_row_level_diff_runs_only_on_seasons_with_matching_hashes(
    spark, tmp_path, monkeypatch
):
    rows = [make_result(year, 1, 1.0, season=year) for year in (2018, 2019, 2020)]
    rows += [
        make_result(5, None, 2.0),
        make_result(None, 1, season=2018),
        make_result(6, 2),
        make_result(6, 2),
    ]
    results_df = create_results_df(spark, rows)
    feed_df = create_feed_df(
        spark, [message(1, 0, 2019, 1, 1.0, season=2021), message(2, 0, 6, 2)]
    )
    table = SeasonTable.open(
        spark, str(tmp_path), lambda: player_season_table(clean(results_df))
    )
    compared_dfs = []
    original_diff = corrections._in_only_one
    monkeypatch.setattr(
        corrections,
        "_in_only_one",
        lambda *dfs: compared_dfs.extend(dfs) or original_diff(*dfs),
    )

    corrected_df = apply_feed(results_df, feed_df)
    assert refresh_seasons(table, corrected_df, players=feed_df) == {2019, 2020, 2021}
    assert [collect_sorted_rows(df, "season") for df in compared_dfs] == [
        [(2018,)],
        [(2018,)],
    ]
    assert_same_table(
        table.read().toArrow(), player_season_table(clean(corrected_df)).toArrow()
    )


def test_refresh_detects_change_despite_hash_collision(spark, tmp_path):
    # Spark's hash functions skip nulls, so moving a value to an adjacent null column keeps the hash.
    results_df = create_results_df(spark, [make_result(sg_putt=1.0)])
    feed_df = create_feed_df(spark, [message(1, 0, sg_arg=1.0)])
    assert collect_sorted_rows(
        results_df, xxhash64("sg_putt", "sg_arg")
    ) == collect_sorted_rows(feed_df, xxhash64("sg_putt", "sg_arg"))
    table = SeasonTable.open(
        spark, str(tmp_path), lambda: player_season_table(clean(results_df))
    )
    assert refresh_seasons(table, apply_feed(results_df, feed_df), players=feed_df) == {
        2020
    }
    assert collect_sorted_rows(table.read(), "sum_sg_putt", "sum_sg_arg") == [
        (None, 1.0)
    ]


def test_messages_with_unique_keys_are_applied_without_shuffle(spark):
    late_results = [message(10 + event, 0, event, 2) for event in range(50)]
    merged_df = apply_feed(
        create_results_df(spark, STORED_RESULTS),
        create_feed_df(spark, EARLIER_MESSAGES + LATER_MESSAGES + late_results),
    )
    assert sum(get_shuffle_row_counts(merged_df)) <= 4


def test_apply_feed_handles_duplicates_and_null_keys(spark, either_size):
    null_key_rows = [make_result(None, 1, 9.0)] * 2
    feed_df = create_feed_df(
        spark,
        EARLIER_MESSAGES
        + LATER_MESSAGES
        + LATER_MESSAGES
        + NULL_KEY_MESSAGES
        + [message(7, 0, 1, 1, 6.0)],
    )
    merged_df = apply_feed(
        create_results_df(spark, STORED_RESULTS + null_key_rows), feed_df
    )
    expected = [(1, 6.0), (2, 8.0), (3, None), (4, None), (None, 9.0), (None, 9.0)]
    assert collect_sorted_rows(merged_df, "tournament_id", "sg_total") == expected
