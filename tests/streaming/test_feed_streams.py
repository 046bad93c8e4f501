"""Tests for the feed streams. Each delivery restarts the query from its checkpoint."""

import math
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import make_feed_table, message, make_result
from tests.support import create_cleaned_df, collect_sorted_rows
from yardbook.streaming import live_totals, monitors
from yardbook.streaming.arrivals import read_feed_stream, run_available_now
from yardbook.streaming.cleaned_feed import read_cleaned_messages, follow_cleaned
from yardbook.streaming.upsert_table import UpsertTable


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "tables")


@pytest.fixture
def deliver(spark, tmp_path, folder):
    """Return a helper that writes any messages to the landing directory and runs a stream."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(create_writer, *messages):
        if messages:
            pq.write_table(
                make_feed_table(messages), landing_dir / f"{uuid4()}.parquet"
            )
        run_available_now(
            create_writer(read_feed_stream(spark, str(landing_dir)), folder)
        )

    return write_and_process


def test_duplicate_key_retracts_result_but_redelivery_does_not(spark, deliver, folder):
    first_batch = [message(1, 0, 1, 1), message(2, 0, 1, 2), message(3, 0, 1, None)]
    deliver(follow_cleaned, *first_batch)
    assert collect_sorted_rows(read_cleaned_messages(spark, folder), "message_id") == [
        (1,),
        (2,),
        (3,),
    ]

    deliver(
        follow_cleaned,
        *first_batch,
        message(4, 9, 1, 1, season=2015),
        message(5, 0, 1, None),
    )
    assert collect_sorted_rows(read_cleaned_messages(spark, folder), "message_id") == [
        (2,),
        (3,),
        (5,),
    ]


def test_correction_retracts_result_from_previous_course(spark, deliver, folder):
    def read_course_ranking():
        courses_df = live_totals.read_live_course_difficulty(spark, folder)
        return collect_sorted_rows(
            courses_df, "course", "tournaments_hosted", "avg_sg_total"
        )

    create_writer = live_totals.COURSE_TOTALS.follow
    deliver(
        create_writer,
        message(1, 5, 1, 1, 0.1, course="Heath"),
        message(2, 5, 2, 1, 0.2),
    )
    assert read_course_ranking() == [("Heath", 1, 0.1), (None, 1, 0.2)]

    deliver(
        create_writer,
        message(3, 6, 1, 1, 0.4),
        message(4, 4, 2, 1, 9.0, course="Stale"),
    )
    assert read_course_ranking() == [(None, 2, 0.3)]


def test_extreme_values_are_aggregated_until_superseded(spark, deliver, folder):
    def read_leaderboard():
        columns = ("player_id", "sum_sg_total", "avg_sg_total", "sum_sg_total_rank")
        return collect_sorted_rows(
            live_totals.read_live_leaderboard(spark, folder), *columns
        )

    create_writer = live_totals.SEASON_TOTALS.follow
    first_batch = [
        message(1, 0, 1, 1, 2e13),
        message(2, 0, 2, 1, 1.0),
        message(3, 0, 1, 2, math.inf),
    ]
    deliver(create_writer, *first_batch, message(4, 0, 1, 3, 5.0))
    assert read_leaderboard() == [
        (1, 2e13 + 1, 1e13 + 0.5, 2),
        (2, math.inf, math.inf, 1),
        (3, 5.0, 5.0, 3),
    ]

    deliver(create_writer, message(5, 1, 1, 1, 0.25), message(6, 1, 1, 2, None))
    assert read_leaderboard() == [
        (1, 1.25, 0.625, 2),
        (2, None, None, 3),
        (3, 5.0, 5.0, 1),
    ]


@pytest.mark.parametrize("last_written", ["winners", "totals"])
def test_retrying_an_interrupted_batch_is_idempotent(
    spark, deliver, folder, monkeypatch, last_written
):
    create_writer = live_totals.SEASON_TOTALS.follow
    original_upsert = UpsertTable.upsert
    deliver(create_writer, message(1, 0, 1, 1, 1.0), message(2, 0, 2, 1, 2.0))

    def upsert_then_fail(table, rows, batch_id):
        original_upsert(table, rows, batch_id)
        if table.folder.endswith(last_written):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        deliver(create_writer, message(3, 1, 1, 1, 4.0), message(4, 1, 3, 1, 8.0))
    deliver(create_writer)

    leaderboard_df = live_totals.read_live_leaderboard(spark, folder)
    assert collect_sorted_rows(
        leaderboard_df, "tournaments_played", "sum_sg_total"
    ) == [(3, 14.0)]


def test_weekly_coverage_counts_late_and_redelivered_messages_once(
    spark, deliver, folder
):
    sunday_message = message(1, 167, 1, 1, 0.5, event_date="2023-01-01")
    deliver(monitors.follow_coverage, sunday_message, message(2, 168 * 40, 1, None))
    deliver(
        monitors.follow_coverage,
        sunday_message,
        message(3, 0, 1, 1, event_date="2022-12-25"),
    )
    assert collect_sorted_rows(monitors.weekly_coverage(spark, folder)) == [
        (date(2023, 1, 2), 2, 1, 0, 1),
        (date(2023, 10, 9), 1, 1, 1, 0),
    ]


def test_each_conflicting_message_emits_one_alert(spark, deliver, folder):
    monitored_df = monitors.select_monitored_results(
        create_cleaned_df(spark, [make_result(1, 1, 0.5), make_result(1, 2)])
    )

    def create_writer(feed_df, folder):
        return monitors.create_alerts_writer(feed_df, monitored_df, folder)

    first_batch = [
        message(1, 0, 1, 1, None),
        message(2, 0, 1, 2, None),
        message(3, 0, 9, 9, 1.0),
    ]
    deliver(create_writer, *first_batch)
    deliver(create_writer, *first_batch, message(4, 0, 1, 2, 1.5))
    alerts_df = monitors.read_alerts(spark, folder)
    actual = collect_sorted_rows(
        alerts_df, "message_id", "old_sg_total", "new_sg_total"
    )
    assert actual == [(1, 0.5, None), (4, None, 1.5)]
