"""Tests for the weekly standings execution strategies and their shuffle counts."""

from datetime import date, timedelta

import pytest

from tests.made_up import NAN, make_result, write_tables
from tests.support import (
    create_cleaned_df,
    assert_same_table,
    run_sql,
    settings,
    get_shuffle_row_counts,
)
from yardbook.catalog import get_expected_sql
from yardbook.plans.standings import replay_standings, weekly_standings
from yardbook.session import TASK_ROWS


def make_result_in_week(week, player_id, sg=None, **overrides):
    day = date(2020, 6, 1) + timedelta(weeks=week)
    return make_result(week, player_id, sg, event_date=str(day)) | overrides


def test_ranks_and_rank_changes_share_one_shuffle(spark):
    results = [
        make_result_in_week(0, player_id, player_id / 4) for player_id in range(40)
    ]
    cleaned_df = create_cleaned_df(
        spark, results + [make_result_in_week(week, 1) for week in range(1, 5)]
    )
    with settings(spark, {TASK_ROWS: "100"}):
        assert get_shuffle_row_counts(replay_standings(cleaned_df)) == [40 * 5]


@pytest.mark.parametrize(
    "task_rows", [10_000, 20, 5], ids=["small", "weeks fit", "some do not"]
)
def test_all_strategies_match_sql_on_malformed_and_duplicate_rows(
    spark, tmp_path, task_rows
):
    results = [
        make_result_in_week(week, player_id, (week * player_id % 5 - 2) / 4)
        for week in range(12)
        for player_id in (1, 2)
    ]
    # Synthetic edge cases: first starts without SG, ties, duplicates, null IDs and outlier dates.
    results += [
        make_result_in_week(0, 3),
        make_result_in_week(4, 3, 9.0),
        make_result_in_week(2, 4, NAN),
        make_result_in_week(3, 5, -0.0),
    ]
    results += [
        make_result_in_week(5, 6, 0.0),
        make_result_in_week(20, 7, 9.0),
        make_result_in_week(30, None, 1.0),
    ]
    results += [make_result_in_week(6, 8, 1.0)] * 2 + [
        make_result_in_week(7, 9, 1.0, tournament_id=None)
    ] * 2
    results += [
        make_result_in_week(40, 1, 1.0, event_date=None),
        make_result_in_week(41, 2, 9.0, event_date="9999-12-31"),
    ]
    results += [
        make_result_in_week(42, 1, 1.0, season=None),
        make_result_in_week(43, 1, 1.0, season=2021),
    ]
    data_dir = write_tables(tmp_path, results)
    with settings(spark, {TASK_ROWS: str(task_rows)}):
        actual = weekly_standings(spark, data_dir).toArrow()
    assert_same_table(actual, run_sql(data_dir, get_expected_sql("weekly_standings")))
