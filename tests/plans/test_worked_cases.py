"""Small test cases with hand-calculated expected results. All rows are synthetic."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.made_up import message, make_result, write_tables
from tests.support import (
    create_cleaned_df,
    create_feed_df,
    create_results_df,
    settings,
    collect_sorted_rows,
)
from yardbook.models.forecasts import estimate_sg
from yardbook.models.small_samples import shrink_averages
from yardbook.plans.corrections import compare_course_ranks
from yardbook.plans.form import find_cut_streaks, rank_field_strength, with_form
from yardbook.plans.leaderboards import rank_movers
from yardbook.plans.player_seasons import player_trend, summarise_seasons
from yardbook.plans.repeats import most_repeated_rows, repeat_conflict_columns
from yardbook.plans.standings import replay_standings
from yardbook.session import PARTITION_ROWS


def june_date(day):
    return date(2020, 6, day)


def make_result_on_day(day, player_id=1, sg=None, **overrides):
    return make_result(day, player_id, sg, event_date=str(june_date(day)), **overrides)


def test_form_window_includes_starts_with_null_sg(spark):
    cleaned_df = create_cleaned_df(
        spark,
        [
            make_result_on_day(1, sg=1.0),
            make_result_on_day(3, sg=2.0),
            make_result_on_day(10),
            make_result_on_day(11),
        ],
    )
    columns = ("tournament_id", "measured_starts", "form", "days_since_last")
    expected = [(1, 0, None, None), (3, 1, 1.0, 2), (10, 2, 1.5, 7), (11, 1, 2.0, 1)]
    assert collect_sorted_rows(with_form(cleaned_df, starts=2), *columns) == expected


def test_longest_streak_tie_resolves_to_earliest(spark):
    cuts = [1, 1, 0, 1, 1, None, 1]
    cleaned_df = create_cleaned_df(
        spark,
        [make_result_on_day(day, made_cut=cut) for day, cut in enumerate(cuts, 1)],
    )
    assert collect_sorted_rows(find_cut_streaks(cleaned_df)) == [
        (1, 7, 2, june_date(1), june_date(2), 1)
    ]


def test_field_strength_uses_only_previous_season(spark):
    history = [make_result(1, 1, 1.0, season=2019), make_result(1, 2, 2.0, season=2019)]
    history.append(make_result(2, 3, 9.0, season=2018))
    entries = [
        make_result(5, 1),
        make_result(5, 2),
        make_result(5, 3),
        make_result(6, 2),
        make_result(7, 3),
    ]
    strength_df = (
        rank_field_strength(create_cleaned_df(spark, history + entries))
        .filter("season = 2020")
        .drop("season")
    )
    assert collect_sorted_rows(strength_df) == [
        (5, 3, 2, 1.5, 2),
        (6, 1, 1, 2.0, 1),
        (7, 1, 0, None, None),
    ]


def test_movers_are_ranked_in_each_direction(spark):
    current_sg = {1: 2.0, 2: 0.5, 3: -1.0, 4: 0.0}
    results = [make_result(1, player_id, 0.0, season=2018) for player_id in current_sg]
    results += [make_result(2, player_id, sg) for player_id, sg in current_sg.items()]
    movers_df = rank_movers(
        summarise_seasons(create_cleaned_df(spark, results)), 5, min_tournaments=1
    )
    expected = [(1, 2018, "up", 1), (2, 2018, "up", 2), (3, 2018, "down", 1)]
    assert (
        collect_sorted_rows(
            movers_df, "player_id", "prev_season", "direction", "mover_rank"
        )
        == expected
    )


def test_player_trend_excludes_duplicates_and_spans_season_gaps(spark, tmp_path):
    results = [
        make_result(1, 1, 0.5, season=2018, sg_ott=2.0),
        make_result(2, 1, 1.5),
        make_result(2, 2, 9.0),
    ]
    data_dir = write_tables(tmp_path, results + [make_result(3, 1, 7.0)] * 2)
    columns = ("season", "short_game", "long_game", "sg_total_delta")
    expected = [(2018, 1.0, 2.5, None), (2020, 3.0, 3.0, 1.0)]
    assert (
        collect_sorted_rows(player_trend(spark, data_dir, player_id=1), *columns)
        == expected
    )


def test_weekly_standings_carry_forward_inactive_players(spark):
    results = [
        make_result_on_day(1, 1, 1.0),
        make_result_on_day(7, 1),
        make_result_on_day(2, 2, 0.5),
        make_result_on_day(21, 2, 2.0),
    ]
    results += [
        make_result_on_day(15, 3),
        make_result_on_day(9, None, 5.0),
        make_result(40, 1, 5.0, event_date="TBD"),
    ]
    standings_df = replay_standings(
        create_cleaned_df(spark, results), min_tournaments=2
    )
    assert collect_sorted_rows(standings_df.drop("season")) == [
        (june_date(1), 1, 2, 1.0, 1.0, 1, 1, None),
        (june_date(1), 2, 1, 0.5, 0.5, 2, None, None),
        (june_date(15), 1, 2, 1.0, 1.0, 2, 2, -1),
        (june_date(15), 2, 2, 2.5, 1.25, 1, 1, 1),
        (june_date(15), 3, 1, None, None, 3, None, None),
    ]


def test_large_standings_are_distributed_across_partitions(spark):
    results = [
        make_result_on_day(1, player_id, float(player_id)) for player_id in range(400)
    ]
    cleaned_df = create_cleaned_df(
        spark, results + [make_result_on_day(day) for day in (8, 15, 22, 29)]
    )
    with settings(spark, {PARTITION_ROWS: "100"}):
        columns = ("player_id", "total_rank", spark_partition_id())
        actual = collect_sorted_rows(replay_standings(cleaned_df), *columns)
    assert [row[:2] for row in actual] == [
        (player_id, 400 - player_id) for player_id in range(400) for _ in range(5)
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 200


def test_feed_reranks_adds_and_removes_courses(spark):
    stored = [
        make_result(1, 1, 1.0, course="Heath"),
        make_result(2, 1, 2.0, course="Links"),
    ]
    feed = [message(1, 0, 2, 1, -1.0, course="Park")]
    changes_df = compare_course_ranks(
        create_results_df(spark, stored), create_feed_df(spark, feed)
    )
    expected = [
        ("Heath", "both", 1, 2),
        ("Links", "removed", 2, None),
        ("Park", "added", None, 1),
    ]
    assert (
        collect_sorted_rows(changes_df, "course", "status", "rank_before", "rank_after")
        == expected
    )


def test_averages_shrink_by_noise_share_of_variance(spark):
    # Means 1 and 5 have variance 8. Noise variance is 2 per start (1 per mean), so skill variance is 7.
    results = [
        make_result(1, 1, 0.0),
        make_result(2, 1, 2.0),
        make_result(1, 2, 4.0),
        make_result(2, 2, 6.0),
    ]
    shrunk_df = shrink_averages(create_cleaned_df(spark, results))
    assert collect_sorted_rows(shrunk_df, "reliability", "shrunk_avg") == [
        (0.875, 1.25),
        (0.875, 4.75),
    ]


def test_outliers_are_clipped_for_training(spark):
    even_par = {"strokes": 288, "hole_par": 288, "n_rounds": 4}
    results = [
        make_result(1, player_id, sg, **even_par)
        for player_id, sg in enumerate([0.0, 1.0, 1e9, None])
    ]
    (row,) = estimate_sg(create_cleaned_df(spark, results), wildest_score=8.0).collect()
    assert row.estimate == pytest.approx(3.0)


def test_reports_most_duplicated_key_and_conflicting_columns(spark, tmp_path):
    triplicates = [make_result(1, 1, finish=finish) for finish in ("1", "1", "CUT")]
    duplicates = [
        make_result(2, 1, finish="2", strokes=280),
        make_result(2, 1),
        make_result(3, 1),
        make_result(3, 1),
    ]
    data_dir = write_tables(tmp_path, triplicates + duplicates)
    most_duplicated_df = most_repeated_rows(spark, data_dir, count=1)
    assert collect_sorted_rows(most_duplicated_df, "tournament_id", "finish") == [
        (1, "1"),
        (1, "1"),
        (1, "CUT"),
    ]
    conflicts_df = repeat_conflict_columns(spark, data_dir)
    assert collect_sorted_rows(conflicts_df) == [("finish", 2, 1), ("strokes", 1, 0)]
