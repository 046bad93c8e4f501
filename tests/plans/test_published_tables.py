"""Test the player and course tables and their views against hand-computed synthetic examples."""

import pytest

from tests.made_up import NAN, make_result, generate_tour_results
from tests.support import (
    create_cleaned_df,
    create_results_df,
    assert_same_table,
    collect_rows,
    collect_sorted_rows,
)
from yardbook.plans.cleaning import clean
from yardbook.plans.courses import course_table, with_display_order
from yardbook.plans.leaderboards import best_averages, build_season_leaderboards
from yardbook.plans.player_seasons import player_season_table

COLUMNS = (
    "player",
    "season",
    "course",
    "hole_par",
    "strokes",
    "made_cut",
    "finish",
    "sg",
)
RESULT_ROWS = [
    (10, 1, "Ari", 2016, "North", 288, 280, 1, "1", 3.0),
    (11, 1, "Ari", 2017, "North", 288, 278, 1, "1", 2.0),
    (12, 1, "ari", 2017, "South", 288, 284, 1, "T5", 1.0),
    (11, 2, "Bo", 2017, "North", 288, 281, 1, "T10", 1.5),
    (12, 2, None, 2017, "South", 288, 286, 1, "11", 1.5),
    (11, 3, "Cy", 2017, "North", 288, 278, 1, "T1", 4.0),
    (13, 4, "Di", 2017, "Links", 144, 150, 0, "CUT", None),
    (14, 4, "Di", 2017, "Links", 144, 148, 0, "WD", NAN),
    (12, 5, "Em", 2017, "South", 288, 290, 1, "T20", 0.5),
    (12, 5, "Em", 2016, "South", 288, 290, 1, "T40", -0.5),
    (15, 1, "Ari", 2019, "South", 144, 147, 0, "CUT", -1.0),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return create_cleaned_df(
        spark,
        [make_result(*row[:2], **dict(zip(COLUMNS, row[2:]))) for row in RESULT_ROWS],
    )


@pytest.fixture(scope="module")
def players(cleaned):
    return player_season_table(cleaned, min_tournaments=2)


def test_summaries_count_all_results_and_average_non_null_values(players):
    count_columns = (
        "tournaments_played",
        "wins",
        "top_5_finishes",
        "top_10_finishes",
        "cuts_made",
    )
    assert collect_sorted_rows(
        players, "season", "player", "avg_sg_total", "sum_sg_total", *count_columns
    ) == [
        (2017, "Ari", 1.5, 3.0, 2, 1, 2, 2, 2),
        (2017, "Bo", 1.5, 3.0, 2, 0, 0, 1, 2),
        (2017, "Cy", 4.0, 4.0, 1, 1, 1, 1, 1),
        (2017, "Di", None, None, 2, 0, 0, 0, 0),
        (2019, "Ari", -1.0, -1.0, 1, 0, 0, 0, 0),
    ]


def test_average_rank_requires_min_tournaments_and_trend_skips_absent_seasons(players):
    columns = (
        "avg_sg_total_rank",
        "sum_sg_total_rank",
        "sg_total_prev_season",
        "sg_total_delta",
    )
    assert collect_sorted_rows(players, "season", "player", *columns) == [
        (2017, "Ari", 1, 2, None, None),
        (2017, "Bo", 1, 2, None, None),
        (2017, "Cy", None, 1, None, None),
        (2017, "Di", 3, 4, None, None),
        (2019, "Ari", None, 1, 1.5, -2.5),
    ]


def test_season_without_sg_resets_trend(spark):
    rows = [
        make_result(year, 1, sg, season=year)
        for year, sg in enumerate([1.0, None, 2.0], 2018)
    ]
    player_seasons_df = player_season_table(create_cleaned_df(spark, rows))
    trend = collect_sorted_rows(
        player_seasons_df, "season", "sg_total_prev_season", "sg_total_delta"
    )
    assert trend == [(2018, None, None), (2019, 1.0, None), (2020, None, None)]


def test_null_player_id_affects_ranking_but_has_null_average_rank(spark):
    rows = [make_result(event, None, 5.0) for event in range(10)]
    rows += [make_result(event, 1, 1.0 if event == 0 else None) for event in range(10)]
    rows += [make_result(event, 2, 9.0) for event in range(9)]
    player_seasons_df = player_season_table(create_cleaned_df(spark, rows))
    ranks = collect_sorted_rows(
        player_seasons_df, "player_id", "avg_sg_total_rank", "sum_sg_total_rank"
    )
    assert ranks == [(1, 2, 3), (2, None, 1), (None, None, 2)]


def test_output_is_independent_of_input_partitioning(spark):
    results_df = create_results_df(spark, generate_tour_results())
    partitioned_dfs = results_df.coalesce(1), results_df.repartition(7, "finish")
    assert_same_table(
        *(player_season_table(clean(df)).toArrow() for df in partitioned_dfs)
    )


def test_leaderboards_include_ties_and_are_sorted_for_display(players):
    leaderboard_metrics = {"average": "avg_sg_total", "total": "sum_sg_total"}
    leaderboards_df = build_season_leaderboards(
        players, leaderboard_metrics, places=2, min_tournaments=2
    )
    assert collect_rows(leaderboards_df, "season", "board", "board_rank", "player") == [
        (2017, "average", 1, "Ari"),
        (2017, "average", 1, "Bo"),
        (2017, "total", 1, "Cy"),
        (2017, "total", 2, "Ari"),
        (2017, "total", 2, "Bo"),
        (2019, "total", 1, "Ari"),
    ]


def test_best_averages_truncates_ties_at_limit(players):
    actual = collect_rows(best_averages(players, count=2), "season", "player")
    assert actual == [(2017, "Cy"), (2017, "Ari"), (2019, "Ari")]


def test_course_without_sg_is_ranked_by_strokes_only_and_sorted_last(cleaned):
    courses_df = course_table(cleaned)
    metric_columns = ("tournaments_hosted", "avg_strokes_vs_par", "avg_sg_total")
    rank_columns = ("difficulty_rank", "avg_strokes_vs_par_rank")
    assert collect_sorted_rows(
        courses_df, "course", *metric_columns, *rank_columns
    ) == [
        ("Links", 2, 5.0, None, None, 1),
        ("North", 1, -9.0, 2.5, 2, 3),
        ("South", 2, -1.0, 0.5, 1, 2),
    ]
    display_rows = collect_sorted_rows(
        with_display_order(courses_df), "row_no", "course"
    )
    assert display_rows == [(1, "South"), (2, "North"), (3, "Links")]
