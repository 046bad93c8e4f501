"""Test that each type of coverage gap in synthetic results is detected and classified by cause."""

from pyspark.sql.functions import lit

from tests.made_up import make_result
from tests.support import create_cleaned_df, create_results_df, collect_sorted_rows
from yardbook.plans import coverage

RESULTS = [
    make_result(1, 1, 0.5, course="Tracked"),
    make_result(1, 2, None, course="Tracked"),
    make_result(1, 3, None, course="Tracked"),
    make_result(1, None, None, course="Tracked"),
    make_result(2, 3, 1.0, course="Tracked"),
    make_result(3, 1, None, course="Tracked"),
    make_result(4, 1, None, course="Untracked"),
    make_result(4, 2, None, course="Untracked"),
    make_result(4, 2, 2.0, course="Untracked"),
]


def test_missing_sg_is_attributed_to_coarsest_all_null_group(spark):
    actual = collect_sorted_rows(
        coverage.explain_missing_sg(create_cleaned_df(spark, RESULTS))
    )
    causes = ["course", "event", "player_season", "single_row", "unknown_key"]
    assert actual == [(2020, cause, 1, 0.2) for cause in causes]


def test_gap_trace_includes_values_dropped_by_cleaning(spark):
    trace_df = coverage.trace_single_event_gaps(create_results_df(spark, RESULTS))
    actual = collect_sorted_rows(trace_df, "player_id", "course", "sg_total")
    assert actual == [
        (2, "Tracked", None),
        (2, "Untracked", 2.0),
        (2, "Untracked", None),
    ]


def test_gap_is_isolated_only_if_other_players_in_event_have_sg(spark):
    gaps_df = coverage.find_isolated_gaps(create_results_df(spark, RESULTS[:-1]))
    assert collect_sorted_rows(gaps_df) == [(2020, 2, 1, 2, 2, 0.75)]


def test_describe_scores_includes_strokes_vs_par_when_present(spark):
    results_df = create_results_df(spark, RESULTS).withColumn(
        "avg_strokes_vs_par", lit(1.5)
    )
    actual = collect_sorted_rows(
        coverage.describe_scores(results_df), "column_name", "p50"
    )
    assert actual == [("avg_strokes_vs_par", 1.5), ("hole_par", None)]
