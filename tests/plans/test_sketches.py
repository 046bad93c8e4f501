"""Check that approximate results are within their documented error bounds of the exact values."""

import numpy as np

from tests.made_up import make_result, write_tables
from tests.support import get_cleaned_rows_via_sql, group_rows, drop_null_rows, present
from yardbook.plans import sketches
from yardbook.rules import SG_MEASURES


def check_quantiles(spark, data_dir):
    samples = {
        (season, measure): np.array(values)
        for (season,), rows in group_rows(
            get_cleaned_rows_via_sql(data_dir), "season"
        ).items()
        for measure in SG_MEASURES
        if (values := present(rows, measure))
    }
    estimates = sketches.approx_sg_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(samples)
    for row in estimates:
        values = samples[row.season, row.measure]
        target_rank = row.percent / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert row.value_count == len(values)
        assert row.estimate in values
        assert (values < row.estimate).sum() <= target_rank + tolerance
        assert (values <= row.estimate).sum() >= target_rank - tolerance


def check_counts(spark, data_dir):
    rows_by_course = group_rows(get_cleaned_rows_via_sql(data_dir), "course")
    estimates = sketches.approx_course_counts(spark, data_dir).collect()
    assert len(estimates) == len(rows_by_course)
    for course, row_count, *counts in estimates:
        assert row_count == len(rows_by_course[course,])
        for estimate, column in zip(
            counts, ("player_id", "tournament_id"), strict=True
        ):
            exact = len(set(present(rows_by_course[course,], column)))
            assert abs(estimate - exact) <= 0.03 * exact


def check_standings(spark, data_dir):
    non_null_rows = drop_null_rows(
        get_cleaned_rows_via_sql(data_dir), "player_id", "sg_total"
    )
    players = group_rows(non_null_rows, "season", "player_id")
    actual = (
        sketches.approx_season_standing(spark, data_dir)
        .toPandas()
        .sort_values("sum_sg_total")
    )
    exact = [
        sum(present(players[key], "sg_total"))
        for key in zip(actual.season, actual.player_id)
    ]
    assert len(actual) == len(players)
    assert np.allclose(actual.sum_sg_total, exact)
    for _, season in actual.groupby("season"):
        sums = season.sum_sg_total
        lower, upper = (
            sums.searchsorted(sums, side) / len(sums) for side in ("left", "right")
        )
        assert season.standing.between(lower - 0.011, upper + 0.011).all()
        assert season.standing.is_monotonic_increasing
        assert season.groupby("sum_sg_total").standing.nunique().max() == 1
        assert set(season.season_players) == {len(season)}


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    check_quantiles(spark, data_dir)


def test_distinct_counts_are_within_relative_error_bound(spark, data_dir):
    check_counts(spark, data_dir)


def test_standings_are_within_error_bound_and_monotonic(spark, data_dir):
    check_standings(spark, data_dir)


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark, tmp_path):
    values = np.random.default_rng(0).normal(size=30_000).tolist()
    rows = [
        make_result(n // 3, n, sg_total=0.25 if n % 3 == 0 else sg)
        for n, sg in enumerate(values)
    ]
    data_dir = write_tables(tmp_path, rows)
    for check in (check_quantiles, check_counts, check_standings):
        check(spark, data_dir)
