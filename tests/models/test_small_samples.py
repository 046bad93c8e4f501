"""Evaluate rank intervals on simulated seasons where the true ranking is known."""

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_sorted_rows
from yardbook.models.small_samples import (
    leaderboard_rank_intervals,
    estimate_rank_intervals,
)

NUM_PLAYERS = 1000


def create_season_df(spark, player_ids, scores):
    columns = {
        "season": np.full(len(player_ids), 2020),
        "player_id": player_ids,
        "sg_total": scores,
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize(
    ("confidence", "widest_median"), [(0.5, 260), (0.8, 460), (0.95, 650)]
)
def test_interval_coverage_matches_confidence_level(spark, confidence, widest_median):
    rng = np.random.default_rng(0)
    skills = rng.normal(0, 0.6, NUM_PLAYERS)
    player_ids = np.repeat(np.arange(NUM_PLAYERS), rng.integers(10, 26, NUM_PLAYERS))
    season_df = create_season_df(spark, player_ids, rng.normal(skills[player_ids], 1.6))

    intervals_df = estimate_rank_intervals(season_df, confidence=confidence)
    _, best, worst = np.array(
        collect_sorted_rows(intervals_df, "player_id", "best_rank", "worst_rank")
    ).T
    true_ranks = np.argsort(np.argsort(-skills)) + 1
    coverage = np.mean((best <= true_ranks) & (true_ranks <= worst))
    assert coverage == pytest.approx(confidence, abs=0.05)
    assert np.median(worst - best) < widest_median


@pytest.mark.parametrize(
    ("gap", "expected"),
    [(0.0, [(1, 3), (1, 3), (1, 3)]), (50.0, [(3, 3), (2, 2), (1, 1)])],
)
def test_intervals_span_all_ranks_for_ties_and_one_rank_for_large_gaps(
    spark, gap, expected
):
    player_ids = np.repeat(np.arange(3), 10)
    season_df = create_season_df(
        spark, player_ids, gap * player_ids + np.tile([-1.0, 1.0], 15)
    )
    actual = collect_sorted_rows(
        estimate_rank_intervals(season_df), "player_id", "best_rank", "worst_rank"
    )
    assert [row[1:] for row in actual] == expected


def test_intervals_contain_leaderboard_rank(spark, data_dir):
    intervals = leaderboard_rank_intervals(spark, data_dir).collect()
    assert intervals and all(
        1 <= row.best_rank <= row.board_rank <= row.worst_rank for row in intervals
    )
