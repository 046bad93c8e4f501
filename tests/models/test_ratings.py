from collections import Counter

import numpy as np
import pytest

from tests.made_up import make_result
from tests.support import (
    create_cleaned_df,
    get_cleaned_rows_via_sql,
    group_rows,
    drop_null_rows,
    present,
)
from yardbook.models.ratings import head_to_head_ratings, rate_players


def assert_matches_pairwise_mle(actual, cleaned_rows):
    """Compare ratings with the Bradley-Terry MLE, fitted on all pairings by Newton's method."""
    events = group_rows(
        drop_null_rows(cleaned_rows, "tournament_id", "player_id", "sg_total"),
        "tournament_id",
    )
    fields = [field for field in events.values() if len(field) > 1]
    starts = Counter(row["player_id"] for field in fields for row in field)
    players = sorted(starts)
    wins = np.zeros((len(players), len(players)))
    for field in fields:
        player_indices = np.searchsorted(players, present(field, "player_id"))
        scores = present(field, "sg_total")
        outcomes = (np.sign(np.subtract.outer(scores, scores)) + 1) / 2
        wins[np.ix_(player_indices, player_indices)] += outcomes / (len(field) - 1)
    np.fill_diagonal(wins, 0)

    games = wins + wins.T
    log_strengths = np.zeros(len(players))
    for _ in range(30):
        win_prob = 1 / (1 + np.exp(-np.subtract.outer(log_strengths, log_strengths)))
        prior = 1 / (1 + np.exp(-log_strengths))
        gradient = (wins - games * win_prob).sum(axis=1) + 5 - 10 * prior
        pair_weights = games * win_prob * (1 - win_prob)
        neg_hessian = (
            np.diag(pair_weights.sum(axis=1) + 10 * prior * (1 - prior)) - pair_weights
        )
        log_strengths += np.linalg.solve(neg_hessian, gradient)
    assert np.abs(gradient).max() < 1e-8

    actual = actual.toPandas().set_index("player_id").to_dict()
    assert actual["starts"] == starts
    assert actual["strength"] == pytest.approx(
        dict(zip(players, np.exp(log_strengths))), rel=0.005
    )


def test_strengths_match_maximum_likelihood_estimates(spark, data_dir):
    assert_matches_pairwise_mle(
        head_to_head_ratings(spark, data_dir), get_cleaned_rows_via_sql(data_dir)
    )


def test_handles_unbeaten_player_large_field_and_single_player_event(spark):
    rows = [
        make_result(event, player_id, -float(player_id))
        for event in range(600)
        for player_id in (0, 1 + event % 3)
    ]
    rows += [
        make_result(1000, player_id, player_id % 7 / 4) for player_id in range(1, 400)
    ]
    rows += [make_result(1001, 500, 1.0)]
    assert_matches_pairwise_mle(rate_players(create_cleaned_df(spark, rows)), rows)
