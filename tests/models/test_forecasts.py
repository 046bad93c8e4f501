"""Evaluate predictions on a holdout season and check for data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.made_up import make_result
from tests.support import (
    create_cleaned_df,
    assert_same_table,
    get_cleaned_rows_via_sql,
    drop_null_rows,
    present,
    collect_rows,
    run_sql,
)
from yardbook.catalog import get_expected_sql
from yardbook.models import forecasts
from yardbook.models.styles import SKILL_MEANS
from yardbook.plans.cleaning import clean_results
from yardbook.rules import RESULT_KEY, SG_MEASURES


def get_sorted_keys(rows):
    return sorted((row["tournament_id"], row["player_id"]) for row in rows)


def load_cut_examples(data_dir):
    keyed_rows = drop_null_rows(get_cleaned_rows_via_sql(data_dir), *RESULT_KEY)
    return [
        row for row in keyed_rows if row["no_cut"] == 0 and row["made_cut"] in (0, 1)
    ]


def modify_holdout_rows(cleaned_df, overrides):
    is_holdout = col("season") >= 2022
    return cleaned_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )


def test_scored_rows_with_missing_or_holdout_sg_get_finite_estimates(spark, data_dir):
    scored_rows = drop_null_rows(
        get_cleaned_rows_via_sql(data_dir),
        *RESULT_KEY,
        "strokes",
        "hole_par",
        "n_rounds"
    )
    played_rows = [row for row in scored_rows if row["n_rounds"] > 0]
    actual = forecasts.estimate_missing_sg(spark, data_dir).collect()
    assert get_sorted_keys(actual) == get_sorted_keys(
        r for r in played_rows if r["sg_total"] is None or r["season"] >= 2022
    )
    assert np.isfinite([row.estimate for row in actual]).all()


def test_sg_estimates_have_low_holdout_rmse_without_leakage(spark, sample_dir):
    cleaned_df = clean_results(spark, sample_dir)
    predictions = forecasts.estimate_sg(cleaned_df).toArrow()
    labelled = predictions.to_pandas().dropna()
    assert (
        np.sqrt(np.mean((labelled.estimate - labelled.sg_total) ** 2))
        < 0.4 * labelled.sg_total.std()
    )

    perturbed_df = forecasts.estimate_sg(
        modify_holdout_rows(cleaned_df, dict.fromkeys(SG_MEASURES, 9.0))
    )
    assert_same_table(
        perturbed_df.drop("sg_total").toArrow(), predictions.drop_columns("sg_total")
    )


def test_predictions_are_neutral_without_training_data(spark):
    holdout_row = make_result(
        season=2022, strokes=140, hole_par=144, n_rounds=2, no_cut=0, made_cut=1
    )
    cleaned_df = create_cleaned_df(spark, [holdout_row])
    assert collect_rows(forecasts.estimate_sg(cleaned_df), "estimate") == [(0.0,)]
    assert collect_rows(forecasts.forecast_cuts(cleaned_df), "probability") == [(0.5,)]


def test_season_forecast_matches_closed_form_ridge_solution(spark, data_dir):
    summaries = run_sql(data_dir, get_expected_sql("season_summaries")).to_pylist()
    qualified = {
        (row["season"], row["player_id"]): row
        for row in drop_null_rows(summaries, "player_id", "avg_sg_total", *SKILL_MEANS)
        if row["tournaments_played"] >= 10
    }
    features = np.array(
        [[1, *(row[column] for column in SKILL_MEANS)] for row in qualified.values()]
    )
    targets = [
        qualified.get((season + 1, player_id), {}).get("avg_sg_total")
        for season, player_id in qualified
    ]
    train_indices = [i for i, target in enumerate(targets) if target is not None]
    x = features[train_indices]
    y = [targets[i] for i in train_indices]
    expected = features @ np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1, 1]), x.T @ y)

    actual = {
        row[:2]: row[2:]
        for row in collect_rows(forecasts.next_season_forecast(spark, data_dir))
    }
    assert actual == {
        key: pytest.approx((target, forecast), abs=1e-8)
        for key, target, forecast in zip(qualified, targets, expected)
    }


def test_every_entrant_in_forecast_season_gets_a_probability(spark, data_dir):
    actual = forecasts.made_cut_forecast(spark, data_dir).collect()
    assert get_sorted_keys(actual) == get_sorted_keys(
        row for row in load_cut_examples(data_dir) if row["season"] == 2022
    )
    assert all(0 <= row.probability <= 1 for row in actual)


def test_cut_forecasts_beat_base_rate_without_leakage(spark, sample_dir):
    cleaned_df = clean_results(spark, sample_dir)
    predictions = forecasts.forecast_cuts(cleaned_df).toArrow()
    train_rows = [row for row in load_cut_examples(sample_dir) if row["season"] < 2022]
    base_rate = np.mean(present(train_rows, "made_cut"))
    labels = predictions["made_cut"].to_numpy()
    brier_score = np.mean((predictions["probability"].to_numpy() - labels) ** 2)
    assert brier_score < 0.98 * np.mean((base_rate - labels) ** 2)

    overrides = {
        "made_cut": 1 - col("made_cut"),
        "strokes": 1,
        "n_rounds": 1,
        "sg_total": 9.0,
    }
    perturbed_df = forecasts.forecast_cuts(modify_holdout_rows(cleaned_df, overrides))
    assert_same_table(
        perturbed_df.drop("made_cut").toArrow(), predictions.drop_columns("made_cut")
    )
