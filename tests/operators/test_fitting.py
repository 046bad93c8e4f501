"""Check that regression, clustering and fixed-point solutions satisfy their defining conditions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, lit

from yardbook.operators.clustering import find_centres
from yardbook.operators.fixed_point import solve
from yardbook.operators.regression import fit_logistic, fit_ridge
from yardbook.workspace import Scratch

_chance = np.random.default_rng(0)
INPUTS = np.column_stack([np.ones(400), _chance.normal([1, -2], [1, 3], size=(400, 2))])
NOISY_SCORE = INPUTS @ [0.5, 1.0, 0.4] + _chance.logistic(size=400)


def cases(spark, outcomes):
    rows = np.column_stack([INPUTS[:, 1:], outcomes]).tolist()
    return spark.createDataFrame(rows, "a double, b double, outcome double")


def get_coefficients(model):
    return np.array([model.intercept, *model.weights.values()])


def test_ridge_solves_normal_equations_with_unpenalised_intercept(spark):
    model = fit_ridge(cases(spark, NOISY_SCORE), ["a", "b"], "outcome", penalty=30)
    expected = np.linalg.solve(
        INPUTS.T @ INPUTS + np.diag([0, 30, 30]), INPUTS.T @ NOISY_SCORE
    )
    assert get_coefficients(model) == pytest.approx(expected)


@pytest.mark.parametrize(
    "labels",
    [NOISY_SCORE > 0, INPUTS[:, 1] > 1, np.ones(400)],
    ids=["noisy", "separable", "equal"],
)
def test_logistic_fit_converges_to_zero_gradient(spark, labels):
    weights = get_coefficients(
        fit_logistic(cases(spark, labels), ["a", "b"], "outcome", penalty=1)
    )
    gradient = INPUTS.T @ (labels - 1 / (1 + np.exp(-INPUTS @ weights))) - weights
    assert np.abs(gradient).max() / len(labels) < 1e-4


def test_centroid_count_is_capped_at_distinct_point_count(spark):
    points_df = spark.createDataFrame([(0.0,)] * 300 + [(1.0,), (1.001,)], "x double")
    assert find_centres(points_df, ["x"], count=4, tolerance=0.01) == [
        [0.0],
        [1.0],
        [1.001],
    ]


def make_step_function(step):
    return lambda df: df.withColumns({"step": step, "error": 100 * F.abs(step)})


def test_acceleration_makes_slow_iteration_converge_in_few_passes(spark):
    initial_df = spark.range(3).withColumn("value", lit(0.0))
    damped_step = make_step_function(0.01 * (cos("value") - col("value")))
    with Scratch(spark) as scratch:
        for row in solve(
            initial_df, damped_step, lit(1e-4), scratch, max_passes=15
        ).collect():
            assert row.value == pytest.approx(math.cos(row.value), abs=1e-4)


def test_solve_raises_on_non_convergence(spark):
    initial_df = spark.range(3).withColumn("value", lit(0.0))
    with Scratch(spark) as scratch, pytest.raises(RuntimeError, match="No solution"):
        solve(
            initial_df, make_step_function(lit(1.0)), lit(1e-4), scratch, max_passes=3
        )
