"""Linear models fitted with distributed aggregations and scored as column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

from yardbook.functions.measures import logistic

# A fit has converged once a step improves the log-likelihood per row by less than about this much.
_CONVERGENCE_TOLERANCE = 1e-5
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        """Return the linear predictor for each row."""
        terms = (col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_ridge(
    train_df: DataFrame, features: Sequence[str], target: str, penalty: float
) -> LinearModel | None:
    """Fit a ridge regression model, or return None if ``train_df`` is empty.

    The objective is the squared error plus ``penalty`` times the squared weights. A single
    aggregation computes the means and covariances needed for the closed-form solution.
    """
    columns = [*features, target]
    count, means, covariances = train_df.agg(
        F.count("*"),
        array(*(avg(column) for column in columns)),
        array(
            *(covar_pop(feature, column) for feature in features for column in columns)
        ),
    ).first()
    if not count:
        return None
    scatter = count * np.reshape(covariances, (len(features), len(columns)))
    weights = np.linalg.solve(
        scatter[:, :-1] + penalty * np.eye(len(features)), scatter[:, -1]
    )
    intercept = means[-1] - weights @ means[:-1]
    return LinearModel(float(intercept), dict(zip(features, weights.tolist())))


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> LinearModel:
    """Fit a logistic regression to a 0/1 ``label`` by Newton's method, one aggregation per step.

    The model's score is the log-odds that the label is 1. The L2 ``penalty`` also applies to the
    intercept, so the weights stay finite even if all labels are equal, and empty input gives a
    probability of 0.5. ``train_df`` is read once per step, so it should be a checkpoint or a
    stored table.
    """
    inputs = [lit(1.0), *map(col, features)]
    prob = col("_chance")
    gradient_expr = array(*(F.sum((col(label) - prob) * x) for x in inputs))
    hessian_expr = array(
        *(F.sum(prob * (1 - prob) * (x * y)) for x in inputs for y in inputs)
    )

    weights = np.zeros(len(inputs))
    model = LinearModel(0.0, {})
    for _ in range(_MAX_NEWTON_STEPS):
        scored_df = train_df.withColumn("_chance", logistic(model.score()))
        count, gradient, hessian = scored_df.agg(
            F.count("*"), gradient_expr, hessian_expr
        ).first()
        if not count:
            return model
        hessian = np.reshape(hessian, (len(inputs), -1)) + penalty * np.eye(len(inputs))
        step = np.linalg.solve(hessian, gradient - penalty * weights)
        weights += step
        model = LinearModel(
            float(weights[0]), dict(zip(features, weights[1:].tolist()))
        )
        if step @ hessian @ step / count < _CONVERGENCE_TOLERANCE:
            return model
    raise RuntimeError(f"The fit has not settled after {_MAX_NEWTON_STEPS} steps.")
