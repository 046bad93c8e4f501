"""Distributed fixed-point iteration for models with one unknown per DataFrame row."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from yardbook.workspace import Scratch

# Number of recent iterations that Anderson acceleration combines into the next iterate.
_HISTORY_SIZE = 8


def solve(
    initial_state: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
    tolerance: Column,
    scratch: Scratch,
    max_passes: int = 300,
) -> DataFrame:
    """Iterate on the ``value`` column of ``initial_state`` until each row is within ``tolerance``.

    ``update_fn`` must add two columns: ``step``, the plain fixed-point update, and ``error``, whose
    maximum bounds the distance to the solution. Each iteration scans all the data, so Anderson
    acceleration is used to converge sooner: recent iterates are combined with weights that minimise
    the norm of the combined step. Only the steps' inner products are collected to the driver.
    """
    state, history, gram = initial_state, [], np.empty((0, 0))
    for iteration in range(max_passes):
        history = [*history, iteration]
        updated_state = update_fn(state).withColumns(
            {
                f"step_{iteration}": col("step"),
                f"next_{iteration}": col("value") + col("step"),
            }
        )
        history_cols = [f"{prefix}_{i}" for i in history for prefix in ("step", "next")]
        inner_products = (
            F.sum(col(f"step_{iteration}") * col(f"step_{i}")) for i in history
        )
        state, metrics = scratch.store_with(
            "state",
            updated_state.select(*initial_state.columns, *history_cols, "error"),
            unsettled=F.max("error") > F.min(tolerance),
            products=array(*inner_products),
        )
        if not metrics["unsettled"]:
            return state.select(*initial_state.columns)

        gram = np.pad(gram, (0, 1))
        gram[-1, :] = gram[:, -1] = metrics["products"]
        keep_indices = _select_history(gram)
        history, gram = [history[index] for index in keep_indices], gram[
            np.ix_(keep_indices, keep_indices)
        ]
        weighted_iterates = (
            col(f"next_{i}") * w for i, w in zip(history, _mixing_weights(gram))
        )
        state = state.drop("error").withColumn("value", sum(weighted_iterates))
    raise RuntimeError(f"No solution within the tolerance after {max_passes} passes.")


def _select_history(gram: np.ndarray) -> list[int]:
    """Return the latest history indices, or only the best one if the step norm grew sharply."""
    squared_norms = np.diag(gram)
    if len(squared_norms) > 2 and squared_norms[-1] > 4 * squared_norms.min():
        return [int(squared_norms.argmin())]
    return list(range(len(squared_norms)))[-_HISTORY_SIZE:]


def _mixing_weights(gram: np.ndarray) -> list[float]:
    """Return the weights that sum to 1 and minimise the norm of the combined step."""
    scale = 1 / np.sqrt(np.diag(gram))
    normalised = gram * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(normalised, scale)
    return (weights / weights.sum()).tolist()
