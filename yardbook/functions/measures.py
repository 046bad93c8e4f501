"""Shared aggregates and derived measures that must be consistent across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    lit,
    stddev_pop,
    try_divide,
    when,
)

DECIMALS = 9


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert a ``{name: expression}`` mapping to aliased columns for ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def settled(value: Column | str) -> Column:
    """Round off floating-point noise from summation order so that equal values tie."""
    return F.round(value, DECIMALS)


def rounded_mean(value: Column | str) -> Column:
    """Return the mean of non-null values, rounded for stable ranking, or null if there are none."""
    return settled(avg(value))


def rounded_sum(value: Column | str) -> Column:
    """Return the sum of non-null values, rounded for stable ranking, or null if there are none."""
    return settled(F.sum(value))


def total(count: Column | str) -> Column:
    """Sum counts, returning 0 rather than null when there are none."""
    return coalesce(F.sum(count), lit(0))


def strokes_vs_par() -> Column:
    """Return tournament strokes relative to par, using bigint to avoid overflow."""
    return col("strokes").cast("bigint") - col("hole_par")


def correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r over non-null pairs, or null instead of an error if either is constant."""
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def is_finite(*columns: str) -> Column:
    """Check that all columns are finite. A single infinite value would corrupt a model fit."""
    return sum(F.abs(column) for column in columns) < float("inf")


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))
