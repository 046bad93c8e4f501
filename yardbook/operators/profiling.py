"""Data profiling: table shape, missing values and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    isnan,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from yardbook.operators.ordering import with_exclusive_prefix_sums

QUARTILES = (25, 50, 75)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since NaN propagates through means and sorts above every number."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    return df.withColumns(
        {name: expr(f"nanvl(`{name}`, NULL)") for name in float_columns}
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, type and null count, plus the table shape, in one scan."""
    non_null_counts = array(*(count(f"`{name}`") for name in df.columns))
    names, data_types = zip(*df.dtypes)
    column_index = col("place")
    return (
        df.agg(count("*").alias("row_count"), non_null_counts.alias("present"))
        .select("row_count", posexplode("present").alias("place", "present"))
        .select(
            lit(list(names))[column_index].alias("column_name"),
            (column_index + 1).alias("column_no"),
            lit(list(data_types))[column_index].alias("data_type"),
            "row_count",
            lit(len(names)).alias("column_count"),
            (col("row_count") - col("present")).alias("missing_count"),
        )
    )


def missing_rate(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the row count, null count and null rate of a column, per group or overall."""
    row_count = count("*")
    null_count = count_if(col(column).isNull())
    return df.groupBy(*group_by).agg(
        row_count.alias("row_count"),
        null_count.alias("missing_rows"),
        try_divide(null_count, row_count).alias("missing_rate"),
    )


def describe(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = QUARTILES
) -> DataFrame:
    """Return each column's count, mean, sample stddev, min, max and exact interpolated percentiles.

    Spark's ``percentile`` collects all distinct values of a column in one task. This function
    instead counts each value and locates the percentiles with a distributed cumulative sum.
    """
    value, frequency = col("value"), col("count")
    row_values = array(*(col(name).cast("double") for name in columns))
    counts_df = (
        df.select(posexplode(row_values).alias("place", "value"))
        .filter(value.isNotNull() & ~isnan(value))
        .groupBy("place", "value")
        .count()
    )
    cumulative_df = with_exclusive_prefix_sums(
        counts_df, ["place"], ["value"], {"smaller": frequency}
    )
    means_df = cumulative_df.groupBy("place").agg(
        F.sum(frequency).alias("value_count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value"),
    )
    last_position = col("value_count") - 1
    sum_of_squares = F.sum(frequency * (value - col("mean_value")) ** 2)
    stats_df = (
        cumulative_df.join(broadcast(means_df), "place")
        .groupBy("place", "value_count", "mean_value")
        .agg(
            sqrt(try_divide(sum_of_squares, last_position)).alias("stddev_value"),
            F.min(value).alias("min_value"),
            *(
                _interpolate_at(last_position * p / 100).alias(f"p{p}")
                for p in percentiles
            ),
            F.max(value).alias("max_value"),
        )
    )
    names_df = df.sparkSession.tvf.posexplode(lit(list(columns))).toDF(
        "place", "column_name"
    )
    return (
        names_df.join(broadcast(stats_df), "place", "left")
        .fillna(0, "value_count")
        .drop("place")
    )


def _interpolate_at(position: Column) -> Column:
    """Interpolate between the two sorted values around a zero-based, fractional position."""
    lower, upper = (
        F.max(when(col("smaller") <= index, col("value")))
        for index in (floor(position), ceil(position))
    )
    interpolated = lower + (position - floor(position)) * (upper - lower)
    return when(lower == upper, lower).otherwise(interpolated)
