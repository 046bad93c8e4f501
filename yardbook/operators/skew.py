"""Skew handling: process oversized groups separately so that the rest can use a cheaper plan."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from yardbook.operators.joins import null_safe_join, size_in_bytes, with_join_hint
from yardbook.session import task_rows
from yardbook.workspace import checkpoint_with_metrics

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    df: DataFrame, group_by: Sequence[str], small: Transform, large: Transform
) -> DataFrame:
    """Apply ``small`` to groups that fit in one task and ``large`` to the rest, then union them.

    Group sizes are computed first, which reads only the grouping columns.
    """
    max_rows = task_rows(df.sparkSession)
    if not group_by:
        return small(df) if df.count() <= max_rows else large(df)

    counts_df = df.groupBy(*group_by).agg(count("*").alias("_rows"))
    hot_keys_df = counts_df.filter(col("_rows") > max_rows).drop("_rows")
    hot_keys_df, metrics = checkpoint_with_metrics(
        hot_keys_df, size=size_in_bytes(hot_keys_df)
    )
    if not metrics["size"]:
        return small(df)
    hot_keys_df = with_join_hint(hot_keys_df, metrics["size"])
    return small(null_safe_join(df, hot_keys_df, group_by, "left_anti")).unionByName(
        large(null_safe_join(df, hot_keys_df, group_by, "left_semi"))
    )
