"""Lookback windows over ordered groups, where most groups are small but any may be very large."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count_if, explode, expr, sequence

from yardbook.operators.ordering import (
    Order,
    rows_before,
    with_row_numbers,
    with_exclusive_prefix_sums,
)
from yardbook.operators.skew import apply_by_group_size
from yardbook.session import task_rows

# Small enough to keep all cores busy, large enough that the overlap between blocks is negligible.
_BLOCK_ROWS = 4096


def with_lookback_columns(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    max_lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``max_lookback`` rows within the group.

    Oversized groups are split into overlapping blocks, each of which includes the last
    ``max_lookback`` rows of the previous block.
    """

    def process_small_groups(groups_df: DataFrame) -> DataFrame:
        return groups_df.withColumns(
            dict(build_columns(Window.partitionBy(*group_by).orderBy(*order_by)))
        )

    def process_large_groups(groups_df: DataFrame) -> DataFrame:
        block_rows = max(min(task_rows(df.sparkSession), _BLOCK_ROWS), max_lookback)
        block_id = expr(f"_number div {block_rows}")
        overlap_block_id = expr(f"(_number + {max_lookback}) div {block_rows}")
        return (
            with_row_numbers(groups_df, [*group_by, *order_by], "_number")
            .withColumn("_block", explode(sequence(block_id, overlap_block_id)))
            .withColumns(
                dict(
                    build_columns(
                        Window.partitionBy("_block", *group_by).orderBy("_number")
                    )
                )
            )
            .filter(col("_block") == block_id)
            .drop("_number", "_block")
        )

    return apply_by_group_size(
        df, group_by, small=process_small_groups, large=process_large_groups
    )


def with_run_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Order, ends_run: Column, name: str
) -> DataFrame:
    """Number each group's runs from 0. A new run starts after each row matching ``ends_run``."""

    def process_small_groups(groups_df: DataFrame) -> DataFrame:
        return groups_df.withColumn(
            name, count_if(ends_run).over(rows_before(group_by, order_by))
        )

    def process_large_groups(groups_df: DataFrame) -> DataFrame:
        return with_exclusive_prefix_sums(
            groups_df, group_by, order_by, {name: ends_run.cast("int")}
        )

    return apply_by_group_size(
        df, group_by, small=process_small_groups, large=process_large_groups
    )
