"""Order-dependent operations that avoid processing an entire group in one task.

A standard window function sends each group to a single task. Here rows are range-partitioned into
*slices*, one per shuffle partition, that are evenly sized regardless of group skew. Each slice is
processed independently, then adjusted using an offset table with one row per slice.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    from_json,
    lag,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from yardbook.functions.measures import alias_columns
from yardbook.operators.joins import null_safe_join
from yardbook.workspace import checkpoint

Order = Sequence[Column | str]


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(column) for column in columns]


def top_n_rows(df: DataFrame, order_by: Order, count: int) -> DataFrame:
    """Return the top ``count`` rows, numbered in ``row_no``. Each task emits at most that many."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(count).select(row_number.alias("row_no"), "*")


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, numbered in ``row_no``.

    Spark applies the limit to every partition before the shuffle, which avoids shuffling entire
    groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("row_no", row_number).filter(col("row_no") <= count)


def with_previous_period(
    df: DataFrame, entity: str, period: str, columns: Mapping[str, str]
) -> DataFrame:
    """Add lagged values from each entity's most recent earlier period, including nulls.

    ``columns`` maps output names to source columns. ``df`` must have one row per entity and
    period, so the number of periods bounds the size of each window.
    """
    window = Window.partitionBy(entity).orderBy(period)
    return df.withColumns(
        {name: lag(source).over(window) for name, source in columns.items()}
    )


def with_row_numbers(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order."""
    # Generated IDs are consecutive within each slice. Checkpointing keeps them stable on retries.
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    # Safe to collect: three values per shuffle partition, regardless of table size.
    slice_stats = sorted_df.groupBy("_slice").agg(F.count("*"), F.max("_id")).collect()
    offsets = [0] * max((row["_slice"] + 1 for row in slice_stats), default=0)
    running_count = 0
    for slice_id, row_count, max_id in sorted(slice_stats):
        running_count += row_count
        offsets[slice_id] = running_count - max_id
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_slice")]
    return sorted_df.select(*df.columns, (col("_id") + offset).alias(name))


def with_exclusive_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, Column | str],
) -> DataFrame:
    """For each ``{name: amount}``, add the sum of the amount over the group's preceding rows."""
    sliced_df = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_keys = [*group_by, "_slice"]
    preceding_slices = rows_before(group_by, ["_slice"])
    preceding_rows = rows_before(slice_keys, order_by)
    offsets, prefix_sums = {}, {}
    for name, amount in amounts.items():
        offsets[f"_carried_{name}"] = F.sum(F.sum(amount)).over(preceding_slices)
        local_sum = F.sum(amount).over(preceding_rows)
        prefix_sums[name] = zeroifnull(f"_carried_{name}") + zeroifnull(local_sum)

    # At most one row per slice, since only a slice's first group can start in an earlier slice.
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*alias_columns(offsets))
        .filter(coalesce(*offsets).isNotNull())
    )
    joined_df = null_safe_join(sliced_df, broadcast(offsets_df), slice_keys, "left")
    return joined_df.select(*df.columns, *alias_columns(prefix_sums))


def rows_before(group_by: Sequence[str], order_by: Order) -> WindowSpec:
    """Return a window over all preceding rows in the group. Use it only for small groups."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)
