"""Duplicate key detection and removal. Keys containing a null never count as duplicates."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc_nulls_last,
    lit,
    struct,
    when,
)

from yardbook.functions.measures import total
from yardbook.operators.joins import lookup_join
from yardbook.operators.ordering import top_n_per_group
from yardbook.session import task_rows


def has_complete_key(keys: Sequence[str]) -> Column:
    """Return whether all key columns are non-null."""
    return reduce(and_, (col(key).isNotNull() for key in keys))


def count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-null key with its row count as ``copies``."""
    return (
        df.filter(has_complete_key(keys)).groupBy(*keys).agg(count("*").alias("copies"))
    )


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, whether or not the rows are identical."""
    return count_rows_per_key(df, keys).filter(col("copies") > 1)


def drop_duplicated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop every row whose key is duplicated. Rows with a null in the key are always kept.

    Only the key columns are shuffled to find duplicates. Full rows are shuffled only if there are
    too many duplicated keys to broadcast, and downstream filters are still pushed down to the scan.
    """
    return flag_duplicates(df, keys).filter(~col("is_repeat")).drop("is_repeat")


def flag_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_repeat``, which is true for exactly the rows that ``drop_duplicated_keys`` removes.

    The key counts also identify all hot keys, including those with nulls, so no sampling is needed.
    """
    threshold = when(has_complete_key(keys), 1).otherwise(task_rows(df.sparkSession))
    counts_df = (
        df.groupBy(*keys)
        .agg(count("*").alias("_copies"))
        .filter(col("_copies") > threshold)
    )
    joined_df = lookup_join(df, counts_df, keys, "left", hot="_copies")
    is_duplicate = col("_copies").isNotNull() & has_complete_key(keys)
    return joined_df.withColumn("is_repeat", is_duplicate).drop("_copies")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_columns``."""
    latest_first = [desc_nulls_last(column) for column in version_columns]
    return top_n_per_group(df, keys, latest_first, count=1).drop("row_no")


def measure_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of key uniqueness metrics, including the impact of dropping duplicates."""
    has_key = has_complete_key(keys)
    row_count = col("count")
    is_duplicate = has_key & (row_count > 1)
    return (
        df.groupBy(*keys)
        .count()
        .agg(
            count_if(has_key).alias("total_keys"),
            count_if(is_duplicate).alias("repeated_keys"),
            total(when(is_duplicate, row_count)).alias("repeated_rows"),
            total(when(~has_key, row_count)).alias("null_key_rows"),
            total(when(~is_duplicate, row_count)).alias("rows_after_removal"),
        )
    )


def compare_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count, distinct row count and conflicting columns of each duplicated key."""
    duplicates_df = lookup_join(
        df, repeated_keys(df, keys).select(*keys), keys, "left_semi"
    )
    versions_df = duplicates_df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    # Wrap each value in a struct so that min and max do not ignore nulls.
    differing_columns = [
        when(F.min(struct(name)) != F.max(struct(name)), lit(name))
        for name in df.columns
        if name not in keys
    ]
    return versions_df.groupBy(*keys).agg(
        F.sum("_copies").alias("copies"),
        count("*").alias("versions"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )
