"""Hash bucketing for stored tables, so small updates read and write only the affected buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from yardbook.session import table_buckets
from yardbook.sources import files

_MARKER_PREFIX = "_buckets-"


def bucket_column(spark: SparkSession, folder: str, keys: Sequence[str]) -> Column:
    """Return the ``bucket`` column expression for the table at ``folder``.

    The first call saves the session's bucket count in a marker file, fixing it for that table.
    """
    markers = files.entries(spark, folder, _MARKER_PREFIX)
    num_buckets = (
        int(markers[0].removeprefix(_MARKER_PREFIX))
        if markers
        else table_buckets(spark)
    )
    if not markers:
        files.write_bytes(spark, f"{folder}/{_MARKER_PREFIX}{num_buckets}", b"")
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int").alias("bucket")


def bucket_pruning_filter(df: DataFrame, bucket: Column) -> Column:
    """Return a predicate that prunes a stored table to the buckets that rows of ``df`` hash to."""
    return col("bucket").isin(
        [row.bucket for row in df.select(bucket).distinct().collect()]
    )
