"""Recommended Spark session settings and the configurable size limits used by jobs."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.yardbook.broadcastBytes"
TASK_ROWS = "spark.yardbook.taskRows"
PARTITION_ROWS = "spark.yardbook.partitionRows"
TABLE_BUCKETS = "spark.yardbook.tableBuckets"

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Messages can arrive arbitrarily late, so streaming state is never evicted and is kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and passes repeat the same stages, so cache the generated code to compile it only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

# For a single machine and up to about a million results. At that scale the JVM would spend more
# time on JIT compilation and zeroing large memory pages than on processing rows.
SMALL_DATA_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": (
        "-Xms2g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    # Logs go to the console here, and Spark warns about every CSV header it was told to ignore.
    "spark.log.level": "ERROR",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` overrides them."""
    builder = SparkSession.builder.appName("yardbook")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may sort."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def partition_rows(spark: SparkSession) -> int:
    """Return the target number of rows per partition for large tables."""
    return int(spark.conf.get(PARTITION_ROWS, "1000000"))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and bounds the rows per partition."""
    min_partitions = math.ceil(row_count / partition_rows(spark))
    return max(min_partitions, spark.sparkContext.defaultParallelism)


def table_buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets for a new table that receives corrections."""
    return int(spark.conf.get(TABLE_BUCKETS, "8"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
