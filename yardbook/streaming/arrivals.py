"""Stream files from a landing directory, and replay archives through the same code path."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from yardbook.operators.profiling import nan_to_null
from yardbook.sources import files
from yardbook.sources.layout import FEED_SCHEMA
from yardbook.workspace import Scratch

# Limits the size of a micro-batch, and therefore how much data any one key can have in it.
MAX_BYTES_PER_TRIGGER = 64 * 1024**3

# Number of batches that an archive is split into for replay.
REPLAY_BATCH_COUNT = 3

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=batch_bytes,
    )


def read_feed_stream(
    spark: SparkSession, landing_dir: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream result messages from the Parquet files in ``landing_dir``."""
    return nan_to_null(
        create_file_stream_reader(spark, batch_bytes)
        .schema(FEED_SCHEMA)
        .parquet(landing_dir)
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by message id with no watermark, keeping one state entry per id.

    Spark shuffles all duplicates of an id to the task that holds its state. Each Arrow batch is
    deduplicated before the shuffle, so a heavily duplicated message does not skew that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["message_id"], return_index=True)
            yield batch.take(first_indices)

    return messages_df.mapInArrow(
        deduplicate_batches, messages_df.schema
    ).dropDuplicates(["message_id"])


def create_checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    """Create a stream writer that checkpoints under ``folder`` so it can resume after a restart."""
    return df.writeStream.option("checkpointLocation", f"{folder}/progress")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the stream last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    spark: SparkSession,
    hold: Callable[[str], None],
    follow: Callable[[str], DataStreamWriter],
) -> None:
    """Backfill a stream's tables from an archive, using the same code as live ingestion.

    ``hold`` writes the archive to a given staging directory, partitioned by ``delivery``.
    ``follow`` creates the stream writer for a given landing directory. Partitions are moved there
    one at a time, and the stream is resumed after each.
    """
    with Scratch(spark) as scratch:
        staging_dir = scratch.new_path("held")
        landing_dir = scratch.new_path("landing")
        hold(staging_dir)
        files.make_folder(spark, landing_dir)
        writer = follow(landing_dir)
        batch_dirs = files.entries(spark, staging_dir, "delivery=")
        for batch_index, batch_dir in enumerate(batch_dirs):
            files.move(
                spark, f"{staging_dir}/{batch_dir}", f"{landing_dir}/{batch_index}"
            )
            run_available_now(writer)
        if not batch_dirs:
            run_available_now(writer)


def replay_feed(
    feed_df: DataFrame, follow: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay archived messages, in their stored order, through the stream that ``follow`` defines.

    ``feed_df`` is copied to staging, so it should contain only the columns that the stream reads.
    """
    spark = feed_df.sparkSession
    indexed_df = feed_df.withColumn("position", monotonically_increasing_id())
    probabilities = [i / REPLAY_BATCH_COUNT for i in range(1, REPLAY_BATCH_COUNT)]
    boundaries = indexed_df.approxQuantile(
        "position", probabilities, relativeError=0.01
    )
    batch_index = sum(
        ((col("position") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    staging_writer = indexed_df.select(
        *feed_df.columns, batch_index.alias("delivery")
    ).write.partitionBy("delivery")
    replay(
        spark,
        staging_writer.parquet,
        lambda landing_dir: follow(read_feed_stream(spark, landing_dir)),
    )
