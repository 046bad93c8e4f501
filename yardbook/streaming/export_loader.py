"""Incrementally ingest CSV exports from a landing directory into a Parquet table."""

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, pmod, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from yardbook.catalog import job
from yardbook.functions.csv_cells import has_content
from yardbook.sources import exports
from yardbook.sources.layout import FILLER_COLUMNS, RESULT_SCHEMA
from yardbook.sources.tables import read_export_lines
from yardbook.streaming.arrivals import (
    REPLAY_BATCH_COUNT,
    create_file_stream_reader,
    replay,
    create_checkpointed_writer,
)
from yardbook.workspace import create_unique_folder


def create_exports_writer(
    spark: SparkSession, landing_dir: str, folder: str
) -> DataStreamWriter:
    """Create a stream writer that appends each export in ``landing_dir`` to a table exactly once.

    Each non-blank line after the header becomes a row, tagged with its file name. Files whose names
    start with ``_`` or ``.`` are treated as in-progress uploads: they trigger a warning and are
    loaded once renamed.
    """
    if pending_uploads := exports.hidden_exports(spark, landing_dir):
        warnings.warn(
            f"Not loaded until renamed: {', '.join(pending_uploads)}", stacklevel=2
        )
    # Use a single predicate so Spark cannot filter out a blank header before header detection runs.
    is_data_line = has_content(when(~_is_first_line(), col("value")))
    results_df = (
        create_file_stream_reader(spark)
        .text(landing_dir)
        .filter(is_data_line)
        .select(
            exports.cells_of("value").alias("cells"),
            exports.export_name().alias("file_name"),
        )
        .select("cells.*", "file_name")
        .select(*exports.typed_columns(), "file_name")
    )
    return (
        create_checkpointed_writer(results_df, folder)
        .format("parquet")
        .option("path", f"{folder}/results")
    )


def read_loaded_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows written so far by the ``create_exports_writer`` stream."""
    stored_df = spark.read.schema(f"{RESULT_SCHEMA}, file_name string").parquet(
        f"{folder}/results"
    )
    return stored_df.drop(*FILLER_COLUMNS)


@job
def stream_load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived exports into a table, and summarise it by file and season."""
    lines_df = read_export_lines(spark, data_dir)
    folder = create_unique_folder(spark, "loaded")
    partition_columns = {
        "delivery": pmod(xxhash64("file_name"), lit(REPLAY_BATCH_COUNT)),
        "export": exports.export_subfolder(col("file_name")),
    }
    replay(
        spark,
        hold=lambda staging_dir: exports.restore_exports(
            lines_df, staging_dir, **partition_columns
        ),
        follow=lambda landing_dir: create_exports_writer(spark, landing_dir, folder),
    )
    return (
        read_loaded_results(spark, folder)
        .groupBy("file_name", "season")
        .agg(
            count("*").alias("row_count"),
            count("sg_total").alias("measured_rows"),
            F.sum("strokes").alias("total_strokes"),
        )
    )


def _is_first_line() -> Column:
    """Return a predicate that matches each file's first line, since streams have no line numbers.

    Given a blank header, Spark's CSV reader would skip the first data line too. Only a hash
    identifying each line's file block is sent to the Python UDF.
    """

    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_hash = None
        for batch in batches:
            hashes = batch.to_numpy()
            yield pa.array(np.r_[hashes[0] != previous_hash, hashes[1:] != hashes[:-1]])
            previous_hash = hashes[-1]

    block_start = col("_metadata.file_block_start")
    block_hash = xxhash64("_metadata.file_path", block_start)
    return (block_start == 0) & arrow_udf(differs_from_previous, "boolean")(block_hash)
