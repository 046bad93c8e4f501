"""Parquet tables in a data directory. NaN in results is read as null, so no job handles NaN."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yardbook.operators.profiling import nan_to_null
from yardbook.sources import files
from yardbook.sources.exports import archive_exports, read_exports
from yardbook.sources.layout import FILLER_COLUMNS, RESULT_COLUMNS
from yardbook.sources.published import PLAYER_TABLE

_RESULTS_FILE = "raw_results.parquet"
_FEED_FILE = "result_feed.parquet"
_EXPORT_LINES_FILE = "export_lines.parquet"
_DRAFTS_FILE = "player_table_drafts.parquet"


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw results, which are typed but may have duplicates and nulls in any column."""
    return nan_to_null(spark.read.parquet(f"{data_dir}/{_RESULTS_FILE}"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived feed messages, each of which adds or corrects a result."""
    return nan_to_null(spark.read.parquet(f"{data_dir}/{_FEED_FILE}"))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports, one row per line of each file."""
    return spark.read.parquet(f"{data_dir}/{_EXPORT_LINES_FILE}")


def read_drafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unmodified draft player tables submitted for publication by other circuits."""
    return spark.read.parquet(f"{data_dir}/{_DRAFTS_FILE}")


def is_published_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a published player table but no raw results to rebuild it."""
    is_published = files.exists(spark, f"{folder}/{PLAYER_TABLE}.parquet")
    return is_published and not files.exists(spark, f"{folder}/{_RESULTS_FILE}")


def import_exports(spark: SparkSession, location: str, data_dir: str) -> None:
    """Initialise a data directory from CSV exports, for all jobs that do not need the feed.

    Existing tables are never overwritten: the import fails instead.
    """
    null_columns = dict.fromkeys(FILLER_COLUMNS, lit(None).cast("string"))
    results_df = (
        read_exports(spark, location).withColumns(null_columns).select(*RESULT_COLUMNS)
    )
    results_df.write.parquet(f"{data_dir}/{_RESULTS_FILE}")
    archive_exports(spark, location).write.parquet(f"{data_dir}/{_EXPORT_LINES_FILE}")
