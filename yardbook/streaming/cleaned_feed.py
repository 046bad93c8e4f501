"""Apply the cleaning rules to the message stream, where duplicate keys can arrive at any time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, bool_or, col, when
from pyspark.sql.streaming import DataStreamWriter

from yardbook.catalog import job
from yardbook.functions.parsing import finish_position
from yardbook.operators.keys import has_complete_key
from yardbook.plans.cleaning import is_reported_season
from yardbook.rules import RESULT_KEY
from yardbook.sources.layout import build_schema
from yardbook.sources.tables import read_feed
from yardbook.streaming.arrivals import replay_feed, create_checkpointed_writer
from yardbook.streaming.upsert_table import UpsertTable
from yardbook.workspace import create_unique_folder

# Messages with an incomplete result key never count as duplicates, so key them by message id too.
_KEY_COLUMNS = (*RESULT_KEY, "lone_message")
_VALUE_COLUMNS = ("season", "course", "finish", "sg_total")
_SCHEMA = f"{build_schema('message_id', *RESULT_KEY, *_VALUE_COLUMNS)}, lone_message bigint, kept boolean"


def follow_cleaned(feed: DataFrame, folder: str) -> DataStreamWriter:
    """Create a writer that upserts cleaned results, retracting any whose key gets a second message.

    State is one row per key, regardless of message count. Comparing the minimum and maximum
    message id distinguishes a duplicate key from a redelivery of the same message.
    """
    has_single_message = F.min("message_id") == F.max("message_id")
    results_df = (
        feed.withColumn(
            "lone_message", when(~has_complete_key(RESULT_KEY), col("message_id"))
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.min("message_id").alias("message_id"),
            *(any_value(name).alias(name) for name in _VALUE_COLUMNS),
            (has_single_message & bool_or(is_reported_season())).alias("kept"),
        )
    )
    table = _get_results_table(feed.sparkSession, folder)
    return (
        create_checkpointed_writer(results_df, folder)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )


def read_cleaned_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the results that ``follow_cleaned`` has accepted and not retracted."""
    position = finish_position(col("finish")).alias("finish_position")
    valid_df = _get_results_table(spark, folder).read().filter("kept")
    output_columns = ("season", "course", "finish", position, "sg_total")
    return valid_df.select("message_id", *RESULT_KEY, *output_columns)


@job
def stream_clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed through the cleaning rules and return the valid results."""
    folder = create_unique_folder(spark, "cleaned")
    archive_df = read_feed(spark, data_dir).select(
        "message_id", *RESULT_KEY, *_VALUE_COLUMNS
    )
    replay_feed(archive_df, lambda feed: follow_cleaned(feed, folder))
    return read_cleaned_messages(spark, folder)


def _get_results_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/results", _SCHEMA, _KEY_COLUMNS)
