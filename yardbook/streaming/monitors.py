"""Feed monitoring: weekly data quality metrics and alerts on mismatches with published results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, struct, trunc
from pyspark.sql.streaming import DataStreamWriter

from yardbook.catalog import job
from yardbook.functions.parsing import parse_date
from yardbook.operators.joins import null_safe_join, materialise_with_join_hint
from yardbook.operators.keys import has_complete_key
from yardbook.plans.cleaning import clean_results
from yardbook.rules import RESULT_KEY
from yardbook.sources import files
from yardbook.sources.buckets import bucket_column, bucket_pruning_filter
from yardbook.sources.layout import RESULT_COLUMNS, build_schema
from yardbook.sources.tables import read_feed
from yardbook.streaming.arrivals import (
    replay_feed,
    create_checkpointed_writer,
    deduplicate_messages,
)
from yardbook.streaming.upsert_table import UpsertTable
from yardbook.workspace import checkpoint, create_unique_folder

# A result sent more than this many days after play is a late report.
REPORTING_DAYS = 7

_WEEKLY_METRICS_SCHEMA = "week_start date, messages bigint, missing_sg bigint, missing_ids bigint, late_reports bigint"

# A change in any of these columns affects the published tables.
_MONITORED_COLUMNS = ("finish", "strokes", "sg_total")
_ALERT_KEY_COLUMNS = ("message_id", *RESULT_KEY)
_ALERT_VALUE_TYPES = {
    f"{side}_{name}": RESULT_COLUMNS[name]
    for name in _MONITORED_COLUMNS
    for side in ("old", "new")
}


def follow_coverage(feed: DataFrame, folder: str) -> DataStreamWriter:
    """Return a stream writer that counts messages and data quality issues by week sent.

    Weeks start on Monday in UTC. There is no watermark, so late-arriving messages are always
    counted in the week they were sent.
    """
    sent_date = col("sent_at").cast("date")
    quality_flags = {
        "missing_sg": col("sg_total").isNull(),
        "missing_ids": ~has_complete_key(RESULT_KEY),
        "late_reports": datediff(sent_date, parse_date(col("event_date")))
        > REPORTING_DAYS,
    }
    messages_df = feed.withColumns(
        {"week_start": trunc(sent_date, "week"), **quality_flags}
    )
    weekly_df = (
        deduplicate_messages(
            messages_df.select("message_id", "week_start", *quality_flags)
        )
        .groupBy("week_start")
        .agg(
            count("*").alias("messages"),
            *(count_if(name).alias(name) for name in quality_flags),
        )
    )
    table = _get_weekly_metrics_table(feed.sparkSession, folder)
    return (
        create_checkpointed_writer(weekly_df, folder)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )


def weekly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Read the weekly counts written by ``follow_coverage``."""
    return _get_weekly_metrics_table(spark, folder).read()


@job
def stream_weekly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed, and count missing SG, missing ids and late reports by week."""
    folder = create_unique_folder(spark, "coverage")
    required_columns = ("message_id", "sent_at", *RESULT_KEY, "event_date", "sg_total")
    archive_df = read_feed(spark, data_dir).select(*required_columns)
    replay_feed(archive_df, lambda feed: follow_coverage(feed, folder))
    return weekly_coverage(spark, folder)


def select_monitored_results(cleaned_df: DataFrame) -> DataFrame:
    """Select the key and monitored columns of published results that have a complete key."""
    return cleaned_df.filter(has_complete_key(RESULT_KEY)).select(
        *RESULT_KEY, *_MONITORED_COLUMNS
    )


def find_mismatches(monitored_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Return the messages that differ from their monitored result, with old and new values."""
    old_names, new_names = (
        {name: f"{side}_{name}" for name in _MONITORED_COLUMNS}
        for side in ("old", "new")
    )
    incoming_df = materialise_with_join_hint(
        messages_df.withColumnsRenamed(new_names), may_be_skewed=True
    )
    return (
        null_safe_join(
            monitored_df.withColumnsRenamed(old_names), incoming_df, RESULT_KEY
        )
        .filter(struct(*old_names.values()) != struct(*new_names.values()))
        .select(*_ALERT_KEY_COLUMNS, *_ALERT_VALUE_TYPES)
    )


def create_alerts_writer(
    feed: DataFrame, monitored_df: DataFrame, folder: str
) -> DataStreamWriter:
    """Return a stream writer that appends an alert per message that differs from ``monitored_df``.

    ``monitored_df`` is first written to ``folder``, partitioned by bucket, so each micro-batch
    reads only the buckets for its keys. The comparison uses a batch join because a streaming join
    could neither prune those partitions nor broadcast the messages.
    """
    spark = feed.sparkSession
    monitored_path = f"{folder}/watched"
    bucket = bucket_column(spark, folder, ["tournament_id"])
    bucketed_df = monitored_df.select("*", bucket)
    writer = bucketed_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(monitored_path, mode="overwrite", partitionBy="bucket")
    stored_df = spark.read.schema(bucketed_df.schema).parquet(monitored_path)

    def write_batch_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        alerts_df = find_mismatches(
            stored_df.filter(bucket_pruning_filter(batch_df, bucket)), batch_df
        )
        alerts_df.write.parquet(
            f"{folder}/alerts/batch_id={batch_id}", mode="overwrite"
        )

    files.make_folder(spark, f"{folder}/alerts")
    messages_df = feed.filter(has_complete_key(RESULT_KEY)).select(
        *_ALERT_KEY_COLUMNS, *_MONITORED_COLUMNS
    )
    return create_checkpointed_writer(
        deduplicate_messages(messages_df), folder
    ).foreachBatch(write_batch_alerts)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts written by ``create_alerts_writer``."""
    value_fields = (
        f"{name} {data_type}" for name, data_type in _ALERT_VALUE_TYPES.items()
    )
    schema = ", ".join([build_schema(*_ALERT_KEY_COLUMNS), *value_fields])
    return spark.read.schema(schema).parquet(f"{folder}/alerts").drop("batch_id")


@job
def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived feed, and list the messages that differ from a published result."""
    folder = create_unique_folder(spark, "alerts")
    archive_df = read_feed(spark, data_dir).select(
        *_ALERT_KEY_COLUMNS, *_MONITORED_COLUMNS
    )
    monitored_df = select_monitored_results(clean_results(spark, data_dir))
    replay_feed(
        archive_df, lambda feed: create_alerts_writer(feed, monitored_df, folder)
    )
    return read_alerts(spark, folder)


def _get_weekly_metrics_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/weeks", _WEEKLY_METRICS_SCHEMA, ["week_start"])
