"""Published tables: a Parquet dataset for downstream jobs and a single CSV file for dashboards."""

import csv
import io
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat_ws, count_if
from pyspark.sql.types import StructType

from yardbook.operators.ordering import nulls_last
from yardbook.sources import files

PLAYER_TABLE = "player_season_stats"
COURSE_TABLE = "course_difficulty"

# Standard quoting, with no whitespace trimming. Null is an empty field; an empty string is "".
_CSV_FORMAT = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless it is given another null marker; this is a Unicode noncharacter.
_UNUSED_NULL_MARKER = "\ufffe"


class TableMetadata(NamedTuple):
    """Metadata collected while publishing a table, so readers do not need to infer it."""

    schema: StructType
    spans_lines: bool


def publish_table(
    df: DataFrame, folder: str, name: str, sort_by: Sequence[str] = ()
) -> TableMetadata:
    """Write the dataset ``name.parquet`` and the file ``name.csv`` (with header), overwriting both.

    The table is computed once: the CSV is written from the Parquet output. Sorting and formatting
    run in parallel at any size; only concatenating the part files is serial. The finished CSV is
    committed with a single rename. A directory at the CSV path was not written by this function,
    so it raises ``IsADirectoryError`` instead of being overwritten.
    """
    spark = df.sparkSession
    csv_path = f"{folder}/{name}.csv"
    if files.is_folder(spark, csv_path):
        raise IsADirectoryError(
            f"{csv_path} is a folder. Move it away to publish a file there."
        )
    observation = Observation()
    observed_df = df.observe(
        observation, count_if(_has_line_break(df)).alias("line_breaks")
    )
    observed_df.write.parquet(f"{folder}/{name}.parquet", mode="overwrite")
    parquet_df = spark.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")
    sorted_df = parquet_df.orderBy(*nulls_last(*sort_by)) if sort_by else parquet_df

    # The staging path is fixed, so each run overwrites any files left by an interrupted run.
    staging_dir = staging_folder(folder, name)
    sorted_df.write.options(**_CSV_FORMAT, maxRecordsPerFile=0).csv(
        staging_dir, mode="overwrite"
    )
    files.write_bytes(spark, f"{staging_dir}/whole", _encode_csv_header(df.columns))
    part_files = sorted(
        files.entries(spark, staging_dir, "part-"),
        key=lambda part: int(part.split("-")[1]),
    )
    merged_path = files.join(
        spark, f"{staging_dir}/whole", [f"{staging_dir}/{part}" for part in part_files]
    )
    files.move(spark, merged_path, csv_path, replace=True)
    files.remove(spark, staging_dir)
    return TableMetadata(
        parquet_df.schema, spans_lines=observation.get["line_breaks"] > 0
    )


def staging_folder(folder: str, name: str) -> str:
    """Return the directory where a CSV is staged before it replaces the published file."""
    return f"{folder}/_{name}.csv.staging"


def read_published(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Parquet output of a published table."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{folder}/{name}.parquet")


def read_published_csv(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read the CSV output of a published table, inferring the schema if none is given.

    The file is splittable across tasks if no field contains a line break. If ``multiline`` is not
    given, detecting line breaks requires a scan of the table's Parquet output.
    """
    if multiline is None:
        multiline = _may_span_lines(spark, folder, name)
    options = {"nullValue": _UNUSED_NULL_MARKER, "multiLine": multiline}
    reader = spark.read.options(**_CSV_FORMAT, **options, header=True)
    return reader.csv(f"{folder}/{name}.csv", schema=schema, inferSchema=schema is None)


def _may_span_lines(spark: SparkSession, folder: str, name: str) -> bool:
    if not files.exists(spark, f"{folder}/{name}.parquet"):
        return True
    parquet_df = read_published(spark, folder, name)
    return not parquet_df.filter(_has_line_break(parquet_df)).isEmpty()


def _has_line_break(df: DataFrame) -> Column:
    string_columns = [
        name.replace("`", "``")
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    return concat_ws("", *(f"`{name}`" for name in string_columns)).rlike(r"[\r\n]")


def _encode_csv_header(columns: Sequence[str]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue().encode()
