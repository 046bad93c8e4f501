"""Publishing pipeline: reads CSV exports and writes the two ranked tables as Parquet and CSV."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, map_from_arrays, when

from yardbook.catalog import job
from yardbook.operators.keys import drop_duplicated_keys
from yardbook.operators.profiling import profile_columns
from yardbook.plans.cleaning import clean, clean_rows
from yardbook.plans.courses import course_table
from yardbook.plans.player_seasons import player_season_table
from yardbook.rules import FIRST_SEASON, MIN_TOURNAMENTS, RESULT_KEY, SG_MEASURES
from yardbook.sources.exports import read_exports, restore_exports
from yardbook.sources.published import (
    COURSE_TABLE,
    PLAYER_TABLE,
    TableMetadata,
    publish_table,
    read_published,
    read_published_csv,
)
from yardbook.sources.tables import read_export_lines, read_results
from yardbook.workspace import Scratch, create_unique_folder

TABLES = (PLAYER_TABLE, COURSE_TABLE)

_ATTRIBUTE_COLUMNS = (
    "season",
    "player",
    "course",
    "strokes",
    "hole_par",
    "made_cut",
    "finish",
)
_USED_COLUMNS = (*RESULT_KEY, *_ATTRIBUTE_COLUMNS, *SG_MEASURES)

# Sort keys for each CSV, so that the output of two runs can be compared line by line.
_CSV_ORDER = {
    PLAYER_TABLE: ("season", "player_id"),
    COURSE_TABLE: ("difficulty_rank", "course"),
}


def publish(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    first_season: int = FIRST_SEASON,
    min_tournaments: int = MIN_TOURNAMENTS,
    tables: Sequence[str] = TABLES,
) -> DataFrame:
    """Load the exports, clean them, publish the tables, and report ``stage`` and ``row_count``.

    Existing outputs are overwritten, so an interrupted run can be recovered by rerunning it.
    The exports are parsed and deduplicated only once, into column-pruned staging tables. Stage
    row counts are collected during those writes.
    """
    exports_df = read_used_columns(spark, input_folder)
    with Scratch(spark) as scratch:
        loaded_df, load_metrics = scratch.store_with(
            "loaded", exports_df, rows=count("*")
        )
        dedup_observation = Observation()
        deduped_df = drop_duplicated_keys(loaded_df, RESULT_KEY).observe(
            dedup_observation, count("*").alias("rows")
        )
        filtered_df = clean_rows(deduped_df, first_season)
        cleaned_df, clean_metrics = scratch.store_with(
            "cleaned", filtered_df, rows=count("*")
        )
        table_metadata = publish_cleaned(
            cleaned_df, output_folder, min_tournaments, tables
        )
    stage_counts = {
        "loaded": load_metrics["rows"],
        "dropped_repeats": load_metrics["rows"] - dedup_observation.get["rows"],
        "before_season_cut": dedup_observation.get["rows"],
        "cleaned": clean_metrics["rows"],
    }
    return _build_row_count_report(
        spark, stage_counts, read_outputs(spark, output_folder, tables, table_metadata)
    )


def read_used_columns(spark: SparkSession, input_folder: str) -> DataFrame:
    """Read the exports, selecting only the fifteen columns that the published tables need."""
    return read_exports(spark, input_folder).select(*_USED_COLUMNS)


def publish_results(results_df: DataFrame, output_folder: str) -> None:
    """Clean the raw results once, and publish both tables from them."""
    with Scratch(results_df.sparkSession) as scratch:
        cleaned_df = scratch.store("cleaned", clean(results_df.select(*_USED_COLUMNS)))
        publish_cleaned(cleaned_df, output_folder)


def publish_cleaned(
    cleaned_df: DataFrame,
    output_folder: str,
    min_tournaments: int = MIN_TOURNAMENTS,
    tables: Sequence[str] = TABLES,
) -> dict[str, TableMetadata]:
    """Build the named tables from the same cleaned rows and write each as Parquet and CSV."""
    builders = {
        PLAYER_TABLE: lambda: player_season_table(cleaned_df, min_tournaments),
        COURSE_TABLE: lambda: course_table(cleaned_df),
    }
    return {
        name: publish_table(builders[name](), output_folder, name, _CSV_ORDER[name])
        for name in tables
    }


def read_outputs(
    spark: SparkSession,
    output_folder: str,
    tables: Sequence[str] = TABLES,
    table_metadata: Mapping[str, TableMetadata] | None = None,
) -> dict[str, DataFrame]:
    """Read a run's outputs, keyed by file name. Each CSV uses the matching Parquet schema."""
    outputs = {}
    for name in tables:
        schema, multiline = table_metadata[name] if table_metadata else (None, None)
        parquet_df = read_published(spark, output_folder, name, schema)
        csv_df = read_published_csv(
            spark, output_folder, name, parquet_df.schema, multiline
        )
        outputs |= {f"{name}.parquet": parquet_df, f"{name}.csv": csv_df}
    return outputs


def publish_archive(
    lines_df: DataFrame, output_folder: str, tables: Sequence[str]
) -> DataFrame:
    """Restore the export files from their archived lines and run ``publish`` on them."""
    with Scratch(lines_df.sparkSession) as scratch:
        exports_folder = scratch.new_path("exports")
        restore_exports(lines_df, exports_folder)
        return publish(
            lines_df.sparkSession, exports_folder, output_folder, tables=tables
        )


@job
def publish_tables(
    spark: SparkSession, data_dir: str, output_folder: str = ""
) -> DataFrame:
    """Publish both tables from the archived exports, and report the row count at each stage."""
    output_folder = output_folder or create_unique_folder(spark, "published")
    return publish_archive(read_export_lines(spark, data_dir), output_folder, TABLES)


@job
def publish_player_season_stats(
    spark: SparkSession, data_dir: str, output_folder: str = ""
) -> DataFrame:
    """Publish the player table from the archived exports, and return its Parquet output."""
    output_folder = output_folder or create_unique_folder(spark, "published")
    publish_archive(read_export_lines(spark, data_dir), output_folder, [PLAYER_TABLE])
    return read_published(spark, output_folder, PLAYER_TABLE)


@job
def publish_course_difficulty(
    spark: SparkSession, data_dir: str, output_folder: str = ""
) -> DataFrame:
    """Publish the course table from the archived exports, and return its CSV output."""
    output_folder = output_folder or create_unique_folder(spark, "published")
    publish_archive(read_export_lines(spark, data_dir), output_folder, [COURSE_TABLE])
    return read_outputs(spark, output_folder, [COURSE_TABLE])[f"{COURSE_TABLE}.csv"]


def profile_published(spark: SparkSession, output_folder: str) -> DataFrame:
    """Profile both CSV outputs, reading them without an explicit schema."""
    is_numeric = ~col("column_name").isin("player", "course")
    profile_dfs = (
        profile_columns(read_published_csv(spark, output_folder, name)).select(
            lit(name).alias("table_name"),
            "column_no",
            "column_name",
            "row_count",
            "column_count",
            when(is_numeric, col("missing_count")).alias("missing_count"),
        )
        for name in TABLES
    )
    return reduce(DataFrame.unionByName, profile_dfs)


@job
def published_table_profile(
    spark: SparkSession, data_dir: str, output_folder: str = ""
) -> DataFrame:
    """Publish both tables from the raw results, then profile the CSV files."""
    output_folder = output_folder or create_unique_folder(spark, "published")
    publish_results(read_results(spark, data_dir), output_folder)
    return profile_published(spark, output_folder)


def _build_row_count_report(
    spark: SparkSession,
    stage_counts: Mapping[str, int],
    outputs: Mapping[str, DataFrame],
) -> DataFrame:
    counts_map = map_from_arrays(
        lit(list(stage_counts)), lit(list(stage_counts.values()))
    )
    output_count_dfs = (
        df.select(lit(name), count("*")) for name, df in outputs.items()
    )
    report_df = reduce(DataFrame.union, output_count_dfs, spark.tvf.explode(counts_map))
    return report_df.toDF("stage", "row_count")
