"""Helpers for comparing Spark results with reference results from DuckDB or plain Python."""

from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tests.made_up import make_feed_table, make_result_table
from yardbook.catalog import get_expected_sql
from yardbook.operators.profiling import nan_to_null
from yardbook.plans.cleaning import clean

TABLES = ("raw_results", "result_feed", "export_lines")

# Spark and DuckDB may round a mean differently at the ninth decimal place.
_FLOAT_TOLERANCE = {"abs": 3e-9, "rel": 1e-9}


def run_sql(data_dir, query) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def get_cleaned_rows_via_sql(data_dir):
    """Return the cleaned results as dictionaries, computed with DuckDB instead of Spark."""
    return run_sql(data_dir, get_expected_sql("clean_results")).to_pylist()


def create_results_df(spark, rows):
    return nan_to_null(spark.createDataFrame(make_result_table(rows)))


def create_cleaned_df(spark, rows):
    return clean(create_results_df(spark, rows))


def create_feed_df(spark, messages):
    return nan_to_null(spark.createDataFrame(make_feed_table(messages)))


def group_rows(rows, *keys):
    """Group row dictionaries by the tuple of their values for ``keys``."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return dict(groups)


def present(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def drop_null_rows(rows, *columns):
    return [row for row in rows if all(row[column] is not None for column in columns)]


def list_visible_entries(directory):
    """Return the sorted entry names in a directory, excluding checksum files."""
    return sorted(
        path.name for path in Path(directory).iterdir() if path.suffix != ".crc"
    )


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        expected.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if actual_row != expected_row:
            assert actual_row == {
                name: (
                    pytest.approx(value, **_FLOAT_TOLERANCE)
                    if isinstance(value, float)
                    else value
                )
                for name, value in expected_row.items()
            }


def collect_rows(df, *columns):
    """Collect rows as tuples in DataFrame order, selecting only ``columns`` if given."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_rows(df, *columns):
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(x is None, x) for x in row]
    )


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    df.collect()
    return list(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@contextmanager
def recorded_plans(spark):
    """Record the physical plan of each query executed within the block."""
    plans, df_class = [], type(spark.range(0))

    def wrap_action(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(instance, *args, **kwargs)

        return wrapper

    actions = [
        (df_class, name) for name in ("checkpoint", "collect", "count", "toArrow")
    ]
    actions += [(DataFrameWriter, "parquet"), (DataFrameWriter, "csv")]
    with pytest.MonkeyPatch.context() as patch:
        for cls, name in actions:
            patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            yield plans


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
