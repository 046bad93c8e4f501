"""Helpers for running NumPy code in Spark tasks on size-bounded slices of Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import yardbook
from yardbook.sources import files
from yardbook.workspace import create_unique_folder

# Maps column names to NumPy arrays, Arrow arrays or lists of equal length.
Columns = Mapping[str, Any]

# Intermediate arrays are tens of times the text size, so this limits task memory to tens of MB.
SLICE_BYTES = 1 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[..., Columns],
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same names.

    ``compute`` receives one Arrow array per input and returns one value per row. Only the inputs
    are serialised to Python, where they are sliced by the size of the first input.
    """
    spark_schema, arrow_schema = _parse_schema(df.sparkSession, schema)

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in slice_bounds(batch.field(0)):
                computed = compute(*batch[start:stop].flatten())
                yield _to_record_batch(computed, arrow_schema).to_struct_array()

    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    # Wrap the UDF in explode so that filter pushdown cannot make Spark evaluate it twice.
    computed = explode(array(arrow_udf(process_slices, spark_schema)(input_struct)))
    temp_col = f"computed_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, computed)
        .drop(*spark_schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    schema: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Map each partition's Arrow batches to any number of rows matching ``schema``."""
    spark_schema, arrow_schema = _parse_schema(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, schema: str, compute: Callable[[Iterator[dict]], Iterable[Sequence]]
) -> DataFrame:
    """Map each partition's rows, as dictionaries, to any number of tuples matching ``schema``."""
    column_names = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffer_size = [], 0
        for row in compute(_iter_row_dicts(batches)):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, str | bytes | list) else 8
                for value in row
            )
            if buffer_size >= SLICE_BYTES:
                yield dict(zip(column_names, zip(*buffer)))
                buffer, buffer_size = [], 0
        if buffer:
            yield dict(zip(column_names, zip(*buffer)))

    return map_batches(df, schema, process_partition)


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a bounded amount of data in column ``by``."""
    for batch in batches:
        for start, stop in slice_bounds(batch[by]):
            yield batch[start:stop]


def slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``SLICE_BYTES`` plus at most one row, without splitting values."""
    is_list = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy() * np.int64(8 if is_list else 1)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    return pairwise([*starts.tolist(), len(values)])


def to_list_array(lengths: np.ndarray, values: np.ndarray | Columns) -> pa.ListArray:
    """Build a list array with the given list lengths from flat values or struct fields."""
    flat_values = (
        pa.record_batch(values).to_struct_array()
        if isinstance(values, Mapping)
        else values
    )
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), flat_values
    )


def _iter_row_dicts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(len(batch) * SLICE_BYTES // max(batch.nbytes, 1), 1)
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def _parse_schema(spark: SparkSession, schema: str) -> tuple[StructType, pa.Schema]:
    _ship_library(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors once per SparkContext.

    Skipped if the library was imported from an archive, which the executors already have.
    """
    package_dir = Path(yardbook.__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = (
        f"{create_unique_folder(spark, 'library')}/yardbook-{uuid.uuid4().hex}.zip"
    )
    files.write_bytes(spark, archive_path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualified_uri(spark, archive_path))
    _contexts_with_library.add(spark.sparkContext)
