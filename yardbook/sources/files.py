"""File and directory operations on any Spark-supported storage: local, HDFS or an object store."""

import shutil
from collections.abc import Iterator, Sequence
from contextlib import closing

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 8 << 20


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    hadoop_fs, path = _resolve(spark, folder)
    if not hadoop_fs.mkdirs(path):
        raise OSError(f"Could not make the folder {folder}")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    hadoop_fs, path = _resolve(spark, location)
    return hadoop_fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists and is a directory."""
    hadoop_fs, path = _resolve(spark, location)
    return hadoop_fs.exists(path) and hadoop_fs.getFileStatus(path).isDirectory()


def entries(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``folder`` starting with ``prefix``; empty if it doesn't exist."""
    hadoop_fs, path = _resolve(spark, folder)
    statuses = hadoop_fs.listStatus(path) if hadoop_fs.exists(path) else ()
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if name.startswith(prefix))


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, as Spark reports it for input files."""
    hadoop_fs, path = _resolve(spark, location)
    qualified_path = hadoop_fs.makeQualified(path).toString()
    return _path_class(spark)(qualified_path).toUri().toString()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file."""
    hadoop_fs, path = _resolve(spark, location)
    with closing(hadoop_fs.create(path)) as sink:
        sink.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    hadoop_fs, path = _resolve(spark, location)
    with closing(hadoop_fs.open(path)) as source:
        return bytes(source.readAllBytes())


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively list files matching a glob, relative to ``folder``; skip hidden directories."""
    if not is_folder(spark, folder):
        return []
    hadoop_fs, dir_glob = _resolve(spark, folder)
    path_class, paths = _path_class(spark), []
    prefix = f"{hadoop_fs.makeQualified(dir_glob).toString()}/"
    while len(hadoop_fs.globStatus(dir_glob)):
        matches = hadoop_fs.globStatus(path_class(dir_glob, pattern))
        paths += [match.getPath().toString() for match in matches if match.isFile()]
        dir_glob = path_class(dir_glob, "[^_.]*")
    return sorted(path.removeprefix(prefix) for path in paths)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file."""
    copy_args = (*_resolve(spark, source), *_resolve(spark, target))
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def join(spark: SparkSession, first: str, others: Sequence[str]) -> str:
    """Concatenate files in the same working directory and return the output path.

    HDFS concatenates by relinking blocks. On other file systems an executor copies the bytes to a
    file suffixed with its task attempt id, so a retry cannot mix its output with a lost task's.
    """
    hadoop_fs, path = _resolve(spark, first)
    if hadoop_fs.hasPathCapability(path, "fs.capability.paths.concat"):
        parts = [_resolve(spark, other)[1] for other in others]
        parts = [part for part in parts if hadoop_fs.getFileStatus(part).getLen()]
        if parts:
            sources = spark.sparkContext._gateway.new_array(
                _path_class(spark), len(parts)
            )
            sources[:] = parts
            hadoop_fs.concat(path, sources)
        return first

    uris = [
        qualified_uri(spark, part).replace("s3a://", "s3://", 1)
        for part in (first, *others)
    ]

    def copy_bytes(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffix = f"-{TaskContext.get().taskAttemptId()}"
        arrow_fs, target = fs.FileSystem.from_uri(uris[0] + suffix)
        folder = target.rpartition("/")[0]
        with arrow_fs.open_output_stream(target, compression=None) as sink:
            for part in uris:
                with arrow_fs.open_input_file(
                    f"{folder}/{part.rpartition('/')[2]}"
                ) as source:
                    shutil.copyfileobj(source, sink, _COPY_BUFFER_BYTES)
        yield pa.record_batch({"suffix": [suffix]})

    (result,) = (
        spark.range(1, numPartitions=1)
        .mapInArrow(copy_bytes, "suffix string")
        .collect()
    )
    return first + result.suffix


def move(spark: SparkSession, source: str, target: str, replace: bool = False) -> None:
    """Rename a file or directory. With ``replace``, overwrite an existing file at ``target``."""
    fs_package = spark._jvm.org.apache.hadoop.fs
    hadoop_fs, path = _resolve(spark, source)
    options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
    options[0] = (
        fs_package.Options.Rename.OVERWRITE
        if replace
        else fs_package.Options.Rename.NONE
    )
    context = fs_package.FileContext.getFileContext(
        hadoop_fs.getUri(), hadoop_fs.getConf()
    )
    context.rename(
        hadoop_fs.makeQualified(path),
        hadoop_fs.makeQualified(fs_package.Path(target)),
        options,
    )


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a working directory created by the current job."""
    hadoop_fs, path = _resolve(spark, folder)
    hadoop_fs.delete(path, True)


def _path_class(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path


def _resolve(spark: SparkSession, location: str):
    path = _path_class(spark)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
