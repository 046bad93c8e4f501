"""Intermediate results, persisted to the cluster's shared storage to survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from yardbook.functions.measures import alias_columns
from yardbook.sources import files

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

Metrics = dict[str, Any]


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, setting it on the context if needed.

    Only a local session may leave it unconfigured, in which case a temporary folder is created.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="yardbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_unique_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder with a unique name inside the shared folder."""
    folder = f"{shared_folder(spark)}/yardbook-{label}-{uuid.uuid4().hex}"
    files.make_folder(spark, folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that every downstream action sees the same values."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Metrics]:
    """Checkpoint ``rows`` and compute the named aggregate metrics in the same pass."""
    observed_df, observation = _observe_metrics(rows, metrics)
    return checkpoint(observed_df), observation.get


class Scratch:
    """Context manager for a folder of temporary tables, created on entry and removed on exit.

    Iterative jobs store their state here rather than in checkpoints: a written table has accurate
    size statistics, whereas a checkpoint inherits its plan's estimate, which every join multiplies.
    Checkpoint any result that must remain readable after the ``with`` block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: dict[str, list[str]] = {}

    def __enter__(self) -> "Scratch":
        self._folder = create_unique_folder(self._spark, "scratch")
        return self

    def __exit__(self, *_: object) -> None:
        files.remove(self._spark, self._folder)

    def new_path(self, name: str) -> str:
        """Return a unique path inside the scratch folder."""
        return f"{self._folder}/{name}-{uuid.uuid4().hex}"

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write and read back a new version of a temporary table, retaining the latest two."""
        version_paths = self._tables.setdefault(name, [])
        version_paths.append(self.new_path(name))
        rows.write.parquet(version_paths[-1])
        if len(version_paths) > 2:
            files.remove(self._spark, version_paths.pop(0))
        return self._spark.read.schema(rows.schema).parquet(version_paths[-1])

    def store_with(
        self, name: str, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, Metrics]:
        """Write a temporary table and compute the named aggregate metrics in the same pass."""
        observed_df, observation = _observe_metrics(rows, metrics)
        return self.store(name, observed_df), observation.get


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, *alias_columns(metrics)), observation
