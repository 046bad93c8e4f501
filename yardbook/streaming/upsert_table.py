"""A keyed Parquet table that supports streaming upserts at a cost proportional to batch size."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from yardbook.operators.joins import null_safe_join
from yardbook.operators.keys import latest_per_key
from yardbook.sources import files
from yardbook.sources.buckets import bucket_column, bucket_pruning_filter

_SLOT, _FINISHED = "slot-", "_batch-"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table, bucketed by key, that returns the latest row for each key.

    Each batch writes only its changed rows. A retried batch overwrites its own folder and reads
    only earlier ones, so upserts are idempotent. Every ``snapshot_every``-th batch writes a full
    snapshot instead, which bounds the number of folders to read. The folders form a ring buffer of
    ``2 * snapshot_every`` slots, so a new batch overwrites only an expired one and at most two
    snapshots are retained.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 25

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. ``df`` must contain one row per key."""
        if batch_id and batch_id % self.snapshot_every == 0:
            unchanged_df = null_safe_join(
                self.before(batch_id), df, self.keys, "left_anti"
            )
            df = df.unionByName(unchanged_df)
        version = lit(batch_id).cast("bigint").alias("batch_id")
        bucketed_df = df.select("*", version, self._bucket()).hint(
            "rebalance", "bucket"
        )
        writer = bucketed_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(self._path(batch_id), mode="overwrite", partitionBy="bucket")
        files.write_bytes(
            self.spark, f"{self._path(batch_id)}/{_FINISHED}{batch_id}", b""
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.before(self.next_batch())

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if no batch is committed."""
        committed_batch_ids = (
            int(marker.removeprefix(_FINISHED))
            for slot in files.entries(self.spark, self.folder, _SLOT)
            for marker in files.entries(self.spark, f"{self.folder}/{slot}", _FINISHED)
        )
        return max(committed_batch_ids, default=-1) + 1

    def before(self, batch_id: int, only: DataFrame | None = None) -> DataFrame:
        """Read the table as it was before ``batch_id``.

        If ``only`` is given, return just the rows matching its keys and prune all other buckets.
        """
        snapshot_id = max(batch_id - 1, 0) // self.snapshot_every * self.snapshot_every
        reader = self.spark.read.schema(f"{self.schema}, batch_id bigint, bucket int")
        batch_dfs = [
            reader.parquet(self._path(prior_id))
            for prior_id in range(snapshot_id, batch_id)
        ]
        versions_df = (
            reduce(DataFrame.union, batch_dfs) if batch_dfs else reader.parquet()
        )
        if batch_dfs and only is not None:
            versions_df = versions_df.filter(
                bucket_pruning_filter(only, self._bucket())
            )
            versions_df = null_safe_join(versions_df, only, self.keys, "left_semi")
        if len(batch_dfs) > 1:
            versions_df = latest_per_key(versions_df, self.keys, ["batch_id"])
        return versions_df.drop("batch_id", "bucket")

    def _bucket(self) -> Column:
        return bucket_column(self.spark, self.folder, self.keys)

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{_SLOT}{batch_id % (2 * self.snapshot_every)}"
