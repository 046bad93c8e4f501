"""A Parquet table partitioned by season, so updates rewrite only the affected partitions."""

import json
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat, lit
from pyspark.sql.types import StructType

from yardbook.sources import files
from yardbook.sources.buckets import bucket_column, bucket_pruning_filter

# Spark's directory name for a null partition value.
_NULL_SEASON_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The initial load writes the schema to _LOADING and renames it to _LOADED once all rows are stored.
_LOADING = "_loading.json"
_LOADED = "_schema.json"


@dataclass(frozen=True, eq=False)
class SeasonTable:
    """A Parquet table at ``location`` with an explicit schema, so it can be read while empty.

    It is partitioned by season, and then by bucket if ``bucket`` is set. Partitions are identified
    by their relative directory paths.
    """

    spark: SparkSession
    location: str
    schema: StructType
    bucket: Column | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        location: str,
        build_initial_df: Callable[[], DataFrame],
        bucket_by: Sequence[str] = (),
    ) -> "SeasonTable":
        """Open the table at ``location``, calling ``build_initial_df`` only if it isn't loaded yet.

        An interrupted initial load is rerun. Each task writes its own files, so no shuffle is
        needed regardless of season size.
        """
        loading_marker = f"{location}/{_LOADING}"
        loaded_marker = f"{location}/{_LOADED}"
        is_loading = files.exists(spark, loading_marker)
        is_loaded = files.exists(spark, loaded_marker)
        if (
            not is_loading
            and not is_loaded
            and files.entries(spark, location, "season=")
        ):
            raise FileExistsError(
                f"{location} holds seasons that no known load has written."
            )
        bucket = bucket_column(spark, location, bucket_by) if bucket_by else None
        if is_loaded:
            schema = StructType.fromJson(
                json.loads(files.read_bytes(spark, loaded_marker))
            )
            return cls(spark, location, schema, bucket)

        initial_df = build_initial_df()
        table = cls(spark, location, initial_df.schema, bucket)
        files.write_bytes(spark, loading_marker, initial_df.schema.json().encode())
        table._write(table._placed(initial_df))
        files.move(spark, loading_marker, loaded_marker)
        return table

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, pruning the scan to ``partitions`` if given."""
        return self._read(
            lit(True) if partitions is None else self._part().isin(list(partitions))
        )

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the buckets that rows of ``df`` hash to, across all seasons."""
        return (
            self.read()
            if self.bucket is None
            else self._read(bucket_pruning_filter(df, self.bucket))
        )

    def parts_of(self, df: DataFrame) -> dict[str, int | None]:
        """Return a mapping of partition path to season for the rows in ``df``."""
        return dict(
            self._placed(df).select(self._part(), "season").distinct().collect()
        )

    def replace(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with their rows in ``df``, leaving all others untouched.

        ``df`` may be derived from this table: Spark replaces the partition directories only after
        every task has succeeded.
        """
        df = df.select(*self.schema.names)
        output_df = self._placed(df).filter(self._part().isin(list(partitions)))
        observation = Observation()
        self._write(
            output_df.observe(observation, collect_set(self._part()).alias("parts"))
        )
        # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
        for empty_partition in sorted(
            set(partitions).difference(observation.get["parts"])
        ):
            empty_df = df.drop("season").limit(0)
            empty_df.write.parquet(
                f"{self.location}/{empty_partition}", mode="overwrite"
            )

    def _read(self, partition_filter: Column) -> DataFrame:
        bucket_ddl = "" if self.bucket is None else ", bucket int"
        stored_df = self.spark.read.schema(self.schema.toDDL() + bucket_ddl).parquet(
            self.location
        )
        return stored_df.filter(partition_filter).select(*self.schema.names)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df if self.bucket is None else df.select("*", self.bucket)

    def _part(self) -> Column:
        path_segments = [
            lit("season="),
            coalesce(col("season").cast("string"), lit(_NULL_SEASON_PARTITION)),
        ]
        if self.bucket is not None:
            path_segments += [lit("/bucket="), col("bucket").cast("string")]
        return concat(*path_segments)

    def _write(self, df: DataFrame) -> None:
        partition_columns = ["season"] if self.bucket is None else ["season", "bucket"]
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location, mode="overwrite", partitionBy=partition_columns)
