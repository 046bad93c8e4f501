"""Skew-tolerant joins between a large DataFrame and a keyed lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from yardbook.functions.measures import total
from yardbook.session import broadcast_bytes, shuffle_partitions, task_rows
from yardbook.workspace import checkpoint, checkpoint_with_metrics

# Hot keys are bucketed into hash slots, which bounds the size of the hot key table.
_HASH_SLOTS = 1 << 20

# A hot key is salted into parts of about task_rows / _PARTS_PER_TASK rows each.
_PARTS_PER_TASK = 4

# Expected number of sampled rows for a key that is exactly at the per-task row limit.
_HOT_KEY_SAMPLE_HITS = 100

_WORD_BYTES = 8

# Split-block Bloom filter: each key sets one bit in every word of its block. The false positive
# rate is about 0.1% at the target number of keys per block and approaches 100% above the maximum.
_BLOCK_WORDS = 8
_TARGET_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 256


@dataclass(frozen=True)
class HotKeys:
    """Hash slots (``_slot``) and salt counts (``_salts``) of keys over the per-task row limit."""

    slots: DataFrame | None = None


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | str | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with a bounded number of rows per key. The join is null-safe.

    The lookup table is materialised and measured first. If it is small, it is broadcast and ``df``
    is not shuffled. Otherwise both sides are shuffled and hot keys are salted across tasks.
    Detecting hot keys costs a scan of ``df``, unless ``hot`` supplies them or names a lookup
    column that holds each key's row count. A semi join uses a Bloom filter to drop most unmatched
    rows before the shuffle. An anti join reads those rows in a second scan, so they are not
    shuffled either.
    """
    lookup_df, metrics = checkpoint_with_metrics(
        lookup_df, size=size_in_bytes(lookup_df), count=count("*")
    )
    size_bytes, unmatched_df = metrics["size"], None
    if size_bytes > broadcast_bytes(df.sparkSession):
        if how in ("left_semi", "left_anti"):
            df, unmatched_df = split_by_bloom_filter(
                df, lookup_df, keys, metrics["count"]
            )
        if isinstance(hot, str):
            hot = hot_keys_from_counts(lookup_df, keys, col(hot))
        hot = hot or find_hot_keys(df, keys)
        if hot.slots is not None:
            df, lookup_df = _salt_hot_keys(df, lookup_df, keys, hot.slots)
            keys = [*keys, "_salt"]
    joined_df = null_safe_join(
        df, with_join_hint(lookup_df, size_bytes), keys, how
    ).drop("_salt")
    if how == "left_anti" and unmatched_df is not None:
        return joined_df.unionByName(unmatched_df)
    return joined_df


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys from a sample. They affect only partitioning, never the join result.

    Adaptive query execution (AQE) also detects skew, but it measures compressed bytes, and rows
    that share a key compress much better than other rows.
    """
    fraction = min(_HOT_KEY_SAMPLE_HITS / task_rows(df.sparkSession), 1.0)
    sample_counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return hot_keys_from_counts(sample_counts_df, keys, col("count") / fraction)


def hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], row_count: Column
) -> HotKeys:
    """Identify all hot keys from a DataFrame of per-key row counts."""
    tasks_needed = row_count / task_rows(counts_df.sparkSession)
    slots_df, metrics = checkpoint_with_metrics(
        counts_df.filter(tasks_needed > 1)
        .groupBy(_slot(counts_df, keys).alias("_slot"))
        .agg(ceil(F.max(tasks_needed) * _PARTS_PER_TASK).cast("int").alias("_salts")),
        count=count("*"),
    )
    return HotKeys(slots_df if metrics["count"] else None)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so nulls match as they do in ``groupBy``.

    Null-safe equality also lets AQE split a skewed partition. AQE only does so when both sides
    come directly from a shuffle. With plain equality, that would not hold for a table that was
    just aggregated by the same keys.
    """
    if not keys:
        raise ValueError("A join needs at least one key.")
    key_aliases = {key: f"_table_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def materialise_with_join_hint(df: DataFrame, may_be_skewed: bool = False) -> DataFrame:
    """Checkpoint one side of a join, measure its size and hint the cheapest safe join strategy."""
    df, metrics = checkpoint_with_metrics(df, size=size_in_bytes(df))
    return with_join_hint(df, metrics["size"], may_be_skewed)


def with_join_hint(
    df: DataFrame, size_bytes: int, may_be_skewed: bool = False
) -> DataFrame:
    """Add a join strategy hint based on the measured size of ``df``.

    A small table is broadcast, which avoids shuffling the other side. If each partition is small,
    a shuffle hash join avoids sorting the other side. Otherwise a sort-merge join is used.
    """
    broadcast_threshold = broadcast_bytes(df.sparkSession)
    if size_bytes <= broadcast_threshold:
        return df.hint("broadcast")
    partition_bytes = size_bytes / shuffle_partitions(df.sparkSession)
    return df.hint(
        "merge"
        if may_be_skewed or partition_bytes > broadcast_threshold
        else "shuffle_hash"
    )


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of ``df``, for any schema."""
    column_sizes = (_size(col(field.name), field.dataType) for field in df.schema)
    return total(sum(column_sizes, lit(_WORD_BYTES).cast("bigint")))


def _size(value: Column, data_type: DataType) -> Column | int:
    """Estimate the bytes a value occupies in a row. Fixed-width types return a plain ``int``."""
    if isinstance(data_type, StringType | BinaryType):
        return _WORD_BYTES + zeroifnull(octet_length(value)).cast("bigint")
    if isinstance(data_type, StructType):
        return 2 * _WORD_BYTES + sum(
            _size(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, MapType):
        keys_size = _size(map_keys(value), ArrayType(data_type.keyType))
        return keys_size + _size(map_values(value), ArrayType(data_type.valueType))
    if not isinstance(data_type, ArrayType):
        return _WORD_BYTES
    element_type = data_type.elementType
    zero = lit(0).cast("bigint")
    if isinstance(element_size := _size(value[0], element_type), int):
        payload_size = array_size(value).cast("bigint") * element_size
    else:
        payload_size = aggregate(
            value, zero, lambda acc, x: acc + _size(x, element_type)
        )
    return 3 * _WORD_BYTES + zeroifnull(payload_size)


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    # Hashes depend on the data type, so cast the keys on both join sides to the types in ``df``.
    return xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))


def _slot(df: DataFrame, keys: Sequence[str]) -> Column:
    return pmod(_key_hash(df, keys), lit(_HASH_SLOTS))


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches with a broadcast Bloom filter.

    The first DataFrame holds every matching row plus some false positives. The second holds the
    remaining rows and uses a separate scan. Rows with the same key always stay together. If no
    useful filter fits within the broadcast threshold, every row is treated as a possible match.
    """
    max_blocks = broadcast_bytes(df.sparkSession) // ((_BLOCK_WORDS + 2) * _WORD_BYTES)
    num_blocks = min(key_count // _TARGET_KEYS_PER_BLOCK + 1, max_blocks)
    # Keys that are equal only after a cast, or under a collation, have different hashes.
    key_types = df.select(*keys).dtypes
    hash_compatible = key_types == lookup_df.select(*keys).dtypes and all(
        "collate" not in t for _, t in key_types
    )
    if not hash_compatible or key_count >= num_blocks * _MAX_KEYS_PER_BLOCK:
        return df, df.limit(0)

    key_hash = _key_hash(df, keys)
    block_id = pmod(xxhash64("_hash"), lit(num_blocks))
    bit_masks = {
        f"_word_{index}": expr(
            f"shiftleft(1L, int(shiftright(_hash, {6 * index}) & 63))"
        )
        for index in range(_BLOCK_WORDS)
    }
    # Each task sees few keys per block, so raw hashes are cheaper to shuffle than partial blocks.
    bloom_filter_df = checkpoint(
        lookup_df.select(key_hash.alias("_hash"))
        .withColumn("_block", block_id)
        .repartition("_block")
        .groupBy("_block")
        .agg(*(bit_or(mask).alias(word) for word, mask in bit_masks.items()))
    )
    bit_checks = [col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()]
    hashed_df = df.withColumn("_hash", key_hash)
    might_match = [block_id == col("_block"), *bit_checks]
    return (
        hashed_df.join(broadcast(bloom_filter_df), might_match, "left_semi").drop(
            "_hash"
        ),
        hashed_df.join(broadcast(bloom_filter_df), might_match, "left_anti").drop(
            "_hash"
        ),
    )


def _salt_hot_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], slots_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Spread each hot key over several ``_salt`` values and replicate its lookup rows per salt."""
    max_salts = lit(shuffle_partitions(df.sparkSession))
    num_salts = least(coalesce("_salts", lit(1)), max_salts)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        slotted_df = side_df.withColumn("_slot", _slot(df, keys))
        joined_df = slotted_df.join(broadcast(slots_df), "_slot", "left")
        return joined_df.withColumn("_salt", salt).drop("_slot", "_salts")

    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return with_salt(df, spark_partition_id() % num_salts), with_salt(
        lookup_df, exploded_salts
    )
