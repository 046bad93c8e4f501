from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from tests.support import (
    get_executed_plan,
    settings,
    get_shuffle_row_counts,
    collect_sorted_rows,
)
from yardbook.operators.joins import (
    HotKeys,
    null_safe_join,
    lookup_join,
    materialise_with_join_hint,
)
from yardbook.session import BROADCAST_BYTES, TASK_ROWS


def test_lookup_join_is_null_safe(spark, either_size):
    df = spark.createDataFrame([("a",), ("b",), ("",), (None,)], "key string")
    lookup_df = spark.createDataFrame([("a", 1), (None, 2)], "key string, value int")
    actual = collect_sorted_rows(lookup_join(df, lookup_df, ["key"], "left"))
    assert actual == [("", None), ("a", 1), ("b", None), (None, 2)]


def test_null_safe_join_requires_join_keys(spark):
    with pytest.raises(ValueError, match="at least one key"):
        null_safe_join(spark.range(1), spark.range(1), [])


@pytest.mark.parametrize(
    ("text_bytes", "may_be_skewed", "join"),
    [
        (10, False, "BroadcastHashJoin"),
        (300, False, "ShuffledHashJoin"),
        (300, True, "SortMergeJoin"),
        (3000, False, "SortMergeJoin"),
    ],
)
def test_join_strategy_depends_on_measured_size(
    spark, as_if_huge, text_bytes, may_be_skewed, join
):
    lookup_df = spark.range(100).withColumn("text", lit("x" * text_bytes))
    with settings(spark, {BROADCAST_BYTES: "10000"}):
        joined_df = null_safe_join(
            spark.range(500),
            materialise_with_join_hint(lookup_df, may_be_skewed),
            ["id"],
        )
        assert join in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "wrapped",
    ["binary(text)", "array(text)", "array(struct(id, text))", "map(id, array(text))"],
)
def test_size_estimate_includes_nested_and_binary_values(spark, as_if_huge, wrapped):
    lookup_df = (
        spark.range(100)
        .withColumn("text", lit("x" * 3000))
        .selectExpr("id", f"{wrapped} x")
    )
    with settings(spark, {BROADCAST_BYTES: "100000"}):
        assert "Broadcast" not in get_executed_plan(
            null_safe_join(
                spark.range(500), materialise_with_join_hint(lookup_df), ["id"]
            )
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10000"])
def test_aqe_splits_unsalted_skewed_key(spark, as_if_huge, broadcast_limit):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(30_000, numPartitions=8).withColumn("key", key)
    skew_conf = {
        BROADCAST_BYTES: broadcast_limit,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_conf):
        unsalted_df = lookup_join(df, df.groupBy("key").count(), ["key"], hot=HotKeys())
        assert "skew=true" in get_executed_plan(unsalted_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_keys_without_changing_result(spark, as_if_huge, how):
    id_col = col("id")
    key = (
        when(id_col % 4 == 1, 7)
        .when(id_col % 4 == 2, -1)
        .when(id_col % 4 == 3, id_col % 999)
    )
    df = spark.range(8000, numPartitions=8).withColumn("key", key)
    lookup_df = spark.createDataFrame(
        [(key, "x") for key in [None, *range(500)]], "key int, x string"
    )
    with settings(
        spark, {TASK_ROWS: "500", "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        actual = collect_sorted_rows(
            lookup_join(df, lookup_df, ["key"], how), "*", spark_partition_id()
        )

    assert [row[:-1] for row in actual] == collect_sorted_rows(
        null_safe_join(df, lookup_df, ["key"], how)
    )
    for hot_key in {None, 7, -1} & {row[1] for row in actual}:
        assert len({row[-1] for row in actual if row[1] == hot_key}) >= 4


def test_salting_handles_many_hot_keys(spark, as_if_huge):
    df = spark.range(150 * 80, numPartitions=8).withColumn("key", col("id") % 150)
    with settings(
        spark, {TASK_ROWS: "40", "spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = lookup_join(df, spark.range(150).toDF("key"), ["key"])
        actual = collect_sorted_rows(joined_df, "key", spark_partition_id())
    partitions_per_key = Counter(key for key, _ in set(actual))
    assert len(actual) == 150 * 80 and len(partitions_per_key) == 150
    assert min(partitions_per_key.values()) >= 3


@pytest.mark.parametrize(
    ("row_key", "table_key"),
    [
        ("nullif(id, 0)", "nullif(id, 0)"),
        ("-double(id)", "double(-id)"),
        ("concat('0', id)", "id"),
        (
            "collate(concat('k', id), 'UTF8_LCASE')",
            "collate(concat('K', id), 'UTF8_LCASE')",
        ),
    ],
)
def test_semi_join_is_exact_with_saturated_bloom_filter(
    spark, as_if_huge, row_key, table_key
):
    df = spark.range(6000).withColumn("key", expr(row_key))
    lookup_df = spark.range(0, 9000, 3).select(expr(table_key).alias("key"))
    with settings(spark, {BROADCAST_BYTES: "2000"}):
        actual = collect_sorted_rows(
            lookup_join(df, lookup_df, ["key"], "left_semi").drop("key")
        )
    assert actual == [(row_id,) for row_id in range(0, 6000, 3)]


def test_semi_join_above_broadcast_threshold_shuffles_few_unmatched_rows(
    spark, as_if_huge
):
    df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 50)
    with settings(spark, {BROADCAST_BYTES: "10000", TASK_ROWS: "1000"}):
        assert (
            2000
            <= max(
                get_shuffle_row_counts(lookup_join(df, lookup_df, ["id"], "left_semi"))
            )
            < 2500
        )


@pytest.mark.parametrize("first_key", [0, 3], ids=["null matches", "null does not"])
def test_anti_join_is_exact_with_saturated_bloom_filter(spark, as_if_huge, first_key):
    df = spark.range(6000).selectExpr("nullif(id % 3000, 0) AS key")
    lookup_df = spark.range(first_key, 9000, 3).selectExpr("nullif(id, 0) AS key")
    with settings(spark, {BROADCAST_BYTES: "2000", TASK_ROWS: "1"}):
        actual = collect_sorted_rows(lookup_join(df, lookup_df, ["key"], "left_anti"))
    assert actual == collect_sorted_rows(
        null_safe_join(df, lookup_df, ["key"], "left_anti")
    )


def test_anti_join_above_broadcast_threshold_shuffles_few_unmatched_rows(
    spark, as_if_huge
):
    df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 50)
    with settings(spark, {BROADCAST_BYTES: "10000", TASK_ROWS: "1000"}):
        assert (
            2000
            <= max(
                get_shuffle_row_counts(lookup_join(df, lookup_df, ["id"], "left_anti"))
            )
            < 2500
        )
