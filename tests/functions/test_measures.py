import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import collect_rows
from yardbook.functions.measures import correlation, rounded_sum, strokes_vs_par


def test_rounded_sum_is_independent_of_row_order(spark):
    rows = [
        ("up", 0.1),
        ("up", 0.2),
        ("up", 0.3),
        ("down", 0.3),
        ("down", 0.2),
        ("down", 0.1),
    ]
    single_partition_df = spark.createDataFrame(
        rows, "order string, term double"
    ).coalesce(1)
    grouped = single_partition_df.groupBy("order")
    raw_sums, rounded_sums = zip(
        *collect_rows(grouped.agg(F.sum("term"), rounded_sum("term")).drop("order"))
    )
    assert len(set(raw_sums)) == 2
    assert rounded_sums == (0.6, 0.6)


def test_correlation_skips_incomplete_pairs_and_is_null_for_zero_variance(spark):
    pairs = {
        "falling": [(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (9.0, None)],
        "constant": [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (7.0, None)],
        "single": [(1.0, 1.0)],
    }
    rows = [(name, *pair) for name in pairs for pair in pairs[name]]
    grouped = spark.createDataFrame(rows, "name string, x double, y double").groupBy(
        "name"
    )
    actual = dict(collect_rows(grouped.agg(correlation(col("x"), col("y")))))
    assert actual == {"falling": pytest.approx(-1), "constant": None, "single": None}


def test_strokes_vs_par_does_not_overflow(spark):
    boundary_df = spark.createDataFrame(
        [(2**31 - 1, -(2**31))], "strokes int, hole_par int"
    )
    assert collect_rows(boundary_df, strokes_vs_par()) == [(2**32 - 1,)]
