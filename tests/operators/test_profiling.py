import numpy as np
import pytest

from tests.made_up import NAN
from tests.support import collect_rows
from yardbook.operators.profiling import (
    describe,
    missing_rate,
    nan_to_null,
    profile_columns,
)


def test_summary_statistics_match_numpy(spark, either_size):
    rng = np.random.default_rng(0)
    columns = {
        "few": [1.0, 2.0, 3.0, 10.0],
        "tied": [*rng.normal(size=200).round(1), *[0.5] * 100],
        "far_from_zero": list(1e9 + rng.normal(size=50)),
    }
    rows = [
        {name: float(value)} for name, values in columns.items() for value in values
    ]
    rows += [{"few": NAN, "single": 4.0}]
    column_names = [*columns, "single", "none"]
    df = spark.createDataFrame(
        rows, ", ".join(f"{name} double" for name in column_names)
    )

    actual = {
        name: stats
        for name, *stats in collect_rows(describe(df, column_names, [10, 50, 75]))
    }
    for name, values in columns.items():
        quantiles = np.percentile(values, [0, 10, 50, 75, 100])
        expected = [len(values), np.mean(values), np.std(values, ddof=1), *quantiles]
        assert actual[name] == pytest.approx(expected, rel=1e-11)
    assert actual["single"] == [1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0]
    assert actual["none"] == [0, *[None] * 7]


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    df = spark.createDataFrame(
        [("", NAN), (None, None), ("a", 1.0)], "name string, sg double"
    )
    profile_df = profile_columns(nan_to_null(df))
    assert collect_rows(profile_df) == [
        ("name", 1, "string", 3, 2, 1),
        ("sg", 2, "double", 3, 2, 2),
    ]


def test_missing_rate_is_null_for_empty_dataframe(spark):
    assert collect_rows(missing_rate(spark.range(0), "id")) == [(0, 0, None)]
