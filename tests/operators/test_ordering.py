"""Test prefix sums, row numbers and lookback windows against pure Python reference results."""

import random

import pytest
from pyspark.sql.functions import col, collect_list, desc, lit

from tests.support import (
    group_rows,
    present,
    collect_rows,
    settings,
    collect_sorted_rows,
)
from yardbook.operators import ordering
from yardbook.operators.sequences import with_lookback_columns, with_run_numbers
from yardbook.operators.skew import apply_by_group_size
from yardbook.session import TASK_ROWS

_chance = random.Random(1)
STEPS = [
    {
        "walker": _chance.choice(["hot", None, f"rare {step % 50}"]),
        "step": step,
        "amount": _chance.choice([None, 0, 1, 5]),
    }
    for step in range(240)
]


@pytest.fixture
def steps(spark):
    shuffled = random.Random(2).sample(STEPS, len(STEPS))
    return spark.createDataFrame(shuffled, "walker string, step int, amount int")


def aggregate_preceding_steps(agg_func):
    groups = group_rows(STEPS, "walker").values()
    return sorted(
        (row["step"], agg_func(group[:i]))
        for group in groups
        for i, row in enumerate(group)
    )


def test_prefix_sums_carry_across_partitions(steps, either_size):
    totals_df = ordering.with_exclusive_prefix_sums(
        steps, ["walker"], ["step"], {"total": "amount"}
    )
    expected = aggregate_preceding_steps(
        lambda preceding: sum(present(preceding, "amount"))
    )
    assert collect_sorted_rows(totals_df, "step", "total") == expected


def test_row_numbers_have_no_gaps(steps, either_size):
    numbered_df = ordering.with_row_numbers(steps, [desc("step")], "number")
    assert collect_sorted_rows(numbered_df, "step", "number") == [
        (step, 240 - step) for step in range(240)
    ]


def test_lookback_window_spans_block_boundaries(steps, either_size):
    def build_lookback_columns(window):
        return {"recent": collect_list("amount").over(window.rowsBetween(-5, -1))}

    lookback_df = with_lookback_columns(
        steps, ["walker"], ["step"], 5, build_lookback_columns
    )
    expected = aggregate_preceding_steps(
        lambda preceding: present(preceding[-5:], "amount")
    )
    assert collect_sorted_rows(lookback_df, "step", "recent") == expected


def test_run_number_counts_preceding_run_boundaries(steps, either_size):
    runs_df = with_run_numbers(steps, ["walker"], ["step"], col("amount") == 0, "run")
    expected = aggregate_preceding_steps(
        lambda preceding: present(preceding, "amount").count(0)
    )
    assert collect_sorted_rows(runs_df, "step", "run") == expected


def test_only_oversized_groups_use_large_group_transform(spark, steps):
    with settings(spark, {TASK_ROWS: "20"}):
        routed_df = apply_by_group_size(
            steps,
            ["walker"],
            small=lambda df: df.withColumn("large", lit(False)),
            large=lambda df: df.withColumn("large", lit(True)),
        )
    expected = [(row["step"], row["walker"] in ("hot", None)) for row in STEPS]
    assert collect_sorted_rows(routed_df, "step", "large") == expected


def test_top_n_rows_are_sorted_with_nulls_last(spark):
    df = spark.createDataFrame([(None,), (2,), (1,), (None,), (2,)], "value int")
    top_df = ordering.top_n_rows(df, ordering.nulls_last("value"), 4)
    assert collect_rows(top_df) == [(1, 1), (2, 2), (3, 2), (4, None)]
