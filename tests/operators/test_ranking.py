"""Test each ranking strategy against a brute-force reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import settings, collect_sorted_rows
from yardbook.operators.ranking import Ranking, top_ranked, with_rank_bounds, with_ranks
from yardbook.session import PARTITION_ROWS, TASK_ROWS

_chance = random.Random(3)
_EDGE_CASE_SCORES = [None, 0.0, -0.0, float("inf"), float("-inf")]
ENTRIES = [
    {
        "id": entry_id,
        "league": _chance.choice(["hot", "hot", None, f"small {entry_id % 9}"]),
        "score": _chance.choice(
            [1.5, _chance.choice(_EDGE_CASE_SCORES), _chance.randrange(40) / 4]
        ),
        "eligible": _chance.choice([True, True, False, None]),
    }
    for entry_id in range(300)
]


@pytest.fixture(
    params=[10_000, 200, 40], ids=["in place", "by group", "hot groups counted"]
)
def entries(spark, as_if_huge, request):
    schema = "id int, league string, score double, eligible boolean"
    with settings(spark, {TASK_ROWS: str(request.param)}):
        yield spark.createDataFrame(ENTRIES, schema)


def order(row, sign=-1):
    return row["score"] is None, sign * (row["score"] or 0)


def rank(row, group, sign=-1):
    return (
        1 + sum(order(r, sign) < order(row, sign) for r in group)
        if row in group
        else None
    )


def get_league_entries(row):
    return [other for other in ENTRIES if other["league"] == row["league"]]


@pytest.mark.parametrize("narrow", [False, True])
def test_rankings_respect_sort_direction_and_eligibility(entries, narrow):
    rankings = [
        Ranking("everyone", "score"),
        Ranking("eligible_only", "score", among=col("eligible")),
        Ranking("lowest_measured", "score", highest_first=False, rank_missing=False),
    ]
    ranked_df = with_ranks(entries, rankings, ["league"], narrow)
    assert collect_sorted_rows(
        ranked_df, "id", *(ranking.name for ranking in rankings)
    ) == [
        (
            row["id"],
            rank(row, get_league_entries(row)),
            rank(
                row, [other for other in get_league_entries(row) if other["eligible"]]
            ),
            rank(
                row,
                [
                    other
                    for other in get_league_entries(row)
                    if other["score"] is not None
                ],
                sign=1,
            ),
        )
        for row in ENTRIES
    ]


def test_ranks_globally_without_partition_keys(entries):
    ranked_df = with_ranks(entries, [Ranking("place", "score")])
    assert ranked_df.dtypes[-1] == ("place", "int")
    assert collect_sorted_rows(ranked_df, "id", "place") == [
        (r["id"], rank(r, ENTRIES)) for r in ENTRIES
    ]


def test_top_ranked_includes_all_ties(entries):
    top_df = top_ranked(entries, Ranking("place", "score"), ["league"], places=4)
    ranks = [(row["id"], rank(row, get_league_entries(row))) for row in ENTRIES]
    assert collect_sorted_rows(top_df, "id", "place") == [
        entry for entry in ranks if entry[1] <= 4
    ]


def test_rank_bounds_are_min_and_max_rank_of_ties(entries):
    bounds_df = with_rank_bounds(entries, "score", ["league"])
    assert collect_sorted_rows(bounds_df, "id", "first_place", "last_place") == [
        (
            row["id"],
            rank(row, get_league_entries(row), sign=1),
            sum(order(other, 1) <= order(row, 1) for other in get_league_entries(row)),
        )
        for row in ENTRIES
    ]


def test_ranking_large_input_splits_ties_across_partitions(spark, as_if_huge):
    scores = [None] * 400 + [2.5] * 1000 + [i / 100 for i in range(600)]
    df = spark.createDataFrame(list(enumerate(scores)), "id int, score double")
    with settings(spark, {PARTITION_ROWS: "100"}):
        ranked_df = with_ranks(df, [Ranking("place", "score")])
        actual = collect_sorted_rows(ranked_df, "id", "place", spark_partition_id())
    scores_desc = sorted(scores, key=lambda score: order({"score": score}))
    assert [row_rank for _, row_rank, _ in actual] == [
        scores_desc.index(score) + 1 for score in scores
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) <= 150
