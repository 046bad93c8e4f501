"""Test validation of draft and published player tables by injecting rule violations."""

import math
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.made_up import make_result
from tests.support import create_cleaned_df, group_rows, collect_sorted_rows
from yardbook.plans.consistency import player_table_checks
from yardbook.plans.drafts import (
    RULES,
    validate_and_publish_drafts,
    publish_checked_drafts,
)
from yardbook.plans.player_seasons import player_season_table
from yardbook.rules import SG_MEASURES


@pytest.fixture(scope="module")
def sound_table(spark):
    rows = [
        make_result(
            year * 100 + event,
            player_id,
            player_id / 4,
            season=year,
            made_cut=1,
            sg_total=player_id / 2,
        )
        for year in (2018, 2020)
        for player_id in (1, 2)
        for event in range(10)
    ]
    player_seasons_df = player_season_table(create_cleaned_df(spark, rows))
    return player_seasons_df.orderBy("season", "player_id").toArrow()


def update_last_row(table, **changes):
    *other_rows, last_row = table.to_pylist()
    return [*other_rows, last_row | changes]


def test_each_rule_blocks_invalid_draft_from_publishing(
    spark, sound_table, tmp_path, either_size
):
    changes_by_rule = {
        "key": {"season": 2016},
        "counts": {"wins": 1},
        "means": {"avg_sg_putt": 0.51},
        "sum_ranks": {"sum_sg_ott_rank": None},
        "avg_ranks": {"avg_sg_app_rank": 2},
        "trend": {"sg_total_prev_season": math.nan},
        None: {"cuts_made": None, "avg_sg_arg": 5.0},
    }
    rows = [
        {"row_id": 10 * draft_id + row_index, "draft_id": draft_id} | row
        for draft_id, changes in enumerate(changes_by_rule.values())
        for row_index, row in enumerate(update_last_row(sound_table, **changes))
    ]
    for name in ("published", "quarantine"):
        spark.range(1).write.parquet(f"{tmp_path}/{name}.parquet")
    report_df = validate_and_publish_drafts(
        spark.createDataFrame(pa.Table.from_pylist(rows)), str(tmp_path)
    )

    # Draft 0's invalid-key row is excluded from ranking, so the other player's ranks also fail.
    expected_violations = [(0, "avg_ranks", 2), (0, "sum_ranks", 2)]
    expected_violations += [
        (draft_id, rule, 10 * draft_id + 3) for draft_id, rule in enumerate(RULES)
    ]
    columns = ("draft_id", "rule_name", "first_failed_row")
    assert collect_sorted_rows(report_df.filter("failed_rows > 0"), *columns) == sorted(
        expected_violations
    )
    assert (
        collect_sorted_rows(report_df.filter("published"), "draft_id", "row_count")
        == [(6, 4)] * 6
    )
    assert (
        pq.read_table(tmp_path / "published.parquet").sort_by("row_id").to_pylist()
        == rows[-4:]
    )
    quarantined_rows = pq.read_table(tmp_path / "quarantine.parquet").to_pylist()
    actual_violations = [
        (r["draft_id"], rule, r["row_id"])
        for r in quarantined_rows
        for rule in r["broken_rules"]
    ]
    assert sorted(actual_violations) == sorted(expected_violations)


def close(a, b):
    return a is b if a is None or b is None else abs(a - b) <= 1e-6


def find_violations_brute_force(draft_rows):
    key_counts = Counter((row["season"], row["player_id"]) for row in draft_rows)
    unique_key_rows = [
        row for row in draft_rows if key_counts[row["season"], row["player_id"]] == 1
    ]
    valid_key_rows = [row for row in unique_key_rows if (row["season"] or 0) > 2016]
    valid_row_ids = {row["row_id"] for row in valid_key_rows}
    yield from (
        ("key", row["row_id"])
        for row in draft_rows
        if row["row_id"] not in valid_row_ids
    )
    for row in valid_key_rows:
        played = row["tournaments_played"] or 0
        counts = [0, row["wins"], row["top_5_finishes"], row["top_10_finishes"], played]
        is_monotonic = None not in counts and counts == sorted(counts)
        if not (is_monotonic and played and 0 <= (row["cuts_made"] or 0) <= played):
            yield "counts", row["row_id"]
        for mean, total in ((row[f"avg_{sg}"], row[f"sum_{sg}"]) for sg in SG_MEASURES):
            candidate_means = (
                [None] if total is None else [total / k for k in range(1, played + 1)]
            )
            if not any(close(mean, value) for value in candidate_means):
                yield "means", row["row_id"]
    for season_rows in group_rows(valid_key_rows, "season").values():
        for column in (
            f"{statistic}_{sg}" for statistic in ("sum", "avg") for sg in SG_MEASURES
        ):
            is_sum = column.startswith("sum")
            scores = {
                row["row_id"]: (
                    math.inf if row[column] is None else -round(row[column], 9)
                )
                for row in season_rows
                if is_sum or (row["tournaments_played"] or 0) >= 10
            }
            sorted_scores = sorted(scores.values())
            for row in season_rows:
                has_rank = row["row_id"] in scores and (
                    is_sum or row["player_id"] is not None
                )
                expected_rank = (
                    bisect_left(sorted_scores, scores[row["row_id"]]) + 1
                    if has_rank
                    else None
                )
                if expected_rank != row[f"{column}_rank"]:
                    yield f"{column[:3]}_ranks", row["row_id"]
    for player_rows in group_rows(
        sorted(valid_key_rows, key=lambda row: row["season"]), "player_id"
    ).values():
        for previous_avg, row in zip(
            [None, *(row["avg_sg_total"] for row in player_rows)], player_rows
        ):
            current_avg = row["avg_sg_total"]
            delta = (
                None
                if None in (previous_avg, current_avg)
                else current_avg - previous_avg
            )
            if not close(previous_avg, row["sg_total_prev_season"]):
                yield "trend", row["row_id"]
            if not close(delta, row["sg_total_delta"]):
                yield "trend", row["row_id"]


def test_sample_draft_validation_matches_brute_force(spark, sample_dir):
    raw_rows = pq.read_table(f"{sample_dir}/player_table_drafts.parquet").to_pylist()
    rows = [
        {name: x if x == x else None for name, x in row.items()} for row in raw_rows
    ]
    expected = []
    for (draft_id,), draft_rows in group_rows(rows, "draft_id").items():
        violations = set(find_violations_brute_force(draft_rows))
        for rule in RULES:
            failed_row_ids = [
                row_id for violated_rule, row_id in violations if violated_rule == rule
            ]
            outcome = (
                len(failed_row_ids),
                min(failed_row_ids, default=None),
                not violations,
            )
            expected.append((draft_id, rule, len(draft_rows), *outcome))
    assert collect_sorted_rows(publish_checked_drafts(spark, sample_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("changes", "broken"),
    [
        ({}, []),
        ({"avg_sg_total_rank": None}, ["average_rank"]),
        ({"sum_sg_total_rank": None}, ["total_rank"]),
        ({"wins": 1}, ["finish_counts"]),
        ({"cuts_made": 11}, ["cut_count"]),
        ({"avg_sg_putt": 3.0}, ["total_sum"]),
    ],
)
def test_published_table_checks_detect_injected_violation(
    spark, sound_table, tmp_path, changes, broken
):
    table = pa.Table.from_pylist(update_last_row(sound_table, **changes))
    pq.write_table(table, tmp_path / "player_season_stats.parquet")
    failed_checks_df = player_table_checks(spark, str(tmp_path)).filter(
        "failed_rows > 0"
    )
    assert collect_sorted_rows(failed_checks_df, "season", "rule_name") == [
        (2020, rule) for rule in broken
    ]
