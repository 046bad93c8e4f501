"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from tests.support import get_executed_plan, recorded_plans
from yardbook.catalog import get_all_jobs
from yardbook.operators.ranking import Ranking, with_ranks
from yardbook.plans.cleaning import clean_results
from yardbook.plans.corrections import latest_messages
from yardbook.plans.courses import summarise_courses
from yardbook.plans.lookups import player_season_lookup
from yardbook.sources.tables import read_feed

UNSCALABLE_PLAN_PATTERN = re.compile(
    "SinglePartition|Cartesian|NestedLoop|Python|Pandas"
)


def test_cleaning_avoids_shuffle_and_pushes_down_filters(spark, awkward_dir):
    plan = get_executed_plan(clean_results(spark, awkward_dir))
    assert "hashpartitioning" not in plan
    assert "GreaterThanOrEqual(season,2017)" in plan


def test_summary_prunes_unused_columns(spark, awkward_dir):
    averages_df = summarise_courses(clean_results(spark, awkward_dir)).select(
        "course", "avg_sg_total"
    )
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", get_executed_plan(averages_df))
    scanned_columns = re.findall(r"(\w+):", schema)
    assert scanned_columns == [
        "tournament_id",
        "player_id",
        "course",
        "season",
        "sg_total",
    ]


def test_lookup_pushes_down_filters(spark, awkward_dir):
    plan = get_executed_plan(player_season_lookup(spark, awkward_dir, 2020, "Bo"))
    assert "EqualTo(season,2020)" in plan and "EqualTo(player,Bo)" in plan


def test_superseded_messages_are_dropped_before_shuffle(spark, awkward_dir):
    plan = get_executed_plan(latest_messages(read_feed(spark, awkward_dir)))
    assert re.search(r"WindowGroupLimit .* Partial", plan.partition("Exchange")[2])


@pytest.mark.parametrize(
    "name",
    ["player_season_stats", "course_difficulty", "career_leaderboard", "rolling_form"],
)
def test_large_table_ranking_stays_in_jvm_and_avoids_single_partition(
    spark, awkward_dir, as_if_huge, name
):
    with recorded_plans(spark) as plans:
        get_all_jobs()[name](spark, awkward_dir).collect()
    assert len(plans) > 2
    assert not UNSCALABLE_PLAN_PATTERN.search("".join(plans))


def test_detects_unscalable_operators_upstream_of_checkpoint(spark, as_if_huge):
    cross_joined_df = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    numbered_df = cross_joined_df.withColumn(
        "number", row_number().over(Window.orderBy("id", "other"))
    )
    with recorded_plans(spark) as plans:
        with_ranks(numbered_df, [Ranking("rank", "number")]).collect()
    assert set(UNSCALABLE_PLAN_PATTERN.findall("".join(plans))) == {
        "SinglePartition",
        "Cartesian",
    }


@pytest.mark.parametrize(
    "name",
    ["missing_sg_causes", "estimate_missing_sg", "field_strength", "made_cut_forecast"],
)
def test_results_are_scanned_once_for_duplicates_and_once_for_rows(
    spark, awkward_dir, as_if_huge, name
):
    with recorded_plans(spark) as plans:
        get_all_jobs()[name](spark, awkward_dir).collect()
    assert "".join(plans).count("raw_results.parquet") == 2


def test_player_id_filter_is_pushed_down_to_every_scan(spark, awkward_dir):
    with recorded_plans(spark) as plans:
        get_all_jobs()["tournament_player_lookup"](spark, awkward_dir, 5, 7).collect()
        get_all_jobs()["player_trend"](spark, awkward_dir, player_id=7).collect()
    scans = re.findall(r"raw_results\.parquet.*", "".join(plans))
    assert len(scans) == 3 and all("EqualTo(player_id,7)" in scan for scan in scans)
