from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.made_up import make_result, generate_tour_results, write_tables
from tests.support import assert_same_table, collect_rows, run_sql, settings
from yardbook.catalog import get_expected_sql
from yardbook.plans.cleaning import clean_results
from yardbook.plans.rivalries import pair_score_batches, compute_head_to_head
from yardbook.session import TASK_ROWS


@pytest.mark.parametrize(
    "task_rows", ["250000", "40"], ids=["whole histories", "in parts"]
)
def test_head_to_head_matches_sql_with_small_batches_and_large_tournaments(
    spark, tmp_path, task_rows
):
    # Players 40 to 45 share ten tournaments only if the nine large tournaments are included.
    large_event_rows = [
        make_result(event, player_id, (player_id * event) % 5 / 4)
        for event in range(9)
        for player_id in range(60)
    ]
    tenth_event_rows = [
        make_result(9 + player_id // 46 * player_id, player_id, player_id % 3 / 4)
        for player_id in range(40, 60)
    ]
    data_dir = write_tables(
        tmp_path, generate_tour_results() + large_event_rows + tenth_event_rows
    )

    with settings(spark, {TASK_ROWS: task_rows}):
        actual = compute_head_to_head(
            clean_results(spark, data_dir), 10, squad_size=5
        ).toArrow()
    assert 45 in actual["player_b"].to_pylist()
    assert_same_table(actual, run_sql(data_dir, get_expected_sql("head_to_head")))


def test_pairs_for_each_large_tournament_are_distributed_across_partitions(
    spark, as_if_huge
):
    score_batches_df = spark.range(12 * 40).selectExpr(
        "id % 12 tournament_id",
        "id div 12 squad",
        "array(id) player_id",
        "array(0d) sg_total",
    )
    columns = ("tournament_id", spark_partition_id(), "squad_a", "squad_b")
    pairs = collect_rows(
        pair_score_batches(score_batches_df, pairs_per_task=25), *columns
    )
    pairs_per_tournament = 40 * 41 // 2
    assert (
        len(pairs)
        == len({(tournament_id, a, b) for tournament_id, _, a, b in pairs})
        == 12 * pairs_per_tournament
    )
    assert max(Counter(pair[:2] for pair in pairs).values()) < pairs_per_tournament / 2
