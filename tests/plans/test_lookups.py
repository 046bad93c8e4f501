"""Test player name search and key lookups. All player names are fictional."""

from tests.made_up import make_result
from tests.support import create_cleaned_df, create_results_df, collect_sorted_rows
from yardbook.plans.lookups import (
    fetch_pair,
    fetch_pairs,
    search_players,
    find_summaries_by_name,
)


def test_name_search_is_case_insensitive_and_accent_sensitive(spark):
    names = ["ÖLVA Lind", "Sölve Ek", "Sölve Ek", "Olva Lind", "Ölva Lind", None]
    matches_df = search_players(
        create_results_df(spark, [make_result(player=name) for name in names]), "ölv"
    )
    assert collect_sorted_rows(matches_df, "player") == [("Sölve Ek",), ("ÖLVA Lind",)]


def test_name_variants_resolve_to_summary_with_most_frequent_name(spark):
    name_variants = ["Bo Lind", " Bo Lind", "Bo Lind", None, None, None]
    rows = [
        make_result(event, 1, 1.0, player=name)
        for event, name in enumerate(name_variants)
    ]
    cleaned_df = create_cleaned_df(
        spark, [*rows, make_result(8, 1, 0.25, season=2018), make_result(9, 2, 7.0)]
    )
    matches = collect_sorted_rows(search_players(cleaned_df, "lind"))
    assert len(matches) == 2
    for season, name_variant in matches:
        columns = (
            "player",
            "tournaments_played",
            "sum_sg_total_rank",
            "sg_total_delta",
        )
        summary_df = find_summaries_by_name(cleaned_df, season, name_variant)
        assert collect_sorted_rows(summary_df, *columns) == [("Bo Lind", 6, 2, 0.75)]


def test_key_lookup_returns_all_matches_or_one_placeholder_row(spark):
    rows = [
        make_result(1, 1, 0.5),
        make_result(1, 1, 0.5, season=2015),
        make_result(1, 2),
        make_result(1, None),
    ]
    results_df = create_results_df(spark, rows)
    columns = ("player_id", "stored_rows", "season")
    lookup_keys_df = create_results_df(
        spark,
        [make_result(1, 1), make_result(1, 1), make_result(1, 3), make_result(1, None)],
    )
    expected_matches = [(1, 2, 2015), (1, 2, 2020)]
    assert collect_sorted_rows(fetch_pairs(results_df, lookup_keys_df), *columns) == [
        *expected_matches,
        (3, 0, None),
    ]
    assert (
        collect_sorted_rows(fetch_pair(results_df, 1, 1), *columns) == expected_matches
    )
