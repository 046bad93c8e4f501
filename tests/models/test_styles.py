from math import dist

import numpy as np
import pytest

from tests.support import group_rows, drop_null_rows, present, run_sql
from yardbook.catalog import get_expected_sql
from yardbook.models.styles import SKILL_MEANS, player_style_clusters, similar_players


@pytest.fixture
def profiles(data_dir):
    summaries = run_sql(data_dir, get_expected_sql("season_summaries")).to_pylist()
    return {
        (row["season"], row["player_id"]): [row[column] for column in SKILL_MEANS]
        for row in drop_null_rows(summaries, "player_id", *SKILL_MEANS)
        if row["tournaments_played"] >= 10
    }


def test_profiles_map_to_nearest_centroid_and_centroids_are_cluster_means(
    spark, data_dir, profiles
):
    actual = player_style_clusters(spark, data_dir).collect()
    centroids = {row[3:] for row in actual}
    assert sorted(row[:2] for row in actual) == sorted(profiles)
    assert sorted(style for style, *_ in {row[2:] for row in actual}) == [0, 1, 2, 3]
    for members in group_rows(actual, "style").values():
        centroid = members[0][3:]
        points = [profiles[row[:2]] for row in members]
        assert dist(centroid, np.mean(points, axis=0)) <= 0.01
        for point in points:
            assert (
                dist(point, centroid)
                <= min(dist(point, other) for other in centroids) + 1e-8
            )


def test_similar_players_are_five_nearest_neighbours_within_season(
    spark, data_dir, profiles
):
    actual = similar_players(spark, data_dir).orderBy("match_no").collect()
    matches = group_rows(actual, "season", "player_id")
    for key, query_profile in profiles.items():
        distances = {
            player_id: dist(query_profile, profile)
            for (season, player_id), profile in profiles.items()
            if season == key[0] and player_id != key[1]
        }
        expected = pytest.approx(sorted(distances.values())[:5], abs=1e-8)
        neighbours = matches.get(key, [])
        assert present(neighbours, "distance") == expected
        assert [
            distances[player_id]
            for player_id in present(neighbours, "similar_player_id")
        ] == expected
