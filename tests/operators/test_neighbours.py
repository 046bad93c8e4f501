import numpy as np

from tests.support import group_rows
from yardbook.operators.neighbours import nearest_neighbours

AXES = ["x", "y", "z"]


def generate_point_clouds():
    rng = np.random.default_rng(0)
    return {
        "scattered": np.vstack(
            [rng.normal(size=(1500, 3)), [[1e6, 0, 0], [0, -1e6, 5]]]
        ),
        "crowded": np.vstack([rng.normal(size=(500, 3)), np.full((700, 3), 0.25)]),
        "on a line": np.outer(rng.normal(size=700), [1, -1, 2]),
        "three": rng.normal(size=(3, 3)),
        "one": np.zeros((1, 3)),
        None: rng.integers(4, size=(600, 3)).astype(float),
    }


def test_nearest_neighbours_match_brute_force_across_distributions(spark, either_size):
    clouds = generate_point_clouds()
    rows = [
        (name, i, *point)
        for name in clouds
        for i, point in enumerate(clouds[name].tolist())
    ]
    points_df = spark.createDataFrame(
        rows, "cloud string, id long, x double, y double, z double"
    )
    neighbours_df = nearest_neighbours(
        points_df, ["cloud"], "id", AXES, count=5
    ).orderBy("match_no")
    matches_by_point = group_rows(neighbours_df.toArrow().to_pylist(), "cloud", "id")

    for name, point_id, *point in rows:
        distances = np.linalg.norm(clouds[name] - point, axis=1)
        expected_distances = np.sort(np.delete(distances, point_id))[:5]
        matches = matches_by_point.get((name, point_id), [])
        neighbour_ids = [match["neighbour"] for match in matches]
        assert [match["match_no"] for match in matches] == list(
            range(1, len(expected_distances) + 1)
        )
        assert len({point_id, *neighbour_ids}) == len(expected_distances) + 1
        assert np.allclose(
            [match["distance"] for match in matches],
            expected_distances,
            rtol=1e-12,
            atol=0,
        )
        assert np.allclose(
            distances[neighbour_ids], expected_distances, rtol=1e-12, atol=0
        )
