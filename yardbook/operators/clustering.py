"""K-means clustering with verified convergence and no empty clusters."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    get,
    lit,
    max_by,
    sqrt,
)

Centres = list[list[float]]


def find_centres(
    points: DataFrame,
    feature_cols: Sequence[str],
    count: int,
    tolerance: float,
    seed: int = 0,
    max_passes: int = 300,
) -> Centres:
    """Return sorted cluster centres, each within ``tolerance`` of the mean of its assigned points.

    Returns fewer than ``count`` centres only if there are fewer distinct points. MLlib's KMeans may
    stop early or leave a cluster empty, so its result is validated and refined if necessary.
    ``points`` is scanned several times and should be a checkpoint or a materialised table.
    """
    if points.isEmpty():
        return []
    vectors = points.select(array_to_vector(array(*feature_cols)).alias("features"))
    model = KMeans(k=count, seed=seed, tol=tolerance / 2, maxIter=100).fit(vectors)
    centres = sorted(centre.tolist() for centre in model.clusterCenters())
    for _ in range(max_passes):
        clusters = (
            with_nearest_centre(points, feature_cols, centres)
            .groupBy("cluster")
            .agg(
                array(*(avg(feature) for feature in feature_cols)).alias("mean"),
                F.max("distance").alias("radius"),
                max_by(array(*feature_cols), "distance").alias("outlier"),
            )
            .collect()
        )
        active_centres = [centres[row.cluster] for row in clusters]
        widest_cluster = max(clusters, key=lambda row: row.radius)
        if len(active_centres) < count and widest_cluster.radius > 0:
            centres = sorted([*active_centres, widest_cluster.outlier])
        elif any(
            math.dist(row.mean, centre) > tolerance
            for row, centre in zip(clusters, active_centres)
        ):
            centres = sorted(row.mean for row in clusters)
        else:
            return sorted(active_centres)
    raise RuntimeError(f"The clusters had not settled after {max_passes} passes.")


def with_nearest_centre(
    points: DataFrame, feature_cols: Sequence[str], centres: Centres
) -> DataFrame:
    """Add the nearest centre's index (``cluster``), coordinates (``centre``) and ``distance``."""
    distances = array(
        *(
            sqrt(sum((col(f) - x) ** 2 for f, x in zip(feature_cols, centre)))
            for centre in centres
        )
    ).cast("array<double>")
    coordinates = array(*map(lit, centres)).cast("array<array<double>>")
    return (
        points.withColumn("distance", array_min(distances))
        .withColumn(
            "cluster", (array_position(distances, col("distance")) - 1).cast("int")
        )
        .withColumn("centre", get(coordinates, "cluster"))
    )
