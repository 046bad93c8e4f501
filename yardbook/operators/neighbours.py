"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

The points in each group are sorted along a Z-order curve, which mostly preserves locality. Each
point first finds its nearest neighbours within its own block of the curve, and the farthest of
those sets its search radius. A bounding box hierarchy is then built over the curve and traversed
with one join per level to find any closer points, pruning boxes that lie outside the radius.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    atan,
    col,
    conv,
    expr,
    floor,
    greatest,
    inline,
    lit,
    percentile_approx,
    shiftleft,
    size,
    sqrt,
    when,
)

from yardbook.operators.joins import null_safe_join, materialise_with_join_hint
from yardbook.operators.ordering import top_n_per_group, with_row_numbers
from yardbook.session import shuffle_partitions
from yardbook.workspace import checkpoint_with_metrics

# Each bounding box holds up to _FAN_OUT points or child boxes. A block is a third-level box.
_FAN_OUT = 8
_BLOCK_LEVEL = 3


def nearest_neighbours(
    points_df: DataFrame,
    group_by: Sequence[str],
    key: str,
    features: Sequence[str],
    count: int,
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each point within its group.

    Matches are returned as ``match_no``, ``neighbour`` and Euclidean ``distance``. ``key`` must be
    unique within a group, at most five ``features`` are supported, and ``points_df`` should be a
    checkpoint or a stored table.
    """
    points_df = points_df.select(*group_by, key, *features)
    z_indexed_df = points_df.withColumn("_place", _z_order_index(points_df, features))
    numbered_df = with_row_numbers(
        z_indexed_df, [*group_by, "_place", *features, key], "_number"
    )
    block_knn_df, metrics = checkpoint_with_metrics(
        _nearest_in_block(numbered_df, group_by, key, features, count),
        points=F.count("*"),
    )

    # Use an unbounded search radius for points with too few neighbours in their own block.
    has_enough_neighbours = size("distance") == count
    radius = (
        when(has_enough_neighbours, array_max("distance"))
        .otherwise(float("inf"))
        .alias("_radius")
    )
    frontier_df = block_knn_df.select(
        *group_by, key, *features, "_block", radius, lit(0).alias("_box")
    )
    query_columns = frontier_df.drop("_box").columns
    levels = _build_bounding_boxes(
        numbered_df, group_by, key, features, metrics["points"]
    )
    for level, boxes_df in reversed(list(enumerate(levels))):
        frontier_df = (
            null_safe_join(frontier_df, boxes_df, [*group_by, "_box"])
            .select(
                *query_columns,
                col("_content").alias("_box"),
                _distance_to_box(features).alias("distance"),
            )
            .where(col("distance") < col("_radius"))
        )
        if level == _BLOCK_LEVEL:
            frontier_df = frontier_df.where(col("_box") != col("_block"))

    cross_block_df = frontier_df.select(
        *group_by, key, col("_box").alias("neighbour"), "distance"
    )
    in_block_df = block_knn_df.select(
        *group_by, key, inline(arrays_zip("neighbour", "distance"))
    )
    nearest_df = top_n_per_group(
        in_block_df.unionByName(cross_block_df),
        [key, *group_by],
        ["distance", "neighbour"],
        count,
    )
    return nearest_df.select(
        *group_by, key, col("row_no").alias("match_no"), "neighbour", "distance"
    )


def _nearest_in_block(
    numbered_df: DataFrame,
    group_by: Sequence[str],
    key: str,
    features: Sequence[str],
    count: int,
) -> DataFrame:
    """Add ``neighbour`` and ``distance`` arrays of each point's nearest neighbours in its block."""

    def find_neighbours(block_pdf: pd.DataFrame) -> pd.DataFrame:
        axes = (block_pdf[feature].to_numpy() for feature in features)
        squared_distances = sum(np.subtract.outer(axis, axis) ** 2 for axis in axes)
        np.fill_diagonal(squared_distances, -1)
        k = min(count, len(block_pdf) - 1)
        nearest_indices = np.argpartition(squared_distances, [0, k], axis=1)[
            :, 1 : k + 1
        ]
        distances = np.sqrt(
            np.take_along_axis(squared_distances, nearest_indices, axis=1)
        )
        neighbours = block_pdf[key].to_numpy()[nearest_indices]
        return block_pdf.assign(neighbour=list(neighbours), distance=list(distances))

    blocks_df = numbered_df.withColumn(
        "_block", expr(f"_number div {_FAN_OUT**_BLOCK_LEVEL}")
    )
    template_df = blocks_df.withColumns(
        {"neighbour": array(key), "distance": array(lit(0.0))}
    )
    # The data is small but CPU-intensive. An explicit partition count stops Spark from coalescing.
    repartitioned_df = blocks_df.repartition(
        shuffle_partitions(blocks_df.sparkSession), "_block", *group_by
    )
    return repartitioned_df.groupBy("_block", *group_by).applyInPandas(
        find_neighbours, template_df.schema
    )


def _build_bounding_boxes(
    numbered_df: DataFrame,
    group_by: Sequence[str],
    key: str,
    features: Sequence[str],
    num_points: int,
) -> list[DataFrame]:
    """Build one DataFrame per level of the hierarchy, from the points up to the root (box 0).

    Each row holds a child (``_content``), its parent (``_box``) and the child's bounds.
    """
    bounds = {
        f"_{stat}_{feature}": feature for feature in features for stat in ("min", "max")
    }
    children = numbered_df.select(
        *group_by,
        expr(f"_number div {_FAN_OUT}").alias("_box"),
        col(key).alias("_content"),
        *(col(feature).alias(bound) for bound, feature in bounds.items()),
    )
    levels = [materialise_with_join_hint(children)]
    while len(levels) <= _BLOCK_LEVEL or _FAN_OUT ** len(levels) <= num_points:
        children = levels[-1].groupBy(*group_by, col("_box").alias("_content"))
        children = children.agg(
            *(
                F.min(f"_min_{feature}").alias(f"_min_{feature}")
                for feature in features
            ),
            *(
                F.max(f"_max_{feature}").alias(f"_max_{feature}")
                for feature in features
            ),
        )
        levels.append(
            materialise_with_join_hint(
                children.withColumn("_box", expr(f"_content div {_FAN_OUT}"))
            )
        )
    return levels


def _distance_to_box(features: Sequence[str]) -> Column:
    """Return the minimum distance between the point and the bounding box in each row."""
    squared_distance = lit(0.0)
    for feature in features:
        coordinate = col(feature)
        low = col(f"_min_{feature}")
        high = col(f"_max_{feature}")
        axis_distance = greatest(low - coordinate, coordinate - high, lit(0.0))
        squared_distance += axis_distance * axis_distance
    return sqrt(squared_distance)


def _z_order_index(points_df: DataFrame, features: Sequence[str]) -> Column:
    """Compute a point's Z-order index by interleaving the leading bits of its coordinates."""
    dimensions = len(features)
    deciles = points_df.agg(
        *(percentile_approx(axis, [0.1, 0.9], 100) for axis in features)
    ).first()
    low, high = np.transpose([bounds or [0.0, 0.0] for bounds in deciles])
    # Use the same scale on every axis to preserve relative distances.
    scale = float((high - low).max()) or 1.0

    z_index = lit(0)
    for shift, (feature, midpoint) in enumerate(
        zip(features, ((low + high) / 2).tolist())
    ):
        # The arctangent maps even extreme outliers into the unit interval.
        normalised = atan((col(feature) - midpoint) / scale) / 4 + 0.5
        bits = F.bin(floor(normalised * 2 ** (60 // dimensions)))
        # Parsing binary digits in base 2**d spaces them d bits apart.
        z_index += shiftleft(conv(bits, 2**dimensions, 10).cast("bigint"), shift)
    return z_index
