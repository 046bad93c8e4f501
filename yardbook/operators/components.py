"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    when,
)

from yardbook.operators.joins import lookup_join
from yardbook.workspace import Scratch


def link_by(df: DataFrame, node_col: str, shared: str) -> DataFrame:
    """Build edges connecting nodes with the same ``shared`` value, without generating all pairs.

    Each node is linked to the smallest node with that value, which gives the same components.
    """
    min_nodes = (
        df.groupBy(shared)
        .agg(F.min(node_col).alias("smallest"), F.max(node_col).alias("largest"))
        .filter(col("smallest") != col("largest"))
        .drop("largest")
    )
    return lookup_join(df, min_nodes, [shared]).select(node_col, "smallest")


def with_component(
    nodes: DataFrame, node_col: str, input_edges: DataFrame, output_col: str
) -> DataFrame:
    """Label each node with the smallest node in its connected component.

    ``input_edges`` is a two-column edge list. Edges are redirected to smaller nodes until every
    component is a star. The iteration count grows with the logarithm of the longest path, and the
    edge count never increases.
    """
    high, low = col("high"), col("low")
    endpoints = greatest(*input_edges.columns).alias("high"), least(
        *input_edges.columns
    ).alias("low")
    with Scratch(nodes.sparkSession) as scratch:
        edges = scratch.store(
            "edges", input_edges.select(*endpoints).filter(high != low).distinct()
        )
        unchanged_steps = 0
        step_fn = _large_star
        while unchanged_steps < 2:
            updated_edges = (
                step_fn(edges)
                .groupBy("high", "low")
                .agg(bool_or("moved").alias("moved"))
            )
            edges, metrics = scratch.store_with(
                "edges", updated_edges, moved=count_if("moved")
            )
            unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
            step_fn = _small_star if step_fn is _large_star else _large_star
        labelled = lookup_join(
            nodes,
            edges.select(high.alias(node_col), low.alias(output_col)),
            [node_col],
            "left",
        )
    return labelled.withColumn(output_col, coalesce(output_col, node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF("low", "lowest")
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_moved = col("low") != col("lowest")
    return lookup_join(edges, min_neighbours, ["high"]).select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        is_moved.alias("moved"),
    )
