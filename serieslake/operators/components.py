"""Connected components of a graph given as a DataFrame of edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from serieslake.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a``-``b``, map each ``node`` to its component's smallest node, the ``root``.

    Roots themselves get no row. In each iteration, every node takes the minimum of its smaller
    neighbours as its parent, and edges are rewired to the parents of their endpoints (based on Liu
    and Tarjan, 2019). Path lengths halve until each component is a star, and the edge count never
    grows.

    Both sides of the joins are checkpointed, which lets Spark split the skewed partition of a
    high-degree node.
    """
    current_edges = _normalize_edges(edges, col("a"), col("b"))
    while True:
        parents = checkpoint(
            current_edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        is_parent_edge = col("root") == col("node_parent")
        new_src = when(is_parent_edge, col("node")).otherwise(col("node_parent"))
        new_dst = coalesce("root_parent", "root")
        joined = current_edges.join(parents.toDF("node", "node_parent"), "node").join(
            parents.toDF("root", "root_parent"), "root", "left"
        )
        if joined.filter(~is_parent_edge | col("root_parent").isNotNull()).isEmpty():
            return current_edges
        current_edges = _normalize_edges(joined, new_src, new_dst)


def _normalize_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping duplicates and self-loops."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return checkpoint(edges.filter(src != dst).select(*endpoints).distinct())
