"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each step reconnects a node's neighbours to the minimum node in its neighbourhood. This preserves connectivity, never
increases the edge count, and converges to one star per component in a number of steps polylogarithmic in its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, pmod, when, xxhash64

from lapsewise.llm.frames import materialize
from lapsewise.session import get_shuffle_partitions


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (the minimum reachable node) for a two-column edge list.

    The minimum node of each component is omitted. Duplicate edges, self-loops and edges with a null end are ignored.
    """
    pairs = pairs.toDF("one", "other")
    edges = pairs.filter("one != other").select(
        greatest("one", "other").alias("node"), least("one", "other").alias("neighbour")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return larger_neighbours.select(
        col("neighbour").alias("node"), least("node", "lowest").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to their minimum. Edges point from larger to smaller nodes."""
    source_node = when(col("neighbour") == col("lowest"), col("node")).otherwise(
        col("neighbour")
    )
    return _with_min_neighbour(edges).select(
        source_node.alias("node"), col("lowest").alias("neighbour")
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``, salting the key to avoid skew from high-degree nodes."""
    salted = edges.withColumn(
        "salt",
        pmod(xxhash64("neighbour"), lit(get_shuffle_partitions(edges.sparkSession))),
    )
    min_per_salt = salted.groupBy("node", "salt").agg(
        F.min("neighbour").alias("lowest")
    )
    min_per_node = min_per_salt.withColumn(
        "lowest", F.min("lowest").over(Window.partitionBy("node"))
    )
    return salted.join(min_per_node, ["node", "salt"])


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
    )
    return node_stats.filter("lowest < node AND degree > 1").count() == 0
