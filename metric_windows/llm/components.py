"""Distributed connected components for graphs too large for one machine.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). Neither step increases the edge count. Each is a partial aggregation and a join, so no task has to
collect the neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metric_windows.llm.tables import Materializer, aggregate_for_skew_join


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must also have the columns ``node`` and ``root``, with ``root`` as the smaller endpoint.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_for_skew_join(edges, ["node"], F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _find_min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.select(
        child_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("hangs", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("hangs") == 1) & (F.col("degree") > 1)).isEmpty()
