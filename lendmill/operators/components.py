"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). A chain of n nodes
converges in about log n iterations, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from lendmill.operators.joins import salted_join
from lendmill.session import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each node in a two-column edge list with the smallest node in its component.

    Returns ``node`` and ``component`` for every node except the smallest in each component, so
    callers should treat a node that is missing from the result as its own label.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = checkpoint(edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.selectExpr("high AS node", "low AS component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("any(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_join(edges, min_neighbours, ["low"], "left")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = salted_join(edges, _min_neighbours(edges), ["high"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()
