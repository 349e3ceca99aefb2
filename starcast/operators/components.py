"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Neighbors are only aggregated, never collected, so there is no limit on a node's degree.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import join_lookups
from starcast.sources.storage import materialize, materialize_and_release


def _find_min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of its neighborhood."""
    joined = join_lookups(edges, {"low": _find_min_neighbors(edges, "low")})
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbors to the minimum of its neighborhood."""
    joined = join_lookups(edges, {"high": _find_min_neighbors(edges, "high")})
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    return (
        edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
        .groupBy("node")
        .agg(F.expr("max(is_high) = 1 AND count(*) > 1").alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list, ignoring self-loops.

    Each component is labeled with its smallest node id.
    """
    canonical_edges = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(canonical_edges.where("high != low").distinct())
    contractions = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = materialize_and_release(edges, next(contractions)(edges).distinct())
    roots = edges.select("low").distinct().select("low", "low")
    return edges.select("high", "low").union(roots).toDF("node", "component")
