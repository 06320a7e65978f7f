"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from civicspark.operators.joins import join_null_safe
from civicspark.session import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, the smallest node in its component.

    Roots have no row of their own. Each step computes minimums with partial aggregation and joins them back, so a
    node's neighbours are never collected in a single task. Long chains shrink geometrically, and the edges are
    checkpointed after each iteration.
    """
    edges = materialize(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return join_null_safe(edges, min_neighbours, ["low"], "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined_df = join_null_safe(edges, min_neighbours, ["high"])
    return joined_df.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
