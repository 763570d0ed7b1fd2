"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is polylogarithmic in the component size, and the edge count never grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from starloom.operators.joins import lookup_join
from starloom.session import checkpoint, materialize


def connected_components_by_shared_values(
    df: DataFrame, node_col: str, shared_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Return one row per node, with the minimum node of its component in ``output_col``.

    Nodes are connected when they have the same values in ``shared_cols``. Each is linked to the
    minimum such node rather than pairwise, so the edge count stays linear in the row count.
    """
    node_values = checkpoint(
        df.select(col(node_col).alias("high"), *shared_cols).distinct()
    )
    min_nodes = (
        node_values.groupBy(*shared_cols)
        .agg(F.min("high").alias("low"), count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    edges = (
        lookup_join(node_values, min_nodes, shared_cols, "inner")
        .filter("high > low")
        .select("high", "low")
    )
    nodes = lookup_join(
        node_values.select("high").distinct(),
        resolve_connected_components(edges),
        ["high"],
    )
    return nodes.select(
        col("high").alias(node_col), coalesce("low", "high").alias(output_col)
    )


def resolve_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``high`` -> ``low`` edges until each points to its component's minimum node.

    The result has one row per connected node, excluding the minimum node of each component.

    Each iteration is materialized as a table. A checkpoint would retain the plan's size estimate,
    which every self-join squares until multiplying the estimates dominates planning time.
    """
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_run_small_star(checkpoint(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _run_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = lookup_join(edges, _get_min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_status.filter("tangled").isEmpty()
