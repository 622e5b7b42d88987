"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.operators.joins import lookup
from stallbook.scratch import Workspace, materialize, temporary_workspace


def connected_components(
    edges: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Label each linked ``node`` with its ``component``, identified by its smallest node.

    ``edges`` has two columns of non-null nodes, in either order. Each iteration reconnects nodes to
    smaller ones until every component is a star. Path lengths roughly halve per iteration, the edge
    count never grows, and a node's neighbours are only aggregated, never collected.

    Each iteration's edges are deleted once the next iteration's are stored. The result is stored in
    ``workspace`` if given, and otherwise materialized for as long as the caller needs it.
    """
    src, dst = edges.columns
    edges = edges.filter(f"{src} <> {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    with ExitStack() as stack:

        def checkpoint_edges(df: DataFrame) -> DataFrame:
            with stack.pop_all():
                iteration_workspace = stack.enter_context(
                    temporary_workspace(df.sparkSession)
                )
                return iteration_workspace.store(df, "links")

        edges = checkpoint_edges(edges.distinct())
        while not _is_star_forest(edges):
            edges = checkpoint_edges(_small_star(_large_star(edges)))
        members = edges.selectExpr("high AS node", "low AS component")
        members = members.union(
            edges.selectExpr("low AS node", "low AS component").distinct()
        )
        return (workspace.store if workspace else materialize)(members, "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low", how="left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        lookup(edges, _smallest_neighbours(edges), "high")
        .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(*aliased_exprs(smallest="min(low)"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, TRUE, low, FALSE) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        *aliased_exprs(links="count(*)", is_high="bool_or(is_high)")
    )
    return degrees.filter("is_high AND links > 1").isEmpty()
