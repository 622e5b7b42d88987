"""Select the smallest member of each near-duplicate group as its representative."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.operators.components import connected_components
from stallbook.operators.joins import lookup
from stallbook.scratch import Workspace


def with_group_representative(
    workspace: Workspace, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add a ``leader`` column with the minimum ``first`` in each node's connected component.

    ``nodes`` has one row per distinct content, with its ``node`` id and ``first`` member.
    ``edges`` contains pairs of nodes.
    """
    node_components = nodes.join(connected_components(edges, workspace), "node", "left")
    node_components = workspace.store(node_components, "placed")
    connected = node_components.filter("component IS NOT NULL")
    representatives = connected.groupBy("component").agg(
        *aliased_exprs(leader="min(first)")
    )
    isolated = node_components.filter("component IS NULL").selectExpr(
        "*", "first AS leader"
    )
    return (
        lookup(connected, representatives, "component")
        .unionByName(isolated)
        .drop("component")
    )
