"""Select a representative for each connected component of near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.graph.components import connected_components_from_edges
from tallycart.storage.scratch import materialize, release


def find_group_representatives(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with the minimum ``first`` in its connected component as ``leader``.

    ``nodes`` has columns ``node`` and ``first``; ``edges`` has ``a`` and ``b``. A component's members are never
    collected in one place.
    """
    components = connected_components_from_edges(edges)
    members = materialize(components.join(nodes.select("node", "first"), "node"))
    representatives = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    assignments = materialize(
        members.join(representatives, "component").select("node", "leader")
    )
    release(components, members, representatives)
    return assignments
