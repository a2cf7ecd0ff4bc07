"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass a node merges into the node with the lowest hash among itself and its neighbours. The graph shrinks by a
constant factor with every new hash, so even a long chain takes a logarithmic number of passes, and a component is never
collected into one partition. All joins are between materialized tables, so Spark automatically splits the skewed
partitions of high-degree nodes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.storage.scratch import materialize, release, replace_materialized

EDGES_PER_TASK = 200_000
# A pass leaves the lowest-hash node at the center of a star, which another pass with the same hash contracts.
PASSES_PER_HASH = 3


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the id of its connected ``component``.

    ``edges`` has the columns ``a`` and ``b`` and is treated as undirected.
    """
    components = connected_components_from_edges(edges)
    return replace_materialized(
        components,
        _relabel(
            nodes.select("node", F.col("node").alias("component")),
            "component",
            components,
        ),
    )


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Compute ``connected_components`` for only the nodes with an edge to another node, as a materialized table."""
    mappings: list[DataFrame] = []
    edges = materialize(edges.filter("a <> b").select("a", "b"))
    while num_partitions := math.ceil(edges.count() / EDGES_PER_TASK):
        mapping = materialize(
            _choose_merges(edges, seed=len(mappings) // PASSES_PER_HASH).coalesce(
                num_partitions
            )
        )
        mappings.append(mapping)
        contracted_edges = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter(
            "a <> b"
        )
        canonical_edges = contracted_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = replace_materialized(
            edges, canonical_edges.distinct().coalesce(num_partitions)
        )
    if not mappings:
        return edges.toDF("node", "component")

    # Compose the mappings in reverse, starting with the smallest, so the largest is joined only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = replace_materialized(
            components, _relabel(mapping, "component", components)
        )
    release(edges, *mappings)
    return components


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` in ``edges`` to the ``component`` it merges into."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer.id", "offer.draw").alias("component")
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their components from ``mapping``, leaving unmapped ids unchanged."""
    joined = df.join(
        mapping.select(F.col("node").alias(column), F.col("component").alias("merged")),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("merged", column)).select(*df.columns)
