"""Propagate values along weighted edges for a fixed number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import coalesce_zero
from tallycart.plans.skew import SALT_COUNT_COLUMN, HotKeys, find_hot_keys
from tallycart.session import get_shuffle_partitions
from tallycart.storage.scratch import materialize, release, replace_materialized

STEPS_PER_CHECKPOINT = 5


def propagate(nodes: DataFrame, edges: DataFrame, steps: int) -> DataFrame:
    """Iterate ``value[target] = base[target] + sum(weight * value[source])`` synchronously over all nodes.

    ``nodes`` has ``node``, ``base`` and the initial ``value``; ``edges`` has ``source``, ``target`` and ``weight``.
    The result has ``node`` and ``value``.

    Edges are partitioned by source once and cached, so each step shuffles only per-target sums. The edges of a hot
    source key are salted across several buckets, and its value is replicated to each.
    """
    # Carry each node's base on a zero-weight self-loop, which also retains nodes with no incoming edges.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS weight", "base"
    )
    edges = materialized_edges = materialize(
        edges.unionByName(self_loops, allowMissingColumns=True)
    )
    hot_keys = find_hot_keys(edges, ["source"])
    if hot_keys:
        edges = (
            hot_keys.with_lanes(edges)
            .withColumn("lane", F.pmod(F.hash("target"), SALT_COUNT_COLUMN))
            .drop(SALT_COUNT_COLUMN)
        )
    edges = edges.repartition(
        get_shuffle_partitions(edges.sparkSession), *_get_join_keys(hot_keys)
    )
    # Each step aggregates by target, which is much faster when a target's edges are contiguous.
    edges = edges.sortWithinPartitions("target").persist()
    try:
        # Populate the cache eagerly so that multiple steps do not compute it concurrently.
        edges.count()
        values = checkpoint = nodes.select("node", "value")
        for step in range(1, steps + 1):
            values = _propagate_step(values, edges, hot_keys)
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                values = checkpoint = replace_materialized(checkpoint, values)
        return values
    finally:
        edges.unpersist()
        release(materialized_edges)


def _get_join_keys(hot_keys: HotKeys | None) -> list[str]:
    return ["source", "lane"] if hot_keys else ["source"]


def _propagate_step(
    values: DataFrame, edges: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    source_values = values.withColumnRenamed("node", "source")
    if hot_keys:
        source_values = hot_keys.with_lanes(source_values).withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.col(SALT_COUNT_COLUMN) - 1))
        )
    return (
        edges.join(source_values.hint("shuffle_hash"), _get_join_keys(hot_keys))
        .groupBy(F.col("target").alias("node"))
        .agg(
            F.sum(F.col("weight") * F.col("value") + coalesce_zero("base")).alias(
                "value"
            )
        )
    )
