"""Community detection on co-viewed products using label propagation (Barber and Clark, Phys. Rev. E 2009).

Each product joins the community with the highest modularity gain: their observed transition count minus the count
expected by chance from their weighted degrees. Every edge contributes, but a best seller that is connected to
everything does not pull other products into its community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import argmax_by, sum_columns
from tallycart.plans.joins import make_hot_keys_provider, lookup_join
from tallycart.storage.scratch import materialize, release, replace_materialized

PASSES = 3


def detect_browsing_communities(
    edges: DataFrame, iterations: int = PASSES
) -> DataFrame:
    """Assign a ``group_id`` (itself a product id) to every ``product_id`` in the edges from ``count_co_views``."""
    (total_weight,) = edges.agg(F.sum("moves")).first()
    degrees = edges.groupBy("product_id").agg(F.sum("moves").alias("traffic"))
    labels = materialize(degrees.withColumn("group_id", F.col("product_id")))
    edges_with_degree = materialize(
        lookup_join(edges, labels.drop("group_id"), ["product_id"])
    )
    hot_keys_provider = make_hot_keys_provider(edges_with_degree, ["neighbour_id"])
    for iteration in range(iterations):
        volumes = labels.groupBy("group_id").agg(F.sum("traffic").alias("volume"))
        neighbour_labels = lookup_join(labels, volumes, ["group_id"]).selectExpr(
            "product_id AS neighbour_id", "group_id", "volume"
        )
        candidates = (
            lookup_join(
                edges_with_degree,
                neighbour_labels,
                ["neighbour_id"],
                hot_keys=hot_keys_provider,
            )
            .groupBy("product_id", "traffic", "group_id", "volume")
            .agg(*sum_columns("moves"))
            .withColumn(
                "surplus",
                F.col("moves") - F.col("traffic") * (F.col("volume") / total_weight),
            )
            .withColumn("group", F.struct(-F.col("volume"), "group_id"))
        )
        best_label = argmax_by("group", "surplus")
        if not iteration:
            # Two singletons that select each other would only swap labels, so the higher-degree one keeps its own.
            best_label = F.least(
                best_label,
                F.struct(-F.col("traffic"), F.col("product_id").alias("group_id")),
            )
        labels = replace_materialized(
            labels,
            candidates.groupBy("product_id", "traffic").agg(
                best_label["group_id"].alias("group_id")
            ),
        )
    release(edges_with_degree)
    return labels.drop("traffic")
