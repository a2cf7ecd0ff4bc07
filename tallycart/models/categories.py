"""Product category inference from co-viewed products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import argmax_by
from tallycart.operators.facts import all_not_null
from tallycart.operators.navigation import count_co_views
from tallycart.plans.joins import lookup_join
from tallycart.storage.scratch import materialize

# Vote weights are scaled to integers so that their sum does not depend on aggregation order.
VOTE_SCALE = 1e6


def infer_product_category(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product in the activity log with its distinct ``users``, ``listed_category`` and ``predicted_category``.

    The prediction is a weighted vote over the listed categories of products viewed immediately before or after it.
    Each transition is one vote, down-weighted by the neighbour's user count. Labels propagate only one hop, so a
    product's own label never leaks into its prediction. The prediction is null if no neighbour has a listed category.
    """
    listings = products.select(
        "product_id", F.nullif("category", F.lit("")).alias("listed_category")
    )
    product_stats = materialize(
        activity.filter(all_not_null("product_id"))
        .groupBy("product_id")
        .agg(F.count_distinct("user_id").alias("users"))
        .join(listings, "product_id", "left")
    )
    neighbour_votes = product_stats.filter(
        "listed_category IS NOT NULL AND users > 0"
    ).select(
        F.col("product_id").alias("neighbour_id"),
        F.col("listed_category").alias("vote"),
        F.ceil(VOTE_SCALE / F.sqrt("users")).alias("weight"),
    )
    predictions = (
        lookup_join(count_co_views(activity), neighbour_votes, ["neighbour_id"])
        .groupBy("product_id", "vote")
        .agg(F.sum(F.col("moves") * F.col("weight")).alias("support"))
        .groupBy("product_id")
        .agg(argmax_by("vote", "support").alias("predicted_category"))
    )
    return product_stats.join(predictions, "product_id", "left")
