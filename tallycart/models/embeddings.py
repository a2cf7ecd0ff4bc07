"""Product embeddings that place co-viewed products close together.

Uses fast random projection (FastRP; Chen et al., CIKM 2019). Each product is initialised with a random vector, which
is iteratively replaced by the weighted sum of its neighbours' vectors. This needs only sum aggregations, whereas
Word2Vec replicates all vectors on every executor and ALS collects all edges of a popular product in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import safe_divide
from tallycart.functions.text import prevent_inlining
from tallycart.operators.facts import all_not_null
from tallycart.operators.navigation import count_co_views
from tallycart.plans.joins import HotKeysProvider, make_hot_keys_provider, lookup_join
from tallycart.plans.ranking import top_k
from tallycart.storage.scratch import replace_materialized


def product_embeddings(
    activity: DataFrame, dimensions: int = 32, iterations: int = 3, seed: int = 1
) -> DataFrame:
    """Compute an L2-normalised ``embedding`` for each product in the activity log.

    Initialisation depends only on the product id and ``seed``, so vectors from different runs are comparable.
    """
    # Add a self-loop to every product, so that products with no co-views also get a vector.
    products = (
        activity.filter(all_not_null("product_id")).select("product_id").distinct()
    )
    co_views = count_co_views(activity)
    edges = replace_materialized(
        co_views, co_views.union(products.select("product_id", "product_id", F.lit(1)))
    )
    hot_keys = make_hot_keys_provider(edges, ["neighbour_id"])

    initial_vector = F.array(
        *(
            F.xxhash64("product_id", F.lit(dim), F.lit(seed)) / 2.0**63
            for dim in range(dimensions)
        )
    )
    vectors = (
        edges.groupBy("product_id")
        .agg(F.sum("moves").alias("traffic"))
        .withColumn("embedding", initial_vector)
    )
    materialized = vectors
    for _ in range(iterations):
        materialized = replace_materialized(materialized, vectors)
        vectors = _aggregate_neighbours(materialized, edges, hot_keys, dimensions)
    return vectors.select("product_id", "embedding")


def find_similar_products(
    embeddings: DataFrame, product_id: int, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by cosine ``similarity`` to ``product_id``, or no rows if it has no embedding."""
    is_anchor = F.col("product_id") == product_id
    scored = (
        embeddings.filter(~is_anchor)
        .withColumn("anchor", embeddings.filter(is_anchor).select("embedding").scalar())
        .filter(all_not_null("anchor"))
        .select("product_id", _dot_product("embedding", "anchor").alias("similarity"))
    )
    return top_k(scored, "similarity", "product_id", k, "similarity_rank")


def _aggregate_neighbours(
    vectors: DataFrame, edges: DataFrame, hot_keys: HotKeysProvider, dimensions: int
) -> DataFrame:
    """Run one propagation step, weighting each neighbour by co-view count / sqrt(its weighted degree)."""
    weight = F.col("moves") / F.sqrt("traffic")
    weighted_sum = F.array(
        *(F.sum(weight * F.col("embedding")[dim]) for dim in range(dimensions))
    )
    unit_vector = F.transform(
        "blend", lambda value: safe_divide(value, "length").cast("float")
    )
    return (
        lookup_join(
            edges,
            vectors.withColumnRenamed("product_id", "neighbour_id"),
            ["neighbour_id"],
            hot_keys=hot_keys,
        )
        .groupBy("product_id")
        .agg(F.sum("moves").alias("traffic"), weighted_sum.alias("blend"))
        .withColumn("length", prevent_inlining(F.sqrt(_dot_product("blend", "blend"))))
        .select("product_id", "traffic", unit_vector.alias("embedding"))
    )


def _dot_product(left_col: str, right_col: str) -> Column:
    return F.aggregate(
        F.zip_with(left_col, right_col, lambda a, b: a * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
