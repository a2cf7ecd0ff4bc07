"""Scores for products from the paths along which shoppers browse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import safe_divide, row_count, sum_columns
from tallycart.graph.propagation import propagate
from tallycart.operators.facts import all_not_null
from tallycart.operators.navigation import build_clickstream
from tallycart.plans.joins import lookup_join
from tallycart.storage.scratch import materialize

ITERATIONS = 20
DAMPING = 0.85

_LOWEST_BIGINT = -(2**63)


def product_pagerank(
    activity: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """The PageRank ``score`` of every viewed product, and the ``moves_out`` that start at it.

    Products pass their score to their successors in proportion to the moves, and dead ends pass it to all products
    equally. The scores start out equal and always add up to 1.
    """
    came_from = F.nullif("viewed_before", "product_id")
    arrivals = materialize(
        build_clickstream(activity)
        .groupBy(came_from.alias("source"), F.col("product_id").alias("target"))
        .agg(row_count("steps"))
    )
    moves = arrivals.filter(all_not_null("source"))
    products = materialize(
        arrivals.selectExpr("target AS node")
        .unionByName(
            moves.selectExpr("source AS node", "steps AS moves_out"),
            allowMissingColumns=True,
        )
        .groupBy("node")
        .agg(*sum_columns("moves_out"))
    )
    scores = propagate(*_build_pagerank_graph(products, moves, damping), iterations)
    return products.join(scores, "node").withColumnsRenamed(
        {"node": "product_id", "value": "score"}
    )


def purchase_path_probability(
    activity: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """The chance that a view of each product leads to a purchase, of any product, within the same visit.

    A view is followed by a purchase, another view or nothing. ``direct_probability`` is the share of the product's
    ``views`` that a purchase follows at once; ``purchase_probability`` also counts paths of up to ``iterations`` views.
    """
    viewed = F.when(~F.col("is_purchase"), F.col("product_id"))
    # A transition without an earlier view begins a path, and one without a later view ends in a purchase.
    transitions = materialize(
        build_clickstream(activity, with_purchases=True)
        .groupBy(F.col("viewed_before").alias("earlier"), viewed.alias("later"))
        .agg(row_count("steps"))
    )
    sales = transitions.filter("later IS NULL").selectExpr(
        "earlier AS node", "steps AS sales"
    )
    products = materialize(
        transitions.selectExpr("later AS node", "steps AS views")
        .unionByName(sales, allowMissingColumns=True)
        .filter(all_not_null("node"))
        .groupBy("node")
        .agg(
            *sum_columns("views"),
            safe_divide(F.sum("sales"), F.sum("views")).alias("base"),
        )
    )
    onward = transitions.filter(all_not_null("earlier", "later"))
    onward = lookup_join(
        onward, products.withColumnRenamed("node", "earlier"), ["earlier"]
    )
    # A chance flows against the direction of browsing, from the later view to the earlier one.
    edges = onward.selectExpr(
        "later AS source", "earlier AS target", "steps / views AS weight"
    )
    chances = propagate(products.withColumn("value", F.lit(0.0)), edges, iterations)
    return products.join(chances, "node").select(
        F.col("node").alias("product_id"),
        "views",
        F.col("base").alias("direct_probability"),
        F.least("value", F.lit(1.0)).alias("purchase_probability"),
    )


def _build_pagerank_graph(
    products: DataFrame, moves: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Nodes and edges for ``propagate``.

    The dead ends are lumped into an extra *pool* node with an id that no product has (Ipsen and Selee, SIMAX 2007). It
    receives a copy of everything that they receive, so it always holds their total score, and hands that out along
    ordinary edges. Summing that total separately would take another job in every iteration.
    """
    count, lowest_id = products.agg(F.count("*"), F.min("node")).first()
    count = count or 1
    pool = F.lit(_find_unused_id(products, lowest_id or 0)).cast("bigint")
    dead_ends = products.filter("moves_out = 0").selectExpr("node AS target")
    share = F.count("*") / count
    nodes = (
        products.select("node")
        .union(dead_ends.select(pool))
        .groupBy("node")
        .agg(((1 - damping) * share).alias("base"), share.alias("value"))
    )

    into_pool = materialize(
        lookup_join(moves, dead_ends, ["target"], "left_semi").withColumn(
            "target", pool
        )
    )
    followed = lookup_join(
        moves.unionByName(into_pool),
        products.withColumnRenamed("node", "source"),
        ["source"],
    ).select(
        "source",
        "target",
        (damping * safe_divide("steps", "moves_out")).alias("weight"),
    )
    handed_out = nodes.select(pool, "node", damping * F.col("value"))
    return nodes, followed.union(handed_out)


def _find_unused_id(products: DataFrame, lowest_id: int) -> int:
    """The id just below all products or, if there is none, the first gap among them."""
    if lowest_id > _LOWEST_BIGINT:
        return lowest_id - 1
    successors = products.select(F.try_add("node", F.lit(1)).alias("node"))
    return successors.join(products, "node", "left_anti").agg(F.min("node")).first()[0]
