"""Product families: connected components of the co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import row_count
from tallycart.graph.components import connected_components_from_edges
from tallycart.operators.baskets import BASKET_KEY, get_basket_items, repeated_pairs
from tallycart.plans.joins import lookup_join
from tallycart.storage.scratch import materialize


def product_families(transactions: DataFrame, min_percent: int = 5) -> DataFrame:
    """Return each purchased product's ``family_id`` (the lowest product id in the family) and ``family_size``.

    Two products are connected if they share at least two baskets and at least ``min_percent`` of each product's
    baskets, which prevents a best seller from connecting everything. An isolated product forms its own family.
    """
    if not 0 <= min_percent <= 100:
        raise ValueError(f"min_percent must lie between 0 and 100, not {min_percent}")
    items = get_basket_items(transactions)
    products = materialize(_with_representative_nodes(items))
    representative_items = materialize(
        items.join(products.filter("product_id <> node"), "product_id", "left_anti")
    )
    edges = repeated_pairs(representative_items, min_percent).selectExpr(
        "rare_id AS a", "common_id AS b"
    )
    members = products.join(connected_components_from_edges(edges), "node", "left")
    members = materialize(
        members.select("product_id", F.coalesce("component", "node").alias("component"))
    )
    families = members.groupBy("component").agg(
        F.min("product_id").alias("family_id"), row_count("family_size")
    )
    return lookup_join(members, families, ["component"]).drop("component")


def _with_representative_nodes(items: DataFrame) -> DataFrame:
    """Map each product to the ``node`` that represents it in the graph.

    Products that appear in exactly the same two or more baskets belong to one family and have the same edges, so the
    lowest id represents them all. This avoids expanding a repeated bulk order into pairs. Each set of baskets is
    identified by a 128-bit hash.
    """
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(half), *BASKET_KEY)).alias(half)
        for half in ("high", "low")
    )
    products = materialize(
        items.groupBy("product_id").agg(row_count("baskets"), *hash_halves)
    )
    fingerprint_cols = ["baskets", "high", "low"]
    representatives = (
        products.filter("baskets > 1")
        .groupBy(*fingerprint_cols)
        .agg(F.min("product_id").alias("node"))
    )
    return lookup_join(products, representatives, fingerprint_cols, "left").select(
        "product_id", F.coalesce("node", "product_id").alias("node")
    )
