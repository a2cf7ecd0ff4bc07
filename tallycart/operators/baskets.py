"""Market basket analysis for product pairs.

A basket is the set of distinct products that one user buys on one date, regardless of revenue. Only pairs that co-occur
in at least two baskets are needed, which avoids exploding a bulk order into all its pairs. As in degree-ordered
butterfly counting (Wang et al., VLDB 2019), each item is joined on its lower-degree side: with the other products in
its basket if the basket is small, and otherwise with the other baskets that contain its product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import safe_divide, row_count
from tallycart.operators.facts import drop_incomplete_events
from tallycart.plans.joins import lookup_join
from tallycart.plans.pairs import JoinSide, tiled_join
from tallycart.storage.scratch import materialize

BASKET_KEY = ("user_id", "day")

# The less frequent and more frequent product of a pair, each with its basket count.
PAIR_COLUMNS = ("rare_id", "rare_baskets", "common_id", "common_baskets")

# Baskets with up to this many products are always paired by a direct self-join.
LARGE_BASKET_THRESHOLD = 32


def get_basket_items(transactions: DataFrame) -> DataFrame:
    """Return one row per basket and product."""
    purchases = drop_incomplete_events(transactions, "transaction_ts").withColumn(
        "day", F.to_date("transaction_ts")
    )
    return materialize(purchases.select(*BASKET_KEY, "product_id").distinct())


def find_shared_baskets(
    items: DataFrame, ordinary_basket: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return one row per pair (``PAIR_COLUMNS``) and basket containing it. Pairs in only one basket may be omitted."""
    basket_sizes = items.groupBy(*BASKET_KEY).agg(row_count("size")).filter("size > 1")
    product_support = (
        items.groupBy("product_id").agg(row_count("baskets")).filter("baskets > 1")
    )
    items = materialize(
        lookup_join(
            lookup_join(items, basket_sizes, BASKET_KEY),
            product_support,
            ["product_id"],
        )
    )

    is_bulk_item = F.col("size") > F.greatest("baskets", F.lit(ordinary_basket))
    bulk_items = items.filter(is_bulk_item)
    direct_pairs = _generate_item_pairs(
        items, items.filter(~is_bulk_item), BASKET_KEY, "size"
    )
    if bulk_items.isEmpty():
        return direct_pairs
    overlaps = _find_basket_overlaps(bulk_items, items)
    return direct_pairs.union(
        _generate_item_pairs(
            overlaps, overlaps, (*BASKET_KEY, "other"), "overlap"
        ).distinct()
    )


def repeated_pairs(items: DataFrame, min_percent: int = 0) -> DataFrame:
    """Return pairs that co-occur in at least two ``baskets`` and at least ``min_percent`` of each product's baskets."""
    threshold = min_percent * F.col("common_baskets")
    candidates = find_shared_baskets(items).filter(
        100 * F.col("rare_baskets") >= threshold
    )
    pair_counts = candidates.groupBy(*PAIR_COLUMNS).agg(row_count("baskets"))
    return pair_counts.filter(
        (F.col("baskets") >= 2) & (100 * F.col("baskets") >= threshold)
    )


def find_frequent_pairs(transactions: DataFrame) -> DataFrame:
    """Return the pairs ``product_a < product_b`` that co-occur in at least two baskets.

    ``confidence_ab`` is the fraction of baskets with a that also contain b, and ``confidence_ba`` is the reverse.
    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    items = get_basket_items(transactions)
    total_baskets = items.agg(F.count_distinct(*BASKET_KEY)).scalar()
    rare = F.struct(
        F.col("rare_id").alias("id"), F.col("rare_baskets").alias("baskets")
    )
    common = F.struct(
        F.col("common_id").alias("id"), F.col("common_baskets").alias("baskets")
    )
    return (
        repeated_pairs(items)
        .withColumns({"a": F.least(rare, common), "b": F.greatest(rare, common)})
        .select(
            F.col("a.id").alias("product_a"),
            F.col("b.id").alias("product_b"),
            "baskets",
            safe_divide("baskets", "a.baskets").alias("confidence_ab"),
            safe_divide("baskets", "b.baskets").alias("confidence_ba"),
            (
                safe_divide("baskets", "a.baskets")
                * safe_divide(total_baskets, "b.baskets")
            ).alias("lift"),
        )
    )


def _generate_item_pairs(
    rare: DataFrame, common: DataFrame, join_keys: tuple[str, ...], size_col: str
) -> DataFrame:
    """Pair each item in ``common`` with the items in ``rare`` that match on ``join_keys`` and rank lower by support."""

    def build_join_side(items: DataFrame, prefix: str) -> JoinSide:
        renames = {"product_id": f"{prefix}_id", "baskets": f"{prefix}_baskets"}
        return JoinSide(
            items.select(*join_keys, size_col, *renames).withColumnsRenamed(renames),
            f"{prefix}_id",
            size_col,
        )

    return (
        tiled_join(
            build_join_side(rare, "rare"), build_join_side(common, "common"), join_keys
        )
        .filter("(rare_baskets, rare_id) < (common_baskets, common_id)")
        .select(*PAIR_COLUMNS, *BASKET_KEY)
    )


def _find_basket_overlaps(bulk_items: DataFrame, items: DataFrame) -> DataFrame:
    """Group each basket's bulk items by the ``other`` baskets that contain at least two of them.

    Any two products in a group co-occur in two baskets, so every generated pair qualifies. If a basket overlaps so many
    others that its groups would generate more pairs than a full self-join, it is kept as a single group.
    """
    other_items = items.select(
        "product_id", "baskets", F.struct(*BASKET_KEY).alias("other")
    )
    own_items = bulk_items.withColumn("own", F.struct(*BASKET_KEY))
    matches = tiled_join(
        JoinSide(own_items, "own", "baskets"),
        JoinSide(other_items, "other", "baskets"),
        ["product_id"],
    )
    matches = materialize(matches.filter("own <> other").drop("own"))
    overlaps = materialize(
        matches.groupBy(*BASKET_KEY, "size", "other")
        .agg(row_count("overlap"))
        .filter("overlap > 1")
    )
    high_overlap_baskets = (
        overlaps.groupBy(*BASKET_KEY, "size")
        .agg(F.sum(F.pow("overlap", 2)).alias("listed"))
        .filter("listed > pow(size, 2)")
    )
    split_items = lookup_join(
        matches,
        lookup_join(overlaps, high_overlap_baskets, BASKET_KEY, "left_anti").drop(
            "size"
        ),
        [*BASKET_KEY, "other"],
    )
    unsplit_items = lookup_join(
        bulk_items, high_overlap_baskets, BASKET_KEY, "left_semi"
    )
    return materialize(
        split_items.unionByName(
            unsplit_items.withColumns(
                {"other": F.struct(*BASKET_KEY), "overlap": F.col("size")}
            )
        )
    )
