"""Frequent itemset mining: product sets of any size that are repeatedly bought together.

Itemsets are extended one product at a time from the baskets of smaller frequent itemsets, as in AprioriTid (Agrawal and
Srikant, VLDB 1994), so neither a basket nor the product list is ever collected in one place. Items are ordered by
ascending support, which keeps popular products out of the prefixes used as join keys.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import row_count
from tallycart.operators.baskets import (
    BASKET_KEY,
    get_basket_items,
    find_shared_baskets,
)
from tallycart.plans.joins import lookup_join
from tallycart.plans.pairs import JoinSide, tiled_join
from tallycart.storage.scratch import materialize_with_cleanup, materialize, release

# An itemset is keyed by its ``prefix`` of product ids and its ``last`` product, which includes its support for ordering.
_ITEMSET_KEY = ("prefix", "last")


def find_frequent_itemsets(transactions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return all itemsets of two or more products that occur in at least ``min_baskets`` baskets.

    ``product_ids`` is a comma-separated list of ids in ascending order. ``is_maximal`` is true if the itemset has no
    frequent proper superset.
    """
    if min_baskets < 2:
        raise ValueError(f"min_baskets must be at least 2, not {min_baskets}")
    pairs = (
        find_shared_baskets(get_basket_items(transactions))
        .filter(F.col("rare_baskets") >= min_baskets)
        .select(
            *BASKET_KEY,
            F.array("rare_id").alias("prefix"),
            F.struct(
                F.col("common_baskets").alias("popularity"),
                F.col("common_id").alias("id"),
            ).alias("last"),
        )
    )

    # Level k has one row per candidate k-itemset and basket containing it.
    level, frequent_by_level = materialize(pairs), []
    while True:
        support_counts = level.groupBy(*_ITEMSET_KEY).agg(row_count("baskets"))
        frequent_by_level.append(
            materialize(support_counts.filter(F.col("baskets") >= min_baskets))
        )
        # A frequent (k + 1)-itemset requires at least k + 1 frequent k-itemsets.
        if frequent_by_level[-1].count() < len(frequent_by_level) + 2:
            release(level)
            return _summarize_itemsets(reduce(DataFrame.union, frequent_by_level))
        level, previous_level = (
            materialize_with_cleanup(
                level.sparkSession, partial(_extend_sets, level, frequent_by_level[-1])
            ),
            level,
        )
        release(previous_level)


def _extend_sets(level: DataFrame, frequent: DataFrame) -> DataFrame:
    """Generate next-level candidates by joining a basket's frequent itemsets that differ only in their last product.

    A candidate is pruned early if its subset without the last product of the shared prefix is not frequent.
    """
    join_keys = [*BASKET_KEY, "prefix"]
    frequent_occurrences = materialize(
        level.join(frequent, list(_ITEMSET_KEY), "left_semi")
    )
    shared_prefixes = (
        frequent_occurrences.groupBy(*join_keys)
        .agg(row_count("siblings"))
        .filter("siblings > 1")
    )
    siblings = materialize(
        lookup_join(frequent_occurrences, shared_prefixes, join_keys)
    )
    extensions = siblings.withColumnRenamed("last", "added")
    subsets = frequent.selectExpr("prefix AS shortened", "last AS added")
    return (
        tiled_join(
            JoinSide(siblings, "last", "siblings"),
            JoinSide(extensions, "added", "siblings"),
            join_keys,
        )
        .filter("last < added")
        .withColumn(
            "shortened",
            F.array_append(
                F.slice("prefix", 1, F.size("prefix") - 1), F.col("last.id")
            ),
        )
        .join(subsets, subsets.columns, "left_semi")
        .select(
            *BASKET_KEY,
            F.array_append("prefix", F.col("last.id")).alias("prefix"),
            F.col("added").alias("last"),
        )
    )


def _summarize_itemsets(frequent: DataFrame) -> DataFrame:
    ids = F.col("ids")
    itemsets = frequent.select(
        F.sort_array(F.array_append("prefix", F.col("last.id"))).alias("ids"), "baskets"
    )
    # Emit each itemset along with its subsets that are one product smaller, which are also frequent.
    self_and_subsets = F.array_prepend(
        F.transform(ids, lambda product_id: F.array_remove(ids, product_id)), ids
    )
    return (
        itemsets.select(
            F.posexplode(self_and_subsets).alias("position", "ids"), "baskets"
        )
        .filter(F.size(ids) > 1)
        .groupBy("ids")
        .agg(
            F.max("baskets").alias("baskets"),
            (F.max("position") == 0).alias("is_maximal"),
        )
        .select(
            F.array_join(ids.cast("array<string>"), ",").alias("product_ids"),
            F.size(ids).alias("set_size"),
            "baskets",
            "is_maximal",
        )
    )
