"""Find users who interact with similar sets of products.

This is a set similarity join using prefix filtering (Xiao et al., WWW 2008) on two-product signatures (Wang et al.,
SIGMOD 2016). Each user's products are sorted by ascending frequency, so the first products that two similar users share
fall in the prefixes of both lists. Popular products, which would skew MinHash buckets, sort last and so generate no
candidates.

Products are hashed into groups, with more groups for longer lists. By the pigeonhole principle, two of any
``groups + 1`` shared products fall into the same group. Users are therefore joined on pairs of prefix products within a
group. These signatures rarely match by chance, and their number grows only linearly with list size. The filter has no
false negatives, and candidates are then verified against their full product sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import safe_divide, row_count
from tallycart.operators.facts import USER_PRODUCT_KEY, all_not_null
from tallycart.plans.joins import lookup_join
from tallycart.plans.ordered import with_row_number
from tallycart.plans.pairs import JoinSide, tiled_join
from tallycart.storage.scratch import materialize

# The shorter list of a pair has one to two times this many products per group, unless it has a single group.
PRODUCTS_PER_GROUP = 8
# Lists are compared in blocks that average one to two times this many products.
PRODUCTS_PER_BLOCK = 256

# In each pair, ``small`` is the user with fewer products.
_PAIR_COLUMNS = ("small", "small_size", "large", "large_size")
_SIGNATURE_COLUMNS = ("groups", "first", "second")


def find_similar_users(
    activity: DataFrame, min_percent: int = 50, min_products: int = 5
) -> DataFrame:
    """Return pairs ``user_a < user_b`` whose ``similarity`` is at least ``min_percent`` percent.

    Both users must have at least ``min_products`` products. ``similarity`` is the Jaccard index: ``shared_products``
    divided by the size of the union of their product sets.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(f"min_percent must lie between 1 and 100, not {min_percent}")
    lists = _order_products_by_frequency(activity, min_products)
    combined_size = F.col("small_size") + F.col("large_size")
    return (
        _count_shared(_generate_candidate_pairs(lists, min_percent), lists)
        .filter(F.col("shared_products") >= _min_overlap(combined_size, min_percent))
        .select(
            F.least("small", "large").alias("user_a"),
            F.greatest("small", "large").alias("user_b"),
            "shared_products",
            safe_divide(
                "shared_products", combined_size - F.col("shared_products")
            ).alias("similarity"),
        )
    )


def _min_overlap(combined_size: Column, min_percent: int) -> Column:
    """Return the number of products that two lists must share to meet the similarity threshold."""
    return F.ceil(min_percent * combined_size / (100 + min_percent))


def _floor_log2(number: Column) -> Column:
    """Return ``floor(log2(number))``, or 0 for values in [0, 1)."""
    return F.length(F.bin(F.floor(number))) - 1


def _order_products_by_frequency(activity: DataFrame, min_products: int) -> DataFrame:
    """Rank each user's distinct products by ascending frequency.

    ``size`` is the length of the user's list, and ``behind`` is the number of products ranked after each product.
    """
    user_products = materialize(
        activity.filter(all_not_null(*USER_PRODUCT_KEY))
        .select(*USER_PRODUCT_KEY)
        .distinct()
    )
    sizes = (
        user_products.groupBy("user_id")
        .agg(row_count("size"))
        .filter(F.col("size") >= min_products)
    )
    frequencies = user_products.groupBy("product_id").agg(row_count("users"))
    enriched = materialize(lookup_join(user_products, frequencies, ["product_id"]))
    ranked = with_row_number(
        lookup_join(enriched, sizes, ["user_id"]),
        ["user_id"],
        ["users", "product_id"],
        "position",
    )
    return materialize(
        ranked.select(
            *USER_PRODUCT_KEY,
            "size",
            (F.col("size") - F.col("position")).alias("behind"),
        )
    )


def _build_signatures(lists: DataFrame, min_percent: int) -> DataFrame:
    """Build each user's signatures for every ``groups`` value that a match of equal or smaller size can have.

    Matching a larger list requires more overlap than matching a smaller one, so only the signatures flagged
    ``as_small`` are needed on the small side. Lists short enough to match on one shared product have 0 groups and use
    single-product signatures.
    """
    size, groups = F.col("size"), F.col("groups")
    min_match_size = F.ceil(min_percent * size / 100)

    def log2_groups(small_size: Column) -> Column:
        """Return the exponent for ``floor(2 ** exponent)`` groups, keeping that count below the required overlap."""
        max_groups = _min_overlap(2 * small_size, min_percent) - 1
        return F.when(
            max_groups > 0,
            F.least(
                _floor_log2(small_size / PRODUCTS_PER_GROUP), _floor_log2(max_groups)
            ),
        ).otherwise(-1)

    prefixes = (
        lists.withColumn(
            "grade",
            F.explode(F.sequence(log2_groups(min_match_size), log2_groups(size))),
        )
        .withColumn("groups", F.pow(2, "grade").cast("int"))
        .filter(F.col("behind") + groups + 1 >= min_match_size)
        .groupBy(
            "user_id",
            "size",
            "grade",
            "groups",
            F.pmod(F.hash("product_id"), F.greatest(groups, F.lit(1))),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("behind", "product_id")), asc=False
            ).alias("front")
        )
    )
    preceding_products = F.when(
        groups > 0, F.slice("front.product_id", 1, "place")
    ).otherwise(F.array("later.product_id"))
    in_small_prefix = F.col("later.behind") + groups + 1 >= _min_overlap(
        2 * size, min_percent
    )
    return prefixes.select("*", F.posexplode("front").alias("place", "later")).select(
        "user_id",
        "size",
        "groups",
        F.explode(preceding_products).alias("first"),
        F.col("later.product_id").alias("second"),
        "later.behind",
        (in_small_prefix & (F.col("grade") == log2_groups(size))).alias("as_small"),
    )


def _generate_candidate_pairs(lists: DataFrame, min_percent: int) -> DataFrame:
    """Return the distinct user pairs (``_PAIR_COLUMNS``) that share a signature and pass the positional filter."""
    signatures = materialize(_build_signatures(lists, min_percent))
    signature_counts = signatures.groupBy(*_SIGNATURE_COLUMNS).agg(
        row_count("large_crowd"), F.count_if("as_small").alias("small_crowd")
    )
    shared_signatures = materialize(
        lookup_join(
            signatures,
            signature_counts.filter("large_crowd > 1 AND small_crowd > 0"),
            _SIGNATURE_COLUMNS,
        )
    )

    def build_join_side(df: DataFrame, side: str) -> JoinSide:
        renames = {"user_id": side, "size": f"{side}_size", "behind": f"{side}_behind"}
        return JoinSide(
            df.drop("as_small").withColumnsRenamed(renames), side, f"{side}_crowd"
        )

    max_overlap = F.least(
        "small_size", F.least("small_behind", "large_behind") + F.col("groups") + 1
    )
    return (
        tiled_join(
            build_join_side(shared_signatures, "large"),
            build_join_side(shared_signatures.filter("as_small"), "small"),
            _SIGNATURE_COLUMNS,
        )
        .filter("(small_size, small) < (large_size, large)")
        .filter(
            max_overlap
            >= _min_overlap(F.col("small_size") + F.col("large_size"), min_percent)
        )
        .select(*_PAIR_COLUMNS)
        .distinct()
    )


def _count_shared(candidates: DataFrame, lists: DataFrame) -> DataFrame:
    """Count ``shared_products`` for each candidate pair by intersecting their lists block by block.

    Block counts are powers of two, so each block of the larger list maps to exactly one block of the smaller. Both
    joins are many-to-one lookups, which spread a skewed user's candidates across tasks.
    """

    def n_blocks(size_column: str) -> Column:
        return F.pow(2, _floor_log2(F.col(size_column) / PRODUCTS_PER_BLOCK)).cast(
            "int"
        )

    block_id = F.pmod(F.hash("product_id"), n_blocks("size")).alias("block")
    blocks = materialize(
        lists.groupBy("user_id", block_id).agg(
            F.collect_list("product_id").alias("products")
        )
    )
    block_pairs = candidates.withColumn(
        "large_block", F.explode(F.sequence(F.lit(0), n_blocks("large_size") - 1))
    )
    block_pairs = block_pairs.withColumn(
        "small_block", F.col("large_block") % n_blocks("small_size")
    )
    for side in ("small", "large"):
        block_pairs = lookup_join(
            block_pairs,
            blocks.toDF(side, f"{side}_block", f"{side}_products"),
            [side, f"{side}_block"],
        )
    intersection_size = F.size(F.array_intersect("small_products", "large_products"))
    return block_pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.sum(intersection_size).alias("shared_products")
    )
