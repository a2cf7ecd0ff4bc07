"""Next-product recommendations for each user.

Products are grouped by community detection on the co-view graph. A score mixes a product's popularity within its
group, weighted by the user's share of interactions in that group, with its global popularity. The order within a group
is therefore the same for all users, and a user's top unseen products lie within the first ``seen + k`` entries of their
groups' rankings and the global ranking. Candidate generation is exact and avoids a cross join with the catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.clock import day_start
from tallycart.functions.measures import safe_divide, row_count, sum_columns
from tallycart.graph.communities import detect_browsing_communities
from tallycart.operators.facts import USER_PRODUCT_KEY, drop_incomplete_events
from tallycart.operators.navigation import count_co_views
from tallycart.plans.joins import lookup_join
from tallycart.plans.ordered import SumBefore, scan_in_slices
from tallycart.plans.ranking import top_k_per_group
from tallycart.storage.scratch import materialize

# Mixture weight: the probability that a user's next unseen product comes from one of their own groups.
LOYALTY = 0.25

# Rank ranges are generated in blocks, so that array size stays bounded regardless of a user's history.
_RANKS_PER_BLOCK = 1000
# Identifies a popularity ranking, either per-group or global.
_RANKING_KEY = ("shop_wide", "group_id")


def recommend_products(activity: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """For each user seen before ``cutoff``, return the top ``k`` products they had not interacted with by then."""
    history = drop_incomplete_events(activity, "activity_ts").filter(
        F.col("activity_ts") < day_start(cutoff)
    )
    seen = history.groupBy(*USER_PRODUCT_KEY).agg(row_count("interactions"))
    seen = lookup_join(
        seen,
        detect_browsing_communities(count_co_views(history)),
        ["product_id"],
        "left",
    )
    seen = materialize(
        seen.withColumn("group_id", F.coalesce("group_id", "product_id"))
    )

    group_score = F.when(F.col("shop_wide"), 0.0).otherwise(
        F.col("affinity") * F.col("chart_share")
    )
    score = LOYALTY * group_score + (1 - LOYALTY) * F.col("shop_share")
    candidates = lookup_join(
        _generate_candidate_ranks(seen, k),
        _rank_by_popularity(seen),
        [*_RANKING_KEY, "rank"],
    )
    unseen_candidates = (
        candidates.select(*USER_PRODUCT_KEY, score.alias("score"))
        .unionByName(seen.select(*USER_PRODUCT_KEY), allowMissingColumns=True)
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            F.every(F.isnotnull("score")).alias("is_new"), F.max("score").alias("score")
        )
        .filter("is_new")
    )
    recommendations = top_k_per_group(
        unseen_candidates, ["user_id"], "score", "product_id", k, "rec_rank"
    )
    return recommendations.select("user_id", "rec_rank", "product_id", "score")


def _explode_ranking_scopes(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its group's ranking and once for the global ranking."""
    exploded = df.withColumn("shop_wide", F.explode(F.lit([False, True])))
    return exploded.withColumn(
        "group_id", F.when(F.col("shop_wide"), 0).otherwise(F.col("group_id"))
    )


def _rank_by_popularity(seen: DataFrame) -> DataFrame:
    """Compute each product's zero-based ``rank`` by distinct users and its popularity shares, per group and globally."""
    user_counts = _explode_ranking_scopes(
        seen.groupBy("product_id", "group_id").agg(row_count("users"))
    )
    ranked = scan_in_slices(
        user_counts,
        _RANKING_KEY,
        [F.desc("users"), "product_id"],
        rank=SumBefore(F.lit(1)),
    )
    totals = (
        _explode_ranking_scopes(seen)
        .groupBy(*_RANKING_KEY)
        .agg(row_count("chart_users"))
    )
    shares = {
        "chart_share": safe_divide("users", "chart_users"),
        "shop_share": safe_divide("users", F.lit(seen.count())),
    }
    return materialize(
        lookup_join(ranked, totals, _RANKING_KEY)
        .withColumns(shares)
        .drop("users", "chart_users")
    )


def _generate_candidate_ranks(seen: DataFrame, k: int) -> DataFrame:
    """Generate enough ranks per user and ranking to cover ``k`` unseen products, with the user's ``affinity`` to it."""
    scope_stats = (
        _explode_ranking_scopes(seen)
        .groupBy("user_id", *_RANKING_KEY)
        .agg(row_count("products"), *sum_columns("interactions"))
    )
    user_totals = seen.groupBy("user_id").agg(
        F.sum("interactions").alias("all_interactions")
    )
    block_start = F.col("first")
    max_rank = F.col("products") + k - 1
    return (
        lookup_join(scope_stats, user_totals, ["user_id"])
        .withColumn(
            "first", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_BLOCK)))
        )
        .withColumn(
            "rank",
            F.explode(
                F.sequence(
                    block_start, F.least(block_start + _RANKS_PER_BLOCK - 1, max_rank)
                )
            ),
        )
        .select(
            "user_id",
            *_RANKING_KEY,
            "rank",
            safe_divide("interactions", "all_interactions").alias("affinity"),
        )
    )
