"""Approximate distinct users per category and buyer overlap between categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.clock import week_start
from tallycart.functions.measures import row_count, sum_columns
from tallycart.operators.catalog import with_catalog_category
from tallycart.operators.facts import fill_missing_category, all_not_null
from tallycart.plans.pairs import JoinSide, tiled_join
from tallycart.storage.scratch import materialize

# 2**14 registers or retained hashes give a standard error of 0.8%.
LOG_SKETCH_SIZE = 14
SKETCHES_PER_TILE = 16


def build_weekly_reach_sketches(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Compute exact ``interactions`` and a HyperLogLog sketch of known ``users`` per catalog category and week."""
    events = activity.filter(all_not_null("user_id", "activity_ts")).select(
        "user_id", "product_id", "activity_ts"
    )
    return (
        with_catalog_category(events, products)
        .groupBy("category", week_start("activity_ts").alias("week_start"))
        .agg(
            row_count("interactions"),
            F.hll_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("users"),
        )
    )


def estimate_category_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each category's distinct users per week and overall (``period`` 'all') from weekly sketches alone.

    Multiple sketches for the same category and week, such as those from late-arriving loads, are merged.
    """
    periods = F.array(F.col("week_start").cast("string"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("category", "period")
        .agg(
            *sum_columns("interactions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def estimate_buyer_overlap(transactions: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of buyers for each pair of categories.

    Each category is aggregated into one theta sketch. Only the sketches are joined, with one pair per output row.
    """
    sketches = materialize(
        fill_missing_category(transactions.filter(all_not_null("user_id")))
        .groupBy("category")
        .agg(F.theta_sketch_agg("user_id", LOG_SKETCH_SIZE).alias("buyers"))
    )
    sketches = sketches.withColumn("categories", F.lit(sketches.count()))

    def make_join_side(suffix: str) -> JoinSide:
        renames = {"category": f"category_{suffix}", "buyers": f"buyers_{suffix}"}
        return JoinSide(
            sketches.withColumnsRenamed(renames), f"category_{suffix}", "categories"
        )

    union_size = F.theta_sketch_estimate(
        F.theta_union("buyers_a", "buyers_b", LOG_SKETCH_SIZE)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("buyers_a", "buyers_b")
    )
    return (
        tiled_join(make_join_side("a"), make_join_side("b"), [], SKETCHES_PER_TILE)
        .filter("category_a < category_b")
        .withColumn("approx_either", union_size)
        .select(
            "category_a",
            "category_b",
            "approx_either",
            F.least(intersection_size, "approx_either").alias("approx_both"),
        )
    )
