"""User engagement metrics and rankings. Every activity row counts as one interaction, regardless of type."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.clock import week_start
from tallycart.functions.measures import row_count, sum_columns
from tallycart.operators.catalog import with_catalog_category
from tallycart.operators.facts import all_not_null
from tallycart.plans.ordered import (
    WindowScan,
    SumBefore,
    analyse_by_key,
    scan_in_slices,
)
from tallycart.plans.ranking import top_k, top_k_per_group
from tallycart.storage.scratch import materialize

TOP_USERS = 10
BURST_WINDOW = timedelta(seconds=60)


def count_user_activity(activity: DataFrame) -> DataFrame:
    """Count ``interactions`` per user. Guests (null user ids) are grouped as a single user."""
    return activity.groupBy("user_id").agg(row_count("interactions"))


def rank_users(counts: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top ``k`` users by interaction count with ``user_rank``. Ties are broken by lowest id, nulls last."""
    return top_k(counts, "interactions", "user_id", k, "user_rank")


def rank_levels(counts: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the top ``k`` distinct per-user counts, each with its ``level_rank`` and lowest user id."""
    distinct_counts = counts.groupBy("interactions").agg(
        F.min("user_id").alias("user_id")
    )
    return top_k(
        distinct_counts.select("user_id", "interactions"),
        "interactions",
        "user_id",
        k,
        "level_rank",
    )


def top_engaged_users(activity: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the ``k`` users with the most interactions."""
    return rank_users(count_user_activity(activity), k)


def top_distinct_engagement_counts(
    activity: DataFrame, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` distinct interaction counts. Tied users share one row, represented by the lowest user id."""
    return rank_levels(count_user_activity(activity), k)


def top_users_per_category(
    activity: DataFrame, products: DataFrame, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` non-guest users by interaction count per catalog category. Ties are broken by lowest id."""
    interactions = with_catalog_category(
        activity.filter(all_not_null("user_id")).select("user_id", "product_id"),
        products,
    )
    counts = interactions.groupBy("category", "user_id").agg(row_count("interactions"))
    top_users = top_k_per_group(
        counts, ["category"], "interactions", "user_id", k, "user_rank"
    )
    return top_users.select("category", "user_rank", "user_id", "interactions")


def weekly_engagement_leaders(activity: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return each week's ``k`` most engaged non-guest users with their ``previous_rank`` among all prior-week users.

    ``previous_rank`` is computed by counting the users ranked at or above the user, which avoids a full sort of each
    week. It is null for users who were inactive in the previous week.
    """
    weekly_counts = materialize(
        activity.filter(all_not_null("user_id", "activity_ts"))
        .groupBy(week_start("activity_ts").alias("week_start"), "user_id")
        .agg(row_count("interactions"))
    )
    top_users = top_k_per_group(
        weekly_counts, ["week_start"], "interactions", "user_id", k, "user_rank"
    )
    previous_counts = weekly_counts.withColumn(
        "week_start", F.date_add("week_start", 7)
    )

    # Both broadcast tables have at most k rows per calendar week.
    rank_thresholds = previous_counts.join(
        F.broadcast(top_users), ["week_start", "user_id"], "left_semi"
    ).withColumnsRenamed({"user_id": "leader", "interactions": "mark"})
    previous_ranks = (
        previous_counts.join(F.broadcast(rank_thresholds), "week_start")
        .filter("interactions > mark OR (interactions = mark AND user_id <= leader)")
        .groupBy("week_start", F.col("leader").alias("user_id"))
        .agg(row_count("previous_rank"))
    )
    return top_users.join(previous_ranks, ["week_start", "user_id"], "left").select(
        "week_start", "user_rank", "user_id", "interactions", "previous_rank"
    )


def compute_engagement_distribution(activity: DataFrame) -> DataFrame:
    """Count non-guest ``users`` per interaction count, with cumulative user and interaction shares at or above it."""
    histogram = (
        count_user_activity(activity.filter(all_not_null("user_id")))
        .groupBy("interactions")
        .agg(row_count("users"), F.sum("interactions").alias("held"))
    )
    histogram = scan_in_slices(
        histogram,
        [],
        [F.desc("interactions")],
        users_above=SumBefore(F.col("users")),
        held_above=SumBefore(F.col("held")),
    )

    def cumulative_share(measure_col: str, preceding_sum_col: str) -> Column:
        return (F.col(measure_col) + F.col(preceding_sum_col)) / histogram.agg(
            F.sum(measure_col)
        ).scalar()

    return histogram.select(
        "interactions",
        "users",
        cumulative_share("users", "users_above").alias("user_share"),
        cumulative_share("held", "held_above").alias("interaction_share"),
    )


def user_peak_rates(
    activity: DataFrame, window_duration: timedelta = BURST_WINDOW
) -> DataFrame:
    """Compute each user's peak event count in a half-open sliding window and the time it was first reached.

    Useful for bot detection. Duplicate records count once. Each event contributes +1 at its timestamp and -1
    ``window_duration`` later, so the rate is a running sum and a burst of any length is scanned in linear time.
    """
    event_ts = F.col("activity_ts")
    delta_expr = F.stack(
        F.lit(2), event_ts, F.lit(1), event_ts + window_duration, F.lit(-1)
    ).alias("instant", "change")

    def find_peak_rates(df: DataFrame, scan: WindowScan) -> DataFrame:
        deltas = df.distinct().select("user_id", "log_id", delta_expr)
        return (
            scan(
                deltas,
                ["user_id"],
                ["instant", "change", "log_id"],
                earlier=SumBefore(F.col("change")),
            )
            .filter("change > 0")
            .groupBy("user_id", (F.col("earlier") + 1).alias("rate"))
            .agg(row_count("n_events"), F.min("instant").alias("reached"))
            .groupBy("user_id")
            .agg(
                *sum_columns("n_events"),
                F.max("rate").alias("peak_rate"),
                F.max_by("reached", "rate").alias("peak_ts"),
            )
        )

    event_cols = ("log_id", "user_id", "activity_ts")
    return analyse_by_key(
        activity.filter(all_not_null(*event_cols)).select(*event_cols),
        ["user_id"],
        find_peak_rates,
    )
