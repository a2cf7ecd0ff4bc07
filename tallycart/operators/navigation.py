"""Clickstream analysis of transitions between products.

A *transition* is two consecutive views of different products by the same user, at most 30 minutes apart. The ``moves``
column holds transition counts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import safe_divide, row_count
from tallycart.operators.facts import (
    BROWSE,
    PURCHASE,
    has_activity_type,
    drop_incomplete_events,
)
from tallycart.operators.sessions import SESSION_GAP
from tallycart.plans.ordered import Lag, WindowScan, analyse_by_key
from tallycart.plans.ranking import top_k_per_group
from tallycart.storage.scratch import materialize


def build_clickstream(
    activity: DataFrame, with_purchases: bool = False, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return one row per distinct view (and optionally purchase) event with a non-null user, product and timestamp.

    Each row has ``product_id``, ``is_purchase`` and ``viewed_before``. ``viewed_before`` is the product of the user's
    previous event if that event was a view at most ``max_gap`` earlier, and null otherwise.
    """
    order_cols = ["activity_ts", "log_id", "product_id", "is_purchase"]
    lag_specs = {
        f"previous_{name}": Lag(F.col(name))
        for name in ("activity_ts", "product_id", "is_purchase")
    }
    follows_view = ~F.col("previous_is_purchase") & (
        F.col("activity_ts") <= F.col("previous_activity_ts") + max_gap
    )

    def add_previous_view(events: DataFrame, scan: WindowScan) -> DataFrame:
        return scan(events.distinct(), ["user_id"], order_cols, **lag_specs).select(
            "product_id",
            "is_purchase",
            F.when(follows_view, F.col("previous_product_id")).alias("viewed_before"),
        )

    activity_types = [BROWSE, PURCHASE] if with_purchases else [BROWSE]
    filtered_activity = drop_incomplete_events(activity, "activity_ts").filter(
        has_activity_type(*activity_types)
    )
    events = filtered_activity.withColumn(
        "is_purchase", has_activity_type(PURCHASE)
    ).select("user_id", *order_cols)
    return analyse_by_key(events, ["user_id"], add_previous_view)


def count_co_views(activity: DataFrame) -> DataFrame:
    """Count transitions in either direction between each product and ``neighbour_id``."""
    bidirectional_pairs = F.stack(
        F.lit(2), "product_id", "next_product_id", "next_product_id", "product_id"
    )
    edges = _get_view_transitions(activity).select(
        bidirectional_pairs.alias("product_id", "neighbour_id")
    )
    return materialize(
        edges.groupBy("product_id", "neighbour_id").agg(row_count("moves"))
    )


def next_viewed_products(activity: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` next-viewed products for each product, with their share of its outgoing transitions."""
    transition_counts = (
        _get_view_transitions(activity)
        .groupBy("product_id", "next_product_id")
        .agg(row_count("moves"))
    )
    outgoing_totals = transition_counts.groupBy("product_id").agg(
        F.sum("moves").alias("moves_out")
    )
    return (
        top_k_per_group(
            transition_counts,
            ["product_id"],
            "moves",
            "next_product_id",
            k,
            "next_rank",
        )
        .join(outgoing_totals, "product_id")
        .select(
            "product_id",
            "next_rank",
            "next_product_id",
            "moves",
            safe_divide("moves", "moves_out").alias("move_share"),
        )
    )


def _get_view_transitions(activity: DataFrame) -> DataFrame:
    transitions = build_clickstream(activity).filter("viewed_before <> product_id")
    return transitions.selectExpr(
        "viewed_before AS product_id", "product_id AS next_product_id"
    )
