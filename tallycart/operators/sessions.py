"""Sessionization of user activity. By default, more than 30 minutes of inactivity ends a session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import sum_columns
from tallycart.operators.facts import (
    ADD_TO_CART,
    PURCHASE,
    has_activity_type,
    all_not_null,
)
from tallycart.plans.ordered import Lag, WindowScan, SumBefore, analyse_by_key

SESSION_GAP = timedelta(minutes=30)


def user_sessions(activity: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each known user's activity into sessions, numbered from 1 per user.

    Inactivity of exactly ``gap`` does not end a session. Each session has a start and end time, counts of interactions,
    distinct products, cart additions and purchase actions, and an entry product: the earliest non-null product id,
    with ties broken by lowest id.
    """
    order_by = ["activity_ts", "product_id"]
    new_session_flag = F.when(
        F.col("activity_ts") <= F.col("previous_ts") + gap, 0
    ).otherwise(1)

    def build_sessions(df: DataFrame, scan: WindowScan) -> DataFrame:
        # Both scans order ties the same way: non-hot users' rows are sorted only once, and hot users' ties are
        # pre-aggregated.
        df = scan(df, ["user_id"], order_by, previous_ts=Lag(F.col("activity_ts")))
        df = scan(
            df,
            ["user_id"],
            order_by,
            earlier_visits=SumBefore(new_session_flag),
            position=SumBefore(F.lit(1)),
        )
        return _summarize_sessions(
            df.withColumn("session_no", F.col("earlier_visits") + new_session_flag)
        )

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", *order_by).agg(
            *sum_columns("interactions", "carts", "purchase_actions")
        )

    events = activity.filter(all_not_null("user_id", "activity_ts")).select(
        "user_id",
        *order_by,
        F.lit(1).alias("interactions"),
        has_activity_type(ADD_TO_CART).cast("int").alias("carts"),
        has_activity_type(PURCHASE).cast("int").alias("purchase_actions"),
    )
    return analyse_by_key(events, ["user_id"], build_sessions, aggregate_duplicates)


def _summarize_sessions(events: DataFrame) -> DataFrame:
    return events.groupBy("user_id", "session_no").agg(
        F.min("activity_ts").alias("session_start"),
        F.max("activity_ts").alias("session_end"),
        *sum_columns("interactions"),
        F.count_distinct("product_id").alias("products"),
        *sum_columns("carts", "purchase_actions"),
        F.min_by(
            "product_id", F.when(all_not_null("product_id"), F.col("position"))
        ).alias("entry_product_id"),
    )
