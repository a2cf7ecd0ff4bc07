"""Streaming sessionization and cart attribution, updated as late data arrives.

Spark's session windows and stream-stream joins need a watermark and drop late data. These jobs keep their state in
stored tables instead. Each batch recomputes only its own users, or user-product pairs, in the weekly partitions it can
affect, and appends the deltas.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.clock import time_bucket, week_start, weeks_between
from tallycart.functions.measures import row_count, sum_columns
from tallycart.operators import carts
from tallycart.operators.facts import USER_PRODUCT_KEY, all_not_null
from tallycart.operators.sessions import SESSION_GAP
from tallycart.plans.joins import anti_join_rows, ensure_materialized
from tallycart.storage.scratch import materialize
from tallycart.storage.store import StoreTransaction, Table, collect_partition_stats
from tallycart.streaming.job import StreamJob

_CART_KEY = (*USER_PRODUCT_KEY, "cart_ts")

# The few sessions that cross a week boundary get their own partition, so all others can be looked up by week.
_SPANNING_PARTITION = "spanning"
SESSIONS = Table(
    "sessions",
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, interactions bigint",
    partition=lambda: F.when(
        week_start("session_start") < week_start("session_end"), _SPANNING_PARTITION
    ).otherwise(week_start("session_end").cast("string")),
    # A superseded session is retracted by a delta row with a negated interaction count.
    fold=lambda df: (
        df.groupBy("user_id", "session_start", "session_end")
        .agg(*sum_columns("interactions"))
        .filter("interactions <> 0")
    ),
)
CART_OUTCOMES = Table(
    "cart_outcomes",
    "user_id bigint, product_id bigint, cart_ts timestamp_ntz, transaction_id bigint, purchase_ts timestamp_ntz",
    partition=lambda: week_start("cart_ts"),
    # An outcome is only ever updated to an earlier purchase.
    fold=lambda df: df.groupBy(*_CART_KEY)
    .agg(_first_purchase().alias("first"))
    .select(*_CART_KEY, "first.*"),
)
# A purchase is stored under every week whose carts it could match, because a cart may arrive after its purchase.
SETTLEMENTS = Table(
    "settlements",
    "user_id bigint, product_id bigint, transaction_id bigint, transaction_ts timestamp_ntz, cart_week date",
    partition=lambda: F.col("cart_week"),
)


def user_sessions(activity: DataFrame, gap: timedelta = SESSION_GAP) -> StreamJob:
    """Maintain ``SESSIONS``: new activity starts a session, extends one or merges several."""
    event_ts = F.col("activity_ts")

    def merge_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        partitions = [
            *collect_partition_stats(
                batch_df, F.explode(weeks_between(event_ts - gap, event_ts + gap))
            ),
            _SPANNING_PARTITION,
        ]
        # Events in a gap-sized bucket always share a session. Pre-aggregating keeps window input small, even for bots.
        intervals_df = batch_df.groupBy(
            "user_id", time_bucket(event_ts, gap).alias("slot")
        ).agg(
            F.min(event_ts).alias("session_start"),
            F.max(event_ts).alias("session_end"),
            row_count("interactions"),
        )
        existing_df = ensure_materialized(
            txn.read_matching(SESSIONS, batch_df, ["user_id"], partitions)
        )
        merged_df = _unite(
            existing_df.unionByName(intervals_df.drop("slot")), gap
        ).drop("visit")
        retractions_df = existing_df.withColumn("interactions", -F.col("interactions"))
        txn.append(SESSIONS, SESSIONS.fold(merged_df.unionByName(retractions_df)))

    return StreamJob(
        activity.filter(all_not_null("user_id", "activity_ts")).select(
            "user_id", event_ts
        ),
        "append",
        merge_batch,
    )


def cart_outcomes(
    activity: DataFrame,
    transactions: DataFrame,
    lifetime: timedelta = carts.CART_CONVERSION_WINDOW,
) -> StreamJob:
    """Maintain ``CART_OUTCOMES`` with each cart and its earliest purchase so far. Either event may arrive first."""
    event_ts = F.col("transaction_ts")
    cart_stream = carts.get_cart_additions(activity).withColumn(
        "cart_week", week_start("cart_ts")
    )
    candidate_weeks = F.explode(weeks_between(event_ts - lifetime, event_ts))
    purchase_stream = carts.get_eligible_purchases(transactions).withColumn(
        "cart_week", candidate_weeks
    )

    def merge_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        # Materialize to avoid rescanning the activity log for cart additions on every use of the batch. Parquet can
        # skip the other stream's files by pushing down a filter on a boolean flag, but not on a timestamp_ntz column.
        batch_df = materialize(batch_df.withColumn("is_cart", all_not_null("cart_ts")))
        partitions, user_range = txn.search_area(SETTLEMENTS, batch_df, "user_id")
        outcomes_df = txn.read_matching(
            CART_OUTCOMES, batch_df, USER_PRODUCT_KEY, partitions, user_range
        )
        settlements_df = txn.read_matching(
            SETTLEMENTS, batch_df, USER_PRODUCT_KEY, partitions, user_range
        )
        # Run both lookups in one query so they reuse the batch's distinct user-product keys.
        state_df = ensure_materialized(
            outcomes_df.unionByName(settlements_df, allowMissingColumns=True)
        )
        existing_df = state_df.filter(all_not_null("cart_ts"))
        cart_keys_df = existing_df.select(*_CART_KEY).union(
            batch_df.filter("is_cart").select(*_CART_KEY)
        )
        purchases_df = carts.get_eligible_purchases(state_df).union(
            carts.get_eligible_purchases(batch_df.filter("NOT is_cart"))
        )
        txn.append(
            CART_OUTCOMES,
            anti_join_rows(
                carts.cart_outcomes(cart_keys_df, purchases_df, lifetime), existing_df
            ),
        )
        txn.append(SETTLEMENTS, batch_df.filter(all_not_null("transaction_id")))

    return StreamJob(
        cart_stream.unionByName(purchase_stream, allowMissingColumns=True),
        "append",
        merge_batch,
    )


def _first_purchase() -> Column:
    return F.min(
        F.when(all_not_null("purchase_ts"), F.struct("purchase_ts", "transaction_id"))
    )


def _unite(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's activity intervals, which may overlap, into sessions."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "follows_pause", F.col("session_start") > prev_max_end + gap
        )
        .withColumn("visit", F.count_if("follows_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns("interactions"),
        )
    )
