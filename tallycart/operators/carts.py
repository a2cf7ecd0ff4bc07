"""Cart abandonment and last-touch attribution.

Activity and transactions are unioned into one timeline per user and product and scanned once instead of being joined.
This avoids a many-to-many join: m views and n purchases of a product by one user produce m + n rows, not m * n.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.clock import duration_in_units
from tallycart.functions.measures import MONEY_TOTAL_TYPE, safe_divide, row_count
from tallycart.operators.facts import (
    ADD_TO_CART,
    BROWSE,
    USER_PRODUCT_KEY,
    get_latest_transactions,
    has_activity_type,
    all_not_null,
    drop_incomplete_events,
)
from tallycart.plans.ordered import (
    LastNonNullBefore,
    WindowScan,
    SumBefore,
    analyse_by_key,
)

CART_CONVERSION_WINDOW = timedelta(hours=24)


def get_cart_additions(activity: DataFrame) -> DataFrame:
    """Return the user, product and ``cart_ts`` of every add-to-cart event, including duplicates."""
    additions = drop_incomplete_events(activity, "activity_ts").filter(
        has_activity_type(ADD_TO_CART)
    )
    return additions.select(*USER_PRODUCT_KEY, F.col("activity_ts").alias("cart_ts"))


def get_eligible_purchases(transactions: DataFrame) -> DataFrame:
    """Return the transaction rows that can be matched to a cart, regardless of revenue or version."""
    return drop_incomplete_events(transactions, "transaction_ts").select(
        *USER_PRODUCT_KEY, "transaction_id", "transaction_ts"
    )


def cart_outcomes(
    carts: DataFrame,
    purchases: DataFrame,
    conversion_window: timedelta = CART_CONVERSION_WINDOW,
) -> DataFrame:
    """Match each distinct cart to the user's first purchase of the product within ``conversion_window``.

    The window starts at ``cart_ts`` and includes both bounds. ``transaction_id`` and ``purchase_ts`` are null if there
    is no match. Timestamp ties are broken by lowest transaction id. One purchase may match several carts.
    """
    current_id = F.col("transaction_id")
    current_ts = F.when(all_not_null("transaction_id"), F.col("instant"))
    next_id = F.coalesce(current_id, "later_id")
    next_ts = F.coalesce(current_ts, "later_ts")
    is_within_window = next_ts <= F.col("instant") + conversion_window

    def match_next_purchase(df: DataFrame, scan: WindowScan) -> DataFrame:
        events_by_ts = df.groupBy(*USER_PRODUCT_KEY, "instant").agg(
            F.bool_or(F.isnull("transaction_id")).alias("has_cart"),
            F.min("transaction_id").alias("transaction_id"),
        )
        descending_order = [F.desc("instant")]
        scanned = scan(
            events_by_ts,
            USER_PRODUCT_KEY,
            descending_order,
            later_id=LastNonNullBefore(current_id),
            later_ts=LastNonNullBefore(current_ts),
        )
        return scanned.filter("has_cart").select(
            *USER_PRODUCT_KEY,
            F.col("instant").alias("cart_ts"),
            F.when(is_within_window, next_id).alias("transaction_id"),
            F.when(is_within_window, next_ts).alias("purchase_ts"),
        )

    timeline = carts.withColumnRenamed("cart_ts", "instant").unionByName(
        purchases.withColumnRenamed("transaction_ts", "instant"),
        allowMissingColumns=True,
    )
    return analyse_by_key(timeline, ["user_id"], match_next_purchase)


def compute_cart_abandonment(
    activity: DataFrame,
    transactions: DataFrame,
    products: DataFrame,
    conversion_window: timedelta = CART_CONVERSION_WINDOW,
) -> DataFrame:
    """Compute each product's cart count, abandoned cart count, abandonment rate and abandoned value at list price.

    A cart is abandoned if no purchase follows within ``conversion_window``. Carts whose window is still open at the
    latest transaction timestamp are excluded. ``abandoned_value`` is null for products missing from the catalog.
    """
    (max_transaction_ts,) = transactions.agg(
        F.max("transaction_ts").cast("string")
    ).first()
    eligible_carts = get_cart_additions(activity).filter(
        F.col("cart_ts")
        <= F.lit(max_transaction_ts).cast("timestamp_ntz") - conversion_window
    )
    return (
        cart_outcomes(
            eligible_carts, get_eligible_purchases(transactions), conversion_window
        )
        .groupBy("product_id")
        .agg(
            row_count("carts"),
            F.count_if(F.isnull("transaction_id")).alias("abandoned"),
        )
        .join(products, "product_id", "left")
        .select(
            "product_id",
            "carts",
            "abandoned",
            safe_divide("abandoned", "carts").alias("abandon_rate"),
            (F.col("abandoned") * F.col("price"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("abandoned_value"),
        )
    )


def last_touch_attribution(transactions: DataFrame, activity: DataFrame) -> DataFrame:
    """Attribute each transaction's latest version to the buyer's last view of the product at or before the purchase.

    ``touches`` counts the distinct log records of views up to the purchase. ``touch_log_id``, ``touch_ts`` and
    ``seconds_to_purchase`` describe the last view and are null if there is none. Timestamp ties are broken by highest
    log id.
    """
    sales = get_latest_transactions(transactions).select(
        *USER_PRODUCT_KEY,
        F.col("transaction_ts").alias("instant"),
        "transaction_id",
        "revenue",
    )
    views = drop_incomplete_events(activity, "activity_ts").filter(
        has_activity_type(BROWSE)
    )
    views = views.select(
        *USER_PRODUCT_KEY, F.col("activity_ts").alias("instant"), "log_id"
    )
    return analyse_by_key(
        views.unionByName(sales, allowMissingColumns=True),
        ["user_id"],
        _attribute_sales,
    )


def _attribute_sales(timeline: DataFrame, scan: WindowScan) -> DataFrame:
    # A log record has at most one distinct row per load day and is counted once, at its earliest timestamp.
    dedup_window = Window.partitionBy(
        *USER_PRODUCT_KEY, "log_id", "transaction_id"
    ).orderBy("instant")
    is_view = all_not_null("log_id")
    timeline = timeline.distinct().withColumn(
        "is_new_view", is_view & (F.row_number().over(dedup_window) == 1)
    )
    # Views have a null transaction id, so they sort before transactions with the same timestamp.
    scanned = scan(
        timeline,
        USER_PRODUCT_KEY,
        ["instant", "transaction_id", "log_id"],
        touches=SumBefore(F.col("is_new_view").cast("int")),
        touch_log_id=LastNonNullBefore(F.col("log_id")),
        touch_ts=LastNonNullBefore(F.when(is_view, F.col("instant"))),
    )
    seconds = duration_in_units(
        F.col("instant") - F.col("touch_ts"), timedelta(seconds=1)
    )
    return scanned.filter(~is_view).select(
        "transaction_id",
        "revenue",
        "touches",
        "touch_log_id",
        "touch_ts",
        seconds.alias("seconds_to_purchase"),
    )
