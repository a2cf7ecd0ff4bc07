"""Conversion rates and funnels by product and category.

An interaction is any activity row, and a purchase is a transaction row with non-null revenue, regardless of quantity.
The activity log has no category column, so each product and all its interactions are assigned to the maximum category
value among its purchases, or to the empty category if it has none. Rows with a null product id form a single group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.measures import (
    sum_revenue,
    safe_divide,
    row_count,
    sum_columns,
)
from tallycart.operators.facts import (
    ADD_TO_CART,
    BROWSE,
    USER_PRODUCT_KEY,
    fill_missing_category,
    has_activity_type,
    all_not_null,
    drop_null_revenue,
    drop_null_timestamps,
    drop_incomplete_events,
)
from tallycart.plans.ordered import LastNonNullBefore, WindowScan, analyse_by_key


def build_funnel_events(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Union interactions and purchases, in batch or streaming mode. ``revenue`` is non-null only for purchases."""
    interactions = activity.select("product_id", F.lit("").alias("category"))
    return interactions.unionByName(
        drop_null_revenue(transactions).select("product_id", "category", "revenue"),
        allowMissingColumns=True,
    )


def aggregate_funnel(events: DataFrame) -> DataFrame:
    """Aggregate interactions, purchases and revenue by product and the category recorded on each event.

    Both event types go through a single hash aggregation, so a hot product key shuffles only one row per task and no
    join is needed.
    """
    return events.groupBy("product_id", "category").agg(
        F.count_if(F.isnull("revenue")).alias("interactions"),
        F.count("revenue").alias("purchases"),
        sum_revenue(),
    )


def funnel_from_tallies(tallies: DataFrame) -> DataFrame:
    """Roll up funnel aggregates to one row per product, assigned to its maximum category value."""
    return tallies.groupBy("product_id").agg(
        F.max("category").alias("category"),
        *sum_columns("interactions", "purchases"),
        sum_revenue("total_revenue"),
    )


def conversion_from_funnel(funnel: DataFrame) -> DataFrame:
    """Roll up the product funnel by category. The rate is a ratio of sums, may exceed 1, and is 0 without interactions."""
    return funnel.groupBy("category").agg(
        *sum_columns("interactions", "purchases"),
        safe_divide(F.sum("purchases"), F.sum("interactions")).alias("conversion_rate"),
        sum_revenue("total_revenue"),
    )


def product_funnel(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate interactions, purchases and revenue for every product that appears in either table."""
    return funnel_from_tallies(
        aggregate_funnel(build_funnel_events(activity, transactions))
    )


def compute_category_conversion(
    activity: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the conversion rate (purchases per interaction) and revenue for each category."""
    return conversion_from_funnel(product_funnel(activity, transactions))


def compute_daily_category_conversion(
    activity: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute each category's daily ``conversion_rate`` and its ``rate_7d`` over the seven calendar days ending that day.

    Rows with a null timestamp are excluded. A product is assigned to the same category on all dates.
    """

    def count_by_product_day(
        df: DataFrame, timestamp_col: str, count_col: str
    ) -> DataFrame:
        return (
            df.filter(all_not_null(timestamp_col))
            .groupBy("product_id", F.to_date(timestamp_col).alias("report_date"))
            .agg(row_count(count_col))
        )

    sales = drop_null_timestamps(drop_null_revenue(transactions))
    product_counts = count_by_product_day(
        activity, "activity_ts", "interactions"
    ).unionByName(
        count_by_product_day(sales, "transaction_ts", "purchases"),
        allowMissingColumns=True,
    )
    product_categories = sales.select(
        F.col("product_id").alias("sold_id"), "category"
    ).distinct()
    category_lookup = product_categories.groupBy("sold_id").agg(
        F.max("category").alias("category")
    )
    # For each calendar day, the join gets at most two rows per product and the window gets one row per category.
    daily_counts = (
        fill_missing_category(
            product_counts.join(
                category_lookup,
                F.col("product_id").eqNullSafe(F.col("sold_id")),
                "left",
            )
        )
        .groupBy("category", "report_date")
        .agg(*sum_columns("interactions", "purchases"))
    )
    window_7d = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.select(
        *daily_counts.columns,
        safe_divide("purchases", "interactions").alias("conversion_rate"),
        safe_divide(
            F.sum("purchases").over(window_7d), F.sum("interactions").over(window_7d)
        ).alias("rate_7d"),
    )


def category_step_funnel(
    activity: DataFrame, transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the user-product pairs that reach each funnel step (``browsed``, ``carted``, ``bought``) per catalog category.

    Each step must occur at or after the earliest valid occurrence of the previous step, with no time limit.
    ``cart_rate`` and ``buy_rate`` are the browse-to-cart and cart-to-purchase conversion rates.
    """
    steps = drop_incomplete_events(activity, "activity_ts").filter(
        has_activity_type(BROWSE, ADD_TO_CART)
    )
    steps = steps.select(
        *USER_PRODUCT_KEY,
        F.when(has_activity_type(BROWSE), F.col("activity_ts")).alias("browse_ts"),
        F.when(has_activity_type(ADD_TO_CART), F.col("activity_ts")).alias("cart_ts"),
    )
    sales = drop_incomplete_events(transactions, "transaction_ts").select(
        *USER_PRODUCT_KEY, "transaction_ts"
    )
    product_counts = (
        analyse_by_key(
            steps.unionByName(sales, allowMissingColumns=True),
            ["user_id"],
            _summarize_browsed_pairs,
        )
        .groupBy("product_id")
        .agg(
            row_count("browsed"),
            F.count("first_cart").alias("carted"),
            F.count_if(F.col("last_sale") >= F.col("first_cart")).alias("bought"),
        )
    )
    return (
        fill_missing_category(product_counts.join(products, "product_id", "left"))
        .groupBy("category")
        .agg(*sum_columns("browsed", "carted", "bought"))
        .withColumns(
            {
                "cart_rate": safe_divide("carted", "browsed"),
                "buy_rate": safe_divide("bought", "carted"),
            }
        )
    )


def _summarize_browsed_pairs(steps: DataFrame, scan: WindowScan) -> DataFrame:
    """Return ``first_cart`` (at or after the first view) and ``last_sale`` for each browsed user-product pair."""
    # A pair's views and sales aggregate into a single row with a null cart_ts, which sorts before its cart rows.
    aggregated_steps = steps.groupBy(*USER_PRODUCT_KEY, "cart_ts").agg(
        F.min("browse_ts").alias("browse_ts"),
        F.max("transaction_ts").alias("transaction_ts"),
    )
    return (
        scan(
            aggregated_steps,
            USER_PRODUCT_KEY,
            ["cart_ts"],
            first_view=LastNonNullBefore(F.col("browse_ts")),
        )
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            F.bool_or(all_not_null("browse_ts")).alias("was_browsed"),
            F.min(
                F.when(F.col("cart_ts") >= F.col("first_view"), F.col("cart_ts"))
            ).alias("first_cart"),
            F.max("transaction_ts").alias("last_sale"),
        )
        .filter("was_browsed")
    )
