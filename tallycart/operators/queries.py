"""Query entry points over the tables in a data directory. See the underlying operators for the full business rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycart.operators import (
    audits,
    baskets,
    bundles,
    carts,
    catalog,
    conversion,
    customers,
    engagement,
    navigation,
    peak_hours,
    retention,
    revenue,
    scorecard,
    sessions,
    trends,
)
from tallycart.sources.tables import activity, catalog_entries, transactions


def user_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interactions for every user. The engagement ranking is derived from these counts."""
    return engagement.count_user_activity(activity(spark, data_dir))


def top_engaged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most interactions."""
    return engagement.top_engaged_users(activity(spark, data_dir))


def top_engagement_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten distinct interaction counts, with one representative user per count."""
    return engagement.top_distinct_engagement_counts(activity(spark, data_dir))


def top_users_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most engaged users in each catalog category."""
    return engagement.top_users_per_category(
        activity(spark, data_dir), latest_products(spark, data_dir)
    )


def weekly_engagement_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten most engaged users with their rank in the previous week."""
    return engagement.weekly_engagement_leaders(activity(spark, data_dir))


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of interactions per user, with cumulative shares starting from the most active users."""
    return engagement.compute_engagement_distribution(activity(spark, data_dir))


def user_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's peak event count in a 60-second window, to help detect bots in the engagement ranking."""
    return engagement.user_peak_rates(activity(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate interactions, purchases and revenue by product."""
    return conversion.product_funnel(
        activity(spark, data_dir), transactions(spark, data_dir)
    )


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and revenue for each category."""
    return conversion.compute_category_conversion(
        activity(spark, data_dir), transactions(spark, data_dir)
    )


def daily_category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's daily and trailing 7-day conversion rates."""
    return conversion.compute_daily_category_conversion(
        activity(spark, data_dir), transactions(spark, data_dir)
    )


def category_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user-product pairs that reach each funnel step (browse, cart, purchase) per category."""
    return conversion.category_step_funnel(
        activity(spark, data_dir),
        transactions(spark, data_dir),
        latest_products(spark, data_dir),
    )


def category_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases by category and hour of day. Peak hours are derived from these counts."""
    return peak_hours.count_purchases_by_category_hour(transactions(spark, data_dir))


def peak_purchase_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour of day with the most purchases for each category."""
    return peak_hours.find_peak_purchase_hour(transactions(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's purchase count and revenue for all 168 hours of the week."""
    return peak_hours.build_weekday_hour_heatmap(transactions(spark, data_dir))


def latest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest catalog entry for each product."""
    return catalog.get_latest_products(catalog_entries(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and average revenue for every product sold."""
    return revenue.aggregate_product_revenue(transactions(spark, data_dir))


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each catalog product's revenue with its name, category and list price."""
    return revenue.enrich_products(
        product_revenue(spark, data_dir), latest_products(spark, data_dir)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each category."""
    return revenue.top_products_per_category(
        transactions(spark, data_dir), latest_products(spark, data_dir)
    )


def top_products_by_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top three products by average revenue per purchase, regardless of sales volume."""
    return revenue.top_products_by_avg_revenue(
        transactions(spark, data_dir), latest_products(spark, data_dir)
    )


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue for each category and month."""
    return revenue.monthly_top_products(
        transactions(spark, data_dir), latest_products(spark, data_dir)
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, units and buyers by category and month, with all subtotals."""
    return revenue.compute_revenue_subtotals(transactions(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share."""
    return revenue.assign_abc_classes(transactions(spark, data_dir))


def category_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each category's conversion rate, revenue, peak hour and top product."""
    return scorecard.build_category_scorecard(
        activity(spark, data_dir),
        transactions(spark, data_dir),
        latest_products(spark, data_dir),
    )


def load_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, late-arriving rows and duplicate ids per daily load, as a quality check before reporting."""
    return audits.profile_load_quality(
        activity(spark, data_dir), transactions(spark, data_dir)
    )


def catalog_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that reports drop or misclassify: not in the catalog, unsold, or sold under conflicting categories."""
    return audits.audit_catalog_coverage(
        activity(spark, data_dir),
        transactions(spark, data_dir),
        latest_products(spark, data_dir),
    )


def purchase_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile purchase events in the activity log against recorded transactions."""
    return audits.reconcile_purchase_log(
        activity(spark, data_dir), transactions(spark, data_dir)
    )


def list_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each transaction's revenue with the list price as of its date to identify discounts and overcharges."""
    return audits.compute_list_price_gap(
        transactions(spark, data_dir), catalog_entries(spark, data_dir)
    )


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions above ten times their product's median revenue, which could distort the product ranking."""
    return audits.find_revenue_outliers(transactions(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's engagement, spending, top category and peak purchase hour."""
    return customers.user_profiles(
        activity(spark, data_dir), transactions(spark, data_dir)
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, relative to all other buyers."""
    return customers.compute_rfm_scores(transactions(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat buyer counts and days between purchases for each category."""
    return customers.compute_repeat_purchase_gaps(transactions(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of new users and of daily, 7-day and 28-day active users."""
    return retention.count_rolling_active_users(activity(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and buyer counts for each weekly cohort of new users."""
    return retention.compute_weekly_cohort_retention(
        activity(spark, data_dir), transactions(spark, data_dir)
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user activity at inactivity gaps of more than 30 minutes and summarize each session."""
    return sessions.user_sessions(activity(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's cart abandonment rate and abandoned value, using a 24-hour conversion window."""
    return carts.compute_cart_abandonment(
        activity(spark, data_dir),
        transactions(spark, data_dir),
        latest_products(spark, data_dir),
    )


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each transaction to the buyer's last preceding view of the product and compute the time to purchase."""
    return carts.last_touch_attribution(
        transactions(spark, data_dir), activity(spark, data_dir)
    )


def next_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three next-viewed products for each product."""
    return navigation.next_viewed_products(activity(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs purchased by the same user on the same day, with confidence and lift."""
    return baskets.find_frequent_pairs(transactions(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of any size with a minimum support of three baskets, as candidates for bundles."""
    return bundles.find_frequent_itemsets(transactions(spark, data_dir))


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's month-over-month revenue change into volume, price, and new or lost product effects."""
    return trends.build_revenue_change_bridge(transactions(spark, data_dir))


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a product's engagement, sales and conversion before and after each list price change."""
    return trends.compute_price_change_impact(
        catalog_entries(spark, data_dir),
        activity(spark, data_dir),
        transactions(spark, data_dir),
    )


def sales_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a category's sales are far above or below its baseline for that weekday."""
    return trends.detect_sales_anomalies(transactions(spark, data_dir))
