"""Active user counts and cohort retention.

Activity is first reduced to one row per user and day or week, so the date range bounds every window partition's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.clock import week_start
from tallycart.functions.measures import safe_divide, row_count
from tallycart.operators.facts import all_not_null

ACTIVE_WINDOW_DAYS = (1, 7, 28)


def count_rolling_active_users(activity: DataFrame) -> DataFrame:
    """Compute exact counts of new users and of trailing 1-, 7- and 28-day active users for each date with activity.

    Each user is counted once per date, from their most recent active day, so an active day covers the dates until the
    user's next one. Rows with the same day and coverage length are pre-aggregated before being exploded to those dates.
    """
    user_days = (
        activity.filter(all_not_null("user_id", "activity_ts"))
        .select("user_id", F.to_date("activity_ts").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    coverage_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"),
        F.lit(max(ACTIVE_WINDOW_DAYS)),
    )
    days_since_active = F.col("age")

    def sum_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("users")).otherwise(0))

    return (
        user_days.withColumns(
            {"reach": coverage_days, "is_new": F.lag("day").over(user_window).isNull()}
        )
        .groupBy("day", "reach", "is_new")
        .agg(row_count("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .groupBy(F.date_add("day", days_since_active).alias("activity_date"))
        .agg(
            sum_users_if(F.col("is_new") & (days_since_active == 0)).alias("new_users"),
            *(
                sum_users_if(days_since_active < window_days).alias(
                    f"users_{window_days}d"
                )
                for window_days in ACTIVE_WINDOW_DAYS
            ),
        )
        .filter("users_1d > 0")
    )


def compute_weekly_cohort_retention(
    activity: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Group users into cohorts by first active week and count each cohort's weekly active users and buyers.

    Weeks start on Monday, and ``week_no`` is 0 for the cohort week. ``retention`` is the active share of the cohort.
    Buyers without activity have no cohort, and purchases before a user's first active week are excluded.
    """

    def to_weekly_events(df: DataFrame, timestamp_col: str, is_sale: bool) -> DataFrame:
        valid_events = df.filter(all_not_null("user_id", timestamp_col))
        return valid_events.select(
            "user_id",
            week_start(timestamp_col).alias("week"),
            F.lit(is_sale).alias("is_sale"),
        )

    user_weeks = (
        to_weekly_events(activity, "activity_ts", is_sale=False)
        .union(to_weekly_events(transactions, "transaction_ts", is_sale=True))
        .groupBy("user_id", "week")
        .agg(
            F.bool_or(~F.col("is_sale")).alias("visited"),
            F.bool_or("is_sale").alias("bought"),
        )
    )
    first_active_week = F.min(F.when(F.col("visited"), F.col("week"))).over(
        Window.partitionBy("user_id")
    )
    cohorts = (
        user_weeks.withColumn("cohort_week", first_active_week)
        .filter("week >= cohort_week")
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            F.count_if("visited").alias("active_users"),
            F.count_if("bought").alias("buyers"),
        )
    )
    # Every member is active in week 0, so the largest weekly count is the cohort's size.
    return cohorts.select(
        "cohort_week",
        "week_no",
        F.max("active_users")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_size"),
        "active_users",
        "buyers",
    ).withColumn("retention", safe_divide("active_users", "cohort_size"))
