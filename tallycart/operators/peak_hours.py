"""Hourly purchase counts and peak hours.

Every transaction row with a non-null timestamp counts as a purchase. Hours are wall-clock, aggregated across all dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import (
    argmax_by,
    sum_revenue,
    coalesce_zero,
    row_count,
)
from tallycart.operators.facts import drop_null_timestamps

HOURS_PER_WEEK = 7 * 24


def count_purchases_by_hour(transactions: DataFrame, group_col: str) -> DataFrame:
    """Count purchases by ``group_col`` and ``hour_of_day``. Hours with no purchases are omitted."""
    return (
        drop_null_timestamps(transactions)
        .groupBy(group_col, F.hour("transaction_ts").alias("hour_of_day"))
        .agg(row_count("purchases"))
    )


def select_peak_hour(hourly_counts: DataFrame, group_col: str) -> DataFrame:
    """Return each group's ``peak_hour`` and its purchase count. Ties are broken by earliest hour."""
    return hourly_counts.groupBy(group_col).agg(
        argmax_by("hour_of_day", "purchases").alias("peak_hour"),
        F.max("purchases").alias("purchases"),
    )


def count_purchases_by_category_hour(transactions: DataFrame) -> DataFrame:
    """Count purchases by category and hour of day."""
    return count_purchases_by_hour(transactions, "category")


def find_peak_purchase_hour(transactions: DataFrame) -> DataFrame:
    """Return each category's peak hour of day and its purchase count."""
    return select_peak_hour(count_purchases_by_category_hour(transactions), "category")


def build_weekday_hour_heatmap(transactions: DataFrame) -> DataFrame:
    """Compute each category's purchase count, revenue and purchase share for all 168 hours of the week.

    Hours with no purchases are zero-filled. ``weekday_no`` runs from 1 for Monday to 7 for Sunday.
    """
    hour_of_week = 24 * F.weekday("transaction_ts") + F.hour("transaction_ts")
    sales_by_category = (
        drop_null_timestamps(transactions)
        .groupBy("category", hour_of_week.alias("cell"))
        .agg(F.struct(row_count("purchases"), sum_revenue()).alias("sales"))
        .groupBy("category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "sales"))).alias("week"),
            F.sum("sales.purchases").alias("week_purchases"),
        )
    )
    hour_index = F.col("cell")
    hourly_sales = F.col("week")[hour_index]
    return sales_by_category.withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    ).select(
        "category",
        (F.floor(hour_index / 24) + 1).cast("int").alias("weekday_no"),
        (hour_index % 24).alias("hour_of_day"),
        coalesce_zero(hourly_sales["purchases"]).alias("purchases"),
        coalesce_zero(hourly_sales["total_revenue"]).alias("total_revenue"),
        (coalesce_zero(hourly_sales["purchases"]) / F.col("week_purchases")).alias(
            "purchase_share"
        ),
    )
