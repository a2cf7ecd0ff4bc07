"""Shared filtering, null handling and deduplication for the activity and transaction fact tables.

String comparisons are always exact, and a null category is treated as an empty string. Duplicate rows are counted
separately unless an analysis states otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The activity_type values used by the analyses.
BROWSE = "Browse"
ADD_TO_CART = "AddToCart"
PURCHASE = "Purchase"

USER_PRODUCT_KEY = ("user_id", "product_id")


def has_activity_type(*activity_types: str) -> Column:
    """Return a predicate that matches any of the given activity types."""
    return F.col("activity_type").isin(*activity_types)


def all_not_null(*columns: str) -> Column:
    """Return a predicate requiring all columns to be non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    first, *rest = columns
    return F.isnotnull(first) & all_not_null(*rest) if rest else F.isnotnull(first)


def fill_missing_category(df: DataFrame) -> DataFrame:
    """Replace null categories with an empty string."""
    return df.withColumn("category", F.coalesce("category", F.lit("")))


def drop_null_revenue(transactions: DataFrame) -> DataFrame:
    """Drop transactions with null revenue and fill null categories. Refunds are kept."""
    return fill_missing_category(transactions.filter(all_not_null("revenue")))


def drop_null_timestamps(transactions: DataFrame) -> DataFrame:
    """Drop transactions with a null timestamp and fill null categories."""
    return fill_missing_category(transactions.filter(all_not_null("transaction_ts")))


def drop_incomplete_events(df: DataFrame, timestamp_col: str) -> DataFrame:
    """Drop activity or transaction rows with a null user id, product id or timestamp."""
    return df.filter(all_not_null(*USER_PRODUCT_KEY, timestamp_col))


def get_latest_transactions(transactions: DataFrame, **overrides: Column) -> DataFrame:
    """Deduplicate transactions by id, keeping the version with the latest ``load_day``.

    Rows with the same id and load day are assumed to be identical. ``overrides`` maps column names to aggregate
    expressions to use instead of the latest value.
    """
    default_aggs = {
        name: F.max_by(name, "load_day")
        for name in transactions.columns
        if name != "transaction_id"
    }
    agg_exprs = [expr.alias(name) for name, expr in (default_aggs | overrides).items()]
    return transactions.groupBy("transaction_id").agg(*agg_exprs)
