"""Queries that rebuild the streaming output tables by replaying a data directory through the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallycart.operators.catalog import get_latest_products
from tallycart.sources import tables
from tallycart.storage.scratch import new_scratch_path
from tallycart.storage.store import Snapshot
from tallycart.streaming import ingest, journeys, reports, trending
from tallycart.streaming.job import StreamJob
from tallycart.streaming.replay import Feed, FileFeed, TableFeed, replay


def stream_transaction_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files as they arrive and return a per-file ingestion summary."""
    file_feed = FileFeed(
        tables.read_line_archive(spark, data_dir, tables.TRANSACTION_LINES)
    )
    return ingest.summarize_ingestion(
        _replay(spark, ingest.transaction_file_ingest, file_feed)
    )


def stream_activity_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated activity records."""
    activity = TableFeed(tables.activity(spark, data_dir))
    return _replay(spark, ingest.activity_dedup, activity).read(ingest.ACTIVITY_RECORDS)


def stream_top_engaged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by interaction count."""
    return _replay(
        spark, reports.top_engaged_users, _activity_feed(spark, data_dir, "user_id")
    ).read(reports.TOP_USERS)


def stream_category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate and revenue per category."""
    activity = _activity_feed(spark, data_dir, "product_id")
    transactions = _transaction_feed(
        spark, data_dir, "product_id", "category", "revenue"
    )
    return _replay(spark, reports.category_conversion, activity, transactions).read(
        reports.CONVERSION
    )


def stream_peak_purchase_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak purchase hour per category."""
    transactions = _transaction_feed(spark, data_dir, "category", "transaction_ts")
    return _replay(spark, reports.peak_purchase_hour, transactions).read(
        reports.PEAK_HOURS
    )


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each category."""
    job = partial(
        reports.top_products,
        products=get_latest_products(tables.catalog_entries(spark, data_dir)),
    )
    transactions = _transaction_feed(
        spark, data_dir, "product_id", "category", "revenue"
    )
    return _replay(spark, job, transactions).read(reports.TOP_PRODUCTS)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases, units and revenue per category and hour, including all late transactions."""
    transactions = _transaction_feed(
        spark, data_dir, "category", "quantity", "revenue", "transaction_ts"
    )
    return _replay(spark, reports.hourly_revenue, transactions).read(
        reports.HOURLY_REVENUE
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by interaction count in each 24-hour sliding window."""
    activity = _activity_feed(spark, data_dir, "product_id", "activity_ts")
    return _replay(spark, trending.trending_products, activity).read(
        trending.TRENDING_PRODUCTS
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions, extended and merged as late activity arrives."""
    activity = _activity_feed(
        spark, data_dir, "user_id", "activity_type", "activity_ts"
    )
    return _replay(spark, journeys.user_sessions, activity).read(journeys.SESSIONS)


def stream_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart with the first purchase that followed within a day, if any."""
    activity = _activity_feed(
        spark, data_dir, "user_id", "product_id", "activity_type", "activity_ts"
    )
    transactions = _transaction_feed(
        spark, data_dir, "transaction_id", "user_id", "product_id", "transaction_ts"
    )
    return _replay(spark, journeys.cart_outcomes, activity, transactions).read(
        journeys.CART_OUTCOMES
    )


def _activity_feed(spark: SparkSession, data_dir: str, *columns: str) -> TableFeed:
    return TableFeed(tables.activity(spark, data_dir).select(*columns, "load_day"))


def _transaction_feed(spark: SparkSession, data_dir: str, *columns: str) -> TableFeed:
    return TableFeed(tables.transactions(spark, data_dir).select(*columns, "load_day"))


def _replay(
    spark: SparkSession, job: Callable[..., StreamJob], *feeds: Feed
) -> Snapshot:
    return replay(job, feeds, new_scratch_path(spark, "replay"))
