"""Approximate queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycart.operators.catalog import get_latest_products
from tallycart.sinks.tables import publish_table
from tallycart.sketches import audiences, distributions
from tallycart.sketches.similar_users import find_similar_users
from tallycart.sources.tables import activity, catalog_entries, transactions
from tallycart.storage.scratch import new_scratch_path


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per category and week, then estimate weekly and overall distinct users from those sketches."""
    products = get_latest_products(catalog_entries(spark, data_dir))
    sketches = audiences.build_weekly_reach_sketches(
        activity(spark, data_dir), products
    )
    return audiences.estimate_category_reach(
        publish_table(sketches, new_scratch_path(spark, "reach")).rows
    )


def approx_buyer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of buyers shared by each pair of categories."""
    return audiences.estimate_buyer_overlap(transactions(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of transaction revenue per category."""
    return distributions.estimate_revenue_quantiles(transactions(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users and products that account for at least 0.2% of the activity log."""
    return distributions.find_heavy_hitters(activity(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs whose product sets have a Jaccard similarity of at least 0.5."""
    return find_similar_users(activity(spark, data_dir))
