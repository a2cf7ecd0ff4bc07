"""Entry points that run each model on the tables in a data directory. Default cutoffs assume data through April 2024."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycart.models import (
    categories,
    churn,
    demand,
    embeddings,
    propensity,
    recommendations,
    segments,
    value,
)
from tallycart.operators.catalog import get_latest_products
from tallycart.sinks.tables import publish_table
from tallycart.sources.tables import activity, catalog_entries, transactions
from tallycart.storage.scratch import new_scratch_path


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 17)
) -> DataFrame:
    """Recommend the ten products that each user is most likely to interact with next."""
    return recommendations.recommend_products(activity(spark, data_dir), cutoff)


def cart_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Predict the probability that each recent cart converts within a day."""
    return propensity.predict_cart_purchase_propensity(
        activity(spark, data_dir), transactions(spark, data_dir), cutoff
    )


def user_churn_risk(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 3)
) -> DataFrame:
    """Predict each user's risk of being inactive for the next four weeks."""
    return churn.user_churn_risk(activity(spark, data_dir), cutoff)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 3)
) -> DataFrame:
    """Forecast revenue per buyer for the next four weeks."""
    return value.forecast_customer_value(
        transactions(spark, data_dir), activity(spark, data_dir), cutoff
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by engagement, purchases and spending."""
    return segments.segment_users(
        activity(spark, data_dir), transactions(spark, data_dir)
    )


def hourly_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 4, 17)
) -> DataFrame:
    """Forecast hourly purchases per category for the next two weeks."""
    return demand.forecast_hourly_demand(transactions(spark, data_dir), cutoff)


def infer_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its co-viewed products."""
    products = get_latest_products(catalog_entries(spark, data_dir))
    return categories.infer_product_category(activity(spark, data_dir), products)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product embeddings, publish them as a table and return its rows."""
    vectors = embeddings.product_embeddings(activity(spark, data_dir))
    return publish_table(vectors, new_scratch_path(spark, "embeddings")).rows
