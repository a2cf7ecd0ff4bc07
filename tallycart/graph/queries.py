"""Graph queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycart.graph import browsing, families
from tallycart.sources.tables import activity, transactions


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the browsing graph."""
    return browsing.product_pagerank(activity(spark, data_dir))


def purchase_path_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that viewing each product leads to a purchase, directly or through further views."""
    return browsing.purchase_path_probability(activity(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph."""
    return families.product_families(transactions(spark, data_dir))
