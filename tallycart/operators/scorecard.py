"""A scorecard that combines the per-category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.operators.conversion import compute_category_conversion
from tallycart.operators.peak_hours import find_peak_purchase_hour
from tallycart.operators.revenue import top_products_per_category


def build_category_scorecard(
    activity: DataFrame, transactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the conversion rate, revenue, peak hour and top product of each category.

    Each report uses its own definition of category: conversion uses the category a product was sold under, peak hour
    uses the transaction's category, and top product uses the catalog category. If a category is missing from a report,
    that report's columns are null.
    """
    conversion = compute_category_conversion(activity, transactions).select(
        "category", "conversion_rate", "total_revenue"
    )
    peak_hours = find_peak_purchase_hour(transactions).select("category", "peak_hour")
    top_products = top_products_per_category(transactions, products, k=1).select(
        "category",
        F.col("product_id").alias("top_product_id"),
        F.col("total_revenue").alias("top_product_revenue"),
    )
    return conversion.join(peak_hours, "category", "full").join(
        top_products, "category", "full"
    )
