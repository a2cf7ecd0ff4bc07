"""Product revenue aggregations and rankings.

A purchase is a transaction row with non-null revenue, and refunds count as negative revenue. Monetary amounts are
summed as exact decimals, so totals do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.clock import month_start
from tallycart.functions.measures import (
    sum_revenue,
    safe_divide,
    row_count,
    sum_columns,
)
from tallycart.operators.facts import drop_null_revenue, drop_null_timestamps
from tallycart.plans.ordered import SumBefore, scan_in_slices
from tallycart.plans.ranking import top_k_per_group

TOP_PRODUCTS = 3

# Aggregation levels of the revenue subtotals, indexed by grouping id.
GRAINS = ("category_month", "category", "month", "total")


def with_avg_revenue(totals: DataFrame) -> DataFrame:
    """Add ``avg_revenue``, the mean revenue per purchase."""
    return totals.withColumn("avg_revenue", safe_divide("total_revenue", "purchases"))


def aggregate_product_revenue(transactions: DataFrame) -> DataFrame:
    """Compute purchase count, total revenue and average revenue per product. Null product ids form one group."""
    return with_avg_revenue(
        drop_null_revenue(transactions)
        .groupBy("product_id")
        .agg(row_count("purchases"), sum_revenue())
    )


def enrich_products(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add the catalog name, category and list price to product totals, dropping unsold and unlisted products.

    Both sides have one row per product, so a best seller does not skew the join.
    """
    return totals.join(products, "product_id").select(
        "product_id", "product_name", "category", "price", "total_revenue"
    )


def rank_products(
    totals: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Rank product totals by revenue and keep the top ``k`` per catalog category, breaking ties by lowest id."""
    enriched = enrich_products(totals, products)
    return top_k_per_group(
        enriched, ["category"], "total_revenue", "product_id", k, "revenue_rank"
    ).select(
        "category",
        "revenue_rank",
        "product_id",
        "product_name",
        "total_revenue",
        "price",
    )


def top_products_per_category(
    transactions: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``k`` products by total revenue per catalog category."""
    return rank_products(aggregate_product_revenue(transactions), products, k)


def top_products_by_avg_revenue(
    transactions: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``k`` products by revenue per purchase in each catalog category, breaking ties by lowest id."""
    # Whole cents are exactly representable as doubles, so equal averages compare equal.
    mean_cents = safe_divide(100 * F.col("total_revenue"), "purchases")
    enriched = (
        aggregate_product_revenue(transactions)
        .withColumn("mean_cents", mean_cents)
        .join(products, "product_id")
    )
    return top_k_per_group(
        enriched, ["category"], "mean_cents", "product_id", k, "average_rank"
    ).select(
        "category",
        "average_rank",
        "product_id",
        "product_name",
        "purchases",
        "avg_revenue",
    )


def monthly_top_products(
    transactions: DataFrame, products: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top ``k`` products by revenue per month and catalog category.

    ``previous_revenue`` is the product's revenue in the previous calendar month, or null if it had no sales then.
    """
    monthly = (
        _with_month_start(transactions)
        .groupBy("product_id", "month_start")
        .agg(sum_revenue())
    )
    month_index = 12 * F.year("month_start") + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("product_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    enriched = monthly.withColumn(
        "previous_revenue", F.max("total_revenue").over(prev_month_window)
    ).join(products.select("product_id", "category"), "product_id")
    ranked = top_k_per_group(
        enriched,
        ["month_start", "category"],
        "total_revenue",
        "product_id",
        k,
        "revenue_rank",
    )
    return ranked.select(
        "month_start",
        "category",
        "revenue_rank",
        "product_id",
        "total_revenue",
        "previous_revenue",
    )


def compute_revenue_subtotals(transactions: DataFrame) -> DataFrame:
    """Compute purchases, units, exact distinct buyers and revenue over a cube of category and month.

    The result includes both subtotals and the grand total. ``grain`` identifies each row's aggregation level, and
    rolled-up dimensions are null.
    """
    # Pre-aggregate per buyer so that the cube's 4x row expansion is not applied to the raw rows.
    per_buyer = (
        _with_month_start(transactions)
        .groupBy("category", "month_start", "user_id")
        .agg(
            row_count("purchases"),
            F.sum("quantity").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    grain = F.lit(list(GRAINS))[F.grouping_id().cast("int")].alias("grain")
    return (
        per_buyer.cube("category", "month_start")
        .agg(
            grain,
            *sum_columns("purchases", "units"),
            F.count_distinct("user_id").alias("buyers"),
            sum_revenue(),
        )
        .select(
            "grain",
            "category",
            "month_start",
            "purchases",
            "units",
            "buyers",
            "total_revenue",
        )
    )


def assign_abc_classes(
    transactions: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products with positive revenue and add their cumulative revenue share and ``abc_class``.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of revenue, in class B if
    they account for less than ``b_percent``, and in class C otherwise.
    """
    totals = aggregate_product_revenue(transactions).filter(
        "product_id IS NOT NULL AND total_revenue > 0"
    )
    ranked = scan_in_slices(
        totals.select("product_id", "total_revenue"),
        [],
        [F.desc("total_revenue"), "product_id"],
        better_products=SumBefore(F.lit(1)),
        better_revenue=SumBefore(F.col("total_revenue")),
    )
    prior = F.col("better_revenue")
    total = F.col("grand_total")
    abc_class = (
        F.when(100 * prior < a_percent * total, "A")
        .when(100 * prior < b_percent * total, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "grand_total", ranked.agg(F.sum("total_revenue")).scalar()
    ).select(
        "product_id",
        "total_revenue",
        (F.col("better_products") + 1).alias("revenue_rank"),
        safe_divide(prior + F.col("total_revenue"), total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _with_month_start(transactions: DataFrame) -> DataFrame:
    return drop_null_timestamps(drop_null_revenue(transactions)).withColumn(
        "month_start", month_start("transaction_ts")
    )
