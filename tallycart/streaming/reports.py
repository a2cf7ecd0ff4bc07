"""Streaming reports over running aggregates. They share their logic with the batch analyses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.clock import hour_start, month_start
from tallycart.functions.measures import sum_revenue, coalesce_zero, row_count
from tallycart.operators import conversion, engagement, peak_hours, revenue
from tallycart.operators.facts import (
    all_not_null,
    drop_null_revenue,
    drop_null_timestamps,
)
from tallycart.plans.joins import ensure_materialized
from tallycart.storage.scratch import materialize
from tallycart.storage.store import StoreTransaction, Table
from tallycart.streaming.job import StreamJob

TOP_USERS = Table("top_users", "user_rank int, user_id bigint, interactions bigint")
CONVERSION = Table(
    "conversion",
    "category string, interactions bigint, purchases bigint, conversion_rate double, total_revenue decimal(38,2)",
)
PRODUCT_FUNNEL = Table(
    "product_funnel",
    "product_id bigint, category string, interactions bigint, purchases bigint, total_revenue decimal(38,2)",
    fold=conversion.funnel_from_tallies,
)
PEAK_HOURS = Table("peak_hours", "category string, peak_hour int, purchases bigint")
TOP_PRODUCTS = Table(
    "top_products",
    "category string, revenue_rank int, product_id bigint, product_name string, total_revenue decimal(38,2), "
    "price decimal(18,2)",
)
PRODUCT_CATALOG = Table(
    "listings",
    "product_id bigint, product_name string, category string, price decimal(18,2)",
)
PRODUCT_REVENUE = Table(
    "product_earnings",
    "product_id bigint, total_revenue decimal(38,2)",
    fold=lambda df: df.groupBy("product_id").agg(sum_revenue("total_revenue")),
)
HOURLY_REVENUE = Table(
    "hourly_revenue",
    "hour_start timestamp_ntz, category string, purchases bigint, units bigint, total_revenue decimal(38,2)",
    partition=lambda: month_start("hour_start"),
    summary=True,
)


def top_engaged_users(activity: DataFrame, k: int = engagement.TOP_USERS) -> StreamJob:
    """Maintain ``TOP_USERS``. Counts never decrease, so only the previous top ``k`` and updated users need ranking."""

    def merge_batch(txn: StoreTransaction, updates_df: DataFrame) -> None:
        counts_df = txn.read(TOP_USERS).unionByName(
            engagement.rank_users(updates_df, k)
        )
        candidates_df = counts_df.groupBy("user_id").agg(
            F.max("interactions").alias("interactions")
        )
        txn.replace(TOP_USERS, engagement.rank_users(candidates_df, k))

    return StreamJob(engagement.count_user_activity(activity), "update", merge_batch)


def category_conversion(activity: DataFrame, transactions: DataFrame) -> StreamJob:
    """Maintain ``CONVERSION`` incrementally.

    For each product in the batch, retract its old totals from the category aggregates and add its new ones. If a
    product changes category, its totals move with it. Products outside the batch are not recomputed.
    """

    def merge_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        deltas_df = materialize(
            conversion.funnel_from_tallies(conversion.aggregate_funnel(batch_df))
        )
        existing_df = ensure_materialized(
            txn.read_matching(PRODUCT_FUNNEL, deltas_df, ["product_id"])
        )
        merged_df = conversion.funnel_from_tallies(existing_df.unionByName(deltas_df))
        retractions_df = existing_df.withColumns(
            {c: -F.col(c) for c in ("interactions", "purchases", "total_revenue")}
        )
        combined_df = txn.read(CONVERSION).unionByName(
            retractions_df.unionByName(merged_df), allowMissingColumns=True
        )
        txn.replace(
            CONVERSION,
            conversion.conversion_from_funnel(combined_df).filter(
                "interactions + purchases > 0"
            ),
        )
        txn.append(PRODUCT_FUNNEL, deltas_df)

    return StreamJob(
        conversion.build_funnel_events(activity, transactions), "append", merge_batch
    )


def peak_purchase_hour(transactions: DataFrame) -> StreamJob:
    """Maintain ``PEAK_HOURS`` from 24 hourly counters per category."""

    def merge_batch(txn: StoreTransaction, counts_df: DataFrame) -> None:
        txn.replace(PEAK_HOURS, peak_hours.select_peak_hour(counts_df, "category"))

    return StreamJob(
        peak_hours.count_purchases_by_category_hour(transactions),
        "complete",
        merge_batch,
    )


def top_products(
    transactions: DataFrame, products: DataFrame, k: int = revenue.TOP_PRODUCTS
) -> StreamJob:
    """Maintain ``TOP_PRODUCTS`` using a snapshot of ``products`` taken at the store's first batch.

    The previous top ``k`` are ranked together with the batch's products. An unchanged product can move up only when
    refunds reduce a top product's revenue, in which case that category is fully re-ranked.
    """

    def merge_batch(txn: StoreTransaction, batch_df: DataFrame) -> None:
        if not txn.paths(PRODUCT_CATALOG):
            txn.append(PRODUCT_CATALOG, products)
        deltas_df = materialize(batch_df.groupBy("product_id").agg(sum_revenue()))
        top_k_df = txn.read(TOP_PRODUCTS)
        decreased_df = top_k_df.join(
            deltas_df.filter("total_revenue < 0"), "product_id", "left_semi"
        )
        category_products_df = txn.read(PRODUCT_CATALOG).join(
            decreased_df, "category", "left_semi"
        )
        id_dfs = (
            df.select("product_id")
            for df in (deltas_df, top_k_df, category_products_df)
        )
        candidates_df = materialize(reduce(DataFrame.union, id_dfs))
        txn.append(PRODUCT_REVENUE, deltas_df)
        totals_df = txn.read_matching(PRODUCT_REVENUE, candidates_df, ["product_id"])
        catalog_df = txn.read(PRODUCT_CATALOG).join(
            candidates_df, "product_id", "left_semi"
        )
        txn.replace(TOP_PRODUCTS, revenue.rank_products(totals_df, catalog_df, k))

    sales_stream = transactions.filter(all_not_null("product_id", "revenue")).select(
        "product_id", "revenue"
    )
    return StreamJob(sales_stream, "append", merge_batch)


def hourly_revenue(transactions: DataFrame) -> StreamJob:
    """Maintain ``HOURLY_REVENUE``, upserting an hour's totals whenever a late transaction arrives for it."""
    hourly_stream = (
        drop_null_timestamps(drop_null_revenue(transactions))
        .groupBy(hour_start("transaction_ts").alias("hour_start"), "category")
        .agg(
            row_count("purchases"),
            coalesce_zero(F.sum("quantity")).alias("units"),
            sum_revenue(),
        )
    )

    def merge_batch(txn: StoreTransaction, updates_df: DataFrame) -> None:
        txn.upsert(HOURLY_REVENUE, materialize(updates_df), ["hour_start", "category"])

    return StreamJob(hourly_stream, "update", merge_batch)
