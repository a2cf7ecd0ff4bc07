"""Merge functions for transaction loads, used with ``apply_loads``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.clock import week_start
from tallycart.functions.measures import sum_revenue, row_count, sum_columns
from tallycart.operators.facts import (
    get_latest_transactions,
    drop_null_revenue,
    drop_null_timestamps,
)
from tallycart.plans.joins import filter_by_batch_keys
from tallycart.sources.tables import TRANSACTION_SCHEMA
from tallycart.storage.scratch import materialize
from tallycart.storage.store import StoreTransaction, Table

# Partitioned by the week a transaction was first loaded. Corrections arrive soon after, so old weeks are not rewritten.
LEDGER = Table(
    "ledger",
    f"{TRANSACTION_SCHEMA}, first_load_day date",
    partition=lambda: week_start("first_load_day"),
)
PRODUCT_TOTALS = Table(
    "product_totals", "product_id bigint, purchases bigint, total_revenue decimal(38,2)"
)
DAILY_REVENUE = Table(
    "daily_revenue",
    "sale_date date, category string, purchases bigint, total_revenue decimal(38,2), late_purchases bigint, "
    "last_load_day date",
    partition=lambda: F.col("sale_date"),
    summary=True,
)


def upsert_transactions(change: StoreTransaction, batch: DataFrame) -> None:
    """Upsert the batch into ``LEDGER``, keeping the latest version of each transaction.

    A newer version overwrites the whole row, including with nulls; an older version never overwrites a newer one. Only
    the weekly partitions containing ids from the batch are rewritten.
    """
    existing_df = _read_stored_versions(change, batch)
    _overwrite_ledger_partitions(
        change, existing_df, _get_latest_versions(existing_df, batch)
    )


def update_product_totals(change: StoreTransaction, batch: DataFrame) -> None:
    """Upsert the batch and apply the delta to ``PRODUCT_TOTALS``, retracting the contributions of superseded rows."""
    existing_df = _read_stored_versions(change, batch)
    latest_df = materialize(_get_latest_versions(existing_df, batch))
    _overwrite_ledger_partitions(change, existing_df, latest_df)
    retractions_df = drop_null_revenue(existing_df).selectExpr(
        "product_id", "-1 AS purchases", "-revenue AS total_revenue"
    )
    additions_df = drop_null_revenue(latest_df).selectExpr(
        "product_id", "1 AS purchases", "revenue AS total_revenue"
    )
    totals_df = (
        change.read(PRODUCT_TOTALS)
        .unionByName(retractions_df)
        .unionByName(additions_df)
        .groupBy("product_id")
        .agg(*sum_columns("purchases"), sum_revenue("total_revenue"))
    )
    change.replace(PRODUCT_TOTALS, totals_df.filter("purchases > 0"))


def restate_daily_revenue(change: StoreTransaction, batch: DataFrame) -> None:
    """Add rows with a non-null timestamp and revenue to ``DAILY_REVENUE``, rewriting only the affected partitions."""
    additions_df = materialize(
        drop_null_timestamps(drop_null_revenue(batch))
        .withColumn("sale_date", F.to_date("transaction_ts"))
        .groupBy("sale_date", "category")
        .agg(
            row_count("purchases"),
            sum_revenue(),
            F.count_if(F.col("load_day") > F.col("sale_date")).alias("late_purchases"),
            F.max("load_day").alias("last_load_day"),
        )
    )
    affected_partitions = DAILY_REVENUE.partitions_of(additions_df)
    restated_df = (
        change.read(DAILY_REVENUE, affected_partitions)
        .unionByName(additions_df)
        .groupBy("sale_date", "category")
        .agg(
            *sum_columns("purchases", "total_revenue", "late_purchases"),
            F.max("last_load_day").alias("last_load_day"),
        )
    )
    change.replace(DAILY_REVENUE, restated_df, affected_partitions)


def _read_stored_versions(change: StoreTransaction, batch: DataFrame) -> DataFrame:
    """Read the existing ledger rows whose transaction ids appear in the batch."""
    ledger_df = change.read(LEDGER)
    return (
        materialize(filter_by_batch_keys(ledger_df, batch, ["transaction_id"]))
        if change.paths(LEDGER)
        else ledger_df
    )


def _get_latest_versions(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
    versions_df = existing_df.unionByName(
        batch.withColumn("first_load_day", F.col("load_day"))
    )
    return get_latest_transactions(versions_df, first_load_day=F.min("first_load_day"))


def _overwrite_ledger_partitions(
    change: StoreTransaction, existing_df: DataFrame, latest_df: DataFrame
) -> None:
    affected_partitions = LEDGER.partitions_of(existing_df)
    unchanged_df = change.read(LEDGER, affected_partitions).join(
        existing_df, "transaction_id", "left_anti"
    )
    change.replace(LEDGER, unchanged_df.unionByName(latest_df), affected_partitions)
