"""Queries that build tables from the loads in a data directory, using a new store in the shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallycart.loads import history, transactions, uploads
from tallycart.loads.batches import MergeFunction, apply_loads
from tallycart.operators.revenue import with_avg_revenue
from tallycart.sources import tables
from tallycart.storage.scratch import new_scratch_path
from tallycart.storage.store import TableStore, Table

BATCHES = 2


def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads and return the ledger with the latest record for each transaction."""
    return _build_table(
        tables.transactions(spark, data_dir),
        transactions.upsert_transactions,
        transactions.LEDGER,
    )


def incremental_product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue totals per product after applying all loads, including corrections."""
    loads_df = tables.transactions(spark, data_dir)
    return with_avg_revenue(
        _build_table(
            loads_df, transactions.update_product_totals, transactions.PRODUCT_TOTALS
        )
    )


def daily_revenue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category after applying all loads, including late-arriving rows."""
    return _build_table(
        tables.transactions(spark, data_dir),
        transactions.restate_daily_revenue,
        transactions.DAILY_REVENUE,
    )


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version with its validity period after applying all catalog loads."""
    return _build_table(
        tables.catalog_entries(spark, data_dir),
        history.merge_catalog_history,
        history.CATALOG_HISTORY,
    )


def catalog_upload_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each uploaded catalog file and quarantine the rejected files."""
    lines_df = tables.read_line_archive(spark, data_dir, tables.CATALOG_UPLOAD_LINES)
    return uploads.validate_uploads(
        lines_df, new_scratch_path(spark, "refused-uploads")
    ).verdicts


def catalog_upload_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accepted uploads and return the catalog with each product's merge status."""
    store = TableStore(spark, new_scratch_path(spark, "catalog"))
    uploads.store_catalog(
        store, tables.read_line_archive(spark, data_dir, tables.CATALOG_LINES)
    )
    lines_df = tables.read_line_archive(spark, data_dir, tables.CATALOG_UPLOAD_LINES)
    uploads.merge_uploads(store, lines_df, new_scratch_path(spark, "refused-uploads"))
    return store.read(uploads.STORED_CATALOG)


def _build_table(loads_df: DataFrame, merge: MergeFunction, table: Table) -> DataFrame:
    store = TableStore(
        loads_df.sparkSession, new_scratch_path(loads_df.sparkSession, table.name)
    )
    apply_loads(store, loads_df, merge, BATCHES)
    return store.read(table)
