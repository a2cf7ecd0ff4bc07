"""Scheduled jobs that keep a persistent table store up to date. Each job needs its own store folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallycart.loads import history, transactions, uploads
from tallycart.loads.batches import apply_loads
from tallycart.operators.catalog import get_latest_products
from tallycart.sources import tables
from tallycart.sources.lines import read_lines, stream_lines
from tallycart.sources.tables import BATCH_BYTES
from tallycart.storage.store import TableStore
from tallycart.streaming import ingest, journeys, reports, trending
from tallycart.streaming.job import StreamJob

Source = Callable[[SparkSession, str, int], DataFrame]


def _read_current_products(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the latest product records. This is the only static input, so ``batch_bytes`` is ignored."""
    return get_latest_products(tables.catalog_entries(spark, data_dir))


# Maps each batch table to its merge function and source table.
BATCH_TABLES = {
    "ledger": (transactions.upsert_transactions, tables.transactions),
    "product-totals": (transactions.update_product_totals, tables.transactions),
    "daily-revenue": (transactions.restate_daily_revenue, tables.transactions),
    "catalog-history": (history.merge_catalog_history, tables.catalog_entries),
}

# Maps each streaming table to its job factory and sources.
STREAMING_TABLES: dict[str, tuple[Callable[..., StreamJob], list[Source]]] = {
    "activity-records": (ingest.activity_dedup, [tables.activity_stream]),
    "top-users": (reports.top_engaged_users, [tables.activity_stream]),
    "conversion": (
        reports.category_conversion,
        [tables.activity_stream, tables.transaction_stream],
    ),
    "peak-hours": (reports.peak_purchase_hour, [tables.transaction_stream]),
    "top-products": (
        reports.top_products,
        [tables.transaction_stream, _read_current_products],
    ),
    "hourly-revenue": (reports.hourly_revenue, [tables.transaction_stream]),
    "trending-products": (trending.trending_products, [tables.activity_stream]),
    "sessions": (journeys.user_sessions, [tables.activity_stream]),
    "cart-outcomes": (
        journeys.cart_outcomes,
        [tables.activity_stream, tables.transaction_stream],
    ),
}


def load_table(
    spark: SparkSession,
    loaded_table: str,
    data_dir: str,
    store_path: str,
    batches: int = 1,
) -> TableStore:
    """Incrementally merge unprocessed daily loads into a stored table."""
    merge_fn, read_source = BATCH_TABLES[loaded_table]
    store = TableStore(spark, store_path)
    apply_loads(store, read_source(spark, data_dir), merge_fn, batches)
    return store


def stream_table(
    spark: SparkSession,
    live_table: str,
    data_dir: str,
    store_path: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> TableStore:
    """Update a streaming table from the Parquet files that land in the data folder's tables."""
    build_job, source_readers = STREAMING_TABLES[live_table]
    build_job(
        *(read_source(spark, data_dir, batch_bytes) for read_source in source_readers)
    ).run(store_path, every)
    return TableStore(spark, store_path)


def ingest_transactions(
    spark: SparkSession,
    transactions_path: str,
    store_path: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> TableStore:
    """Append transaction CSV files from a landing folder to a table and quarantine invalid lines."""
    ingest.transaction_file_ingest(
        stream_lines(spark, transactions_path, batch_bytes)
    ).run(store_path, every)
    return TableStore(spark, store_path)


def store_catalog(
    spark: SparkSession, catalog_path: str, store_path: str
) -> TableStore:
    """Load the catalog files as the stored catalog that uploads are merged into."""
    store = TableStore(spark, store_path)
    uploads.store_catalog(store, read_lines(spark, catalog_path))
    return store


def merge_uploads(
    spark: SparkSession, uploads_path: str, store_path: str, quarantine_folder: str
) -> TableStore:
    """Upsert valid catalog uploads into the stored catalog and quarantine invalid files in full."""
    store = TableStore(spark, store_path)
    uploads.merge_uploads(store, read_lines(spark, uploads_path), quarantine_folder)
    return store
