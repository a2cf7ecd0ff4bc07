"""Readers for the Parquet tables in a data directory. Explicit schemas avoid a Spark job for schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

ACTIVITY_SCHEMA = "log_id bigint, user_id bigint, activity_type string, product_id bigint, activity_ts timestamp_ntz, load_day date"
TRANSACTION_SCHEMA = (
    "transaction_id bigint, user_id bigint, category string, product_id bigint, quantity int, "
    "revenue decimal(18,2), transaction_ts timestamp_ntz, load_day date"
)
CATALOG_SCHEMA = "entry_no bigint, product_id bigint, product_name string, category string, price decimal(18,2), load_day date"
LINE_SCHEMA = "line_id bigint, file_name string, line string"

# Maximum input size per micro-batch. A batch always reads at least one file; remaining files go to later batches.
BATCH_BYTES = 32 << 30

# Names of the line archive tables in a data directory.
ACTIVITY_LINES = "activity_lines"
TRANSACTION_LINES = "transaction_lines"
CATALOG_LINES = "catalog_lines"
CATALOG_UPLOAD_LINES = "catalog_upload_lines"
RANKING_LINES = "ranking_lines"

_ACTIVITY_FILE = "user_activity.parquet"
_TRANSACTIONS_FILE = "shop_transactions.parquet"


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the activity log, one row per ingested record."""
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{data_dir}/{_ACTIVITY_FILE}")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions, one row per ingested version of a purchase."""
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(
        f"{data_dir}/{_TRANSACTIONS_FILE}"
    )


def catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog, one row per entry; a product may have multiple entries."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(
        f"{data_dir}/product_catalog.parquet"
    )


def build_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Build a file stream reader that processes a backlog in separately committed micro-batches of ``batch_bytes``."""
    # The default maxFileAge skips new files whose modification time is more than a week older than the newest file's.
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def activity_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the activity log as files land in its directory."""
    return (
        build_file_stream_reader(spark, batch_bytes)
        .schema(ACTIVITY_SCHEMA)
        .parquet(f"{data_dir}/{_ACTIVITY_FILE}")
    )


def transaction_stream(
    spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the transactions as files land in their directory."""
    return (
        build_file_stream_reader(spark, batch_bytes)
        .schema(TRANSACTION_SCHEMA)
        .parquet(f"{data_dir}/{_TRANSACTIONS_FILE}")
    )


def read_line_archive(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a line archive: a table that stores a directory of text files as one row per line."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/{table_name}.parquet")
