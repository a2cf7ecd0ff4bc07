"""Load CSV exports into typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tallycart.sinks.tables import PublishedTable, publish_table
from tallycart.sources.csv_files import read_activity, read_products, read_transactions

EXPORT_READERS = {
    "activity": read_activity,
    "transactions": read_transactions,
    "products": read_products,
}


def import_csv(
    spark: SparkSession, export: str, csv_path: str, output: str
) -> PublishedTable:
    """Convert CSV files to a typed Parquet table.

    Fact tables keep every line except headers. The catalog is deduplicated to the last line per product, and a line
    without a valid price fails the job.
    """
    return publish_table(EXPORT_READERS[export](spark, csv_path), output)
