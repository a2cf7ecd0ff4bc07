"""Entry points that run the file-based jobs on the line archives in a data folder.

Each archive is first restored to a folder of files in the shared scratch space, where the output is also written.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallycart.jobs import reports, screening, suite
from tallycart.jobs.cleanup import clean_categories
from tallycart.jobs.consolidation import consolidate_rankings
from tallycart.jobs.erasure import erase_inactive_users
from tallycart.jobs.imports import import_csv
from tallycart.jobs.republishing import republish_ranking
from tallycart.jobs.warehouse import build_warehouse
from tallycart.sinks.reports import ENGAGEMENT_LAYOUT, PEAK_HOUR_LAYOUT
from tallycart.sources import admission
from tallycart.sources.lines import restore_files
from tallycart.sources.tables import (
    ACTIVITY_LINES,
    CATALOG_LINES,
    RANKING_LINES,
    TRANSACTION_LINES,
    read_line_archive,
)
from tallycart.storage.scratch import new_scratch_path


def engagement_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of the ten most engaged users and return its rows with their formatted lines."""
    activity_path = _restore_to_scratch(spark, data_dir, ACTIVITY_LINES)
    report = reports.engagement_report(
        spark, activity_path, new_scratch_path(spark, "engagement")
    )
    return report.rows.withColumn("report_line", ENGAGEMENT_LAYOUT.line())


def conversion_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each category's conversion rate and revenue to a timestamped folder and return the rows."""
    activity_path, transactions_path = (
        _restore_to_scratch(spark, data_dir, name)
        for name in (ACTIVITY_LINES, TRANSACTION_LINES)
    )
    output_prefix = f"{new_scratch_path(spark, 'conversion')}/run-"
    return reports.stamped_conversion_report(
        spark, activity_path, transactions_path, output_prefix
    ).rows


def peak_hour_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of each category's peak purchase hour and return its rows with their formatted lines."""
    transactions_path = _restore_to_scratch(spark, data_dir, TRANSACTION_LINES)
    report = reports.peak_hour_report(
        spark, transactions_path, new_scratch_path(spark, "peak-hour")
    )
    return report.rows.withColumn("report_line", PEAK_HOUR_LAYOUT.line())


def top_products_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each category's top three products by revenue as ranking files and a CSV, and return the rows."""
    transactions_path, catalog_path = (
        _restore_to_scratch(spark, data_dir, name)
        for name in (TRANSACTION_LINES, CATALOG_LINES)
    )
    return reports.top_products_report(
        spark, transactions_path, catalog_path, new_scratch_path(spark, "top-products")
    ).rows


def consolidate_ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming ranking files into one CSV and return its rows."""
    rankings_path = _restore_to_scratch(spark, data_dir, RANKING_LINES)
    return consolidate_rankings(
        spark, rankings_path, new_scratch_path(spark, "merged")
    ).numbered_rows()


def report_suite_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two reports, resume the run to write the rest, and return the lines read back from all four."""
    input_paths = [
        _restore_to_scratch(spark, data_dir, name)
        for name in (ACTIVITY_LINES, TRANSACTION_LINES, CATALOG_LINES)
    ]
    run_folder = new_scratch_path(spark, "suite")
    suite.run_suite(spark, *input_paths, run_folder, only=suite.REPORTS[:2])
    suite.run_suite(spark, *input_paths, run_folder)
    return suite.read_suite(spark, run_folder)


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the activity files into a typed table and return its rows."""
    return _import_to_scratch(
        spark, "activity", _restore_to_scratch(spark, data_dir, ACTIVITY_LINES)
    )


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction files into a typed table and return its rows."""
    return _import_to_scratch(
        spark, "transactions", _restore_to_scratch(spark, data_dir, TRANSACTION_LINES)
    )


def read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog files into a table with one row per product and return its rows."""
    return _import_to_scratch(
        spark, "products", _restore_to_scratch(spark, data_dir, CATALOG_LINES)
    )


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each report's rejected lines with their reject reason and return the quarantine table."""
    return screening.validate_and_quarantine_lines(
        *_read_fact_lines(spark, data_dir), new_scratch_path(spark, "screening")
    ).quarantine


def reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, header and rejected lines per file and validation rule."""
    return admission.count_validation_outcomes(
        screening.classify_lines(*_read_fact_lines(spark, data_dir))
    )


def shop_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three exports into fact and dimension tables and return the control totals."""
    input_paths = [
        _restore_to_scratch(spark, data_dir, name)
        for name in (ACTIVITY_LINES, TRANSACTION_LINES, CATALOG_LINES)
    ]
    return build_warehouse(
        spark, *input_paths, new_scratch_path(spark, "warehouse")
    ).control_totals()


def ranking_republish_job(
    spark: SparkSession, data_dir: str, first_edition: date = date(2024, 4, 1)
) -> DataFrame:
    """Publish the product ranking as one CSV file, overwrite it with a later version, and return the diff."""
    input_paths = [
        _restore_to_scratch(spark, data_dir, name)
        for name in (TRANSACTION_LINES, CATALOG_LINES)
    ]
    csv_file = f"{new_scratch_path(spark, 'ranking')}/top_products.csv"
    republish_ranking(spark, *input_paths, csv_file, before=first_edition)
    return republish_ranking(spark, *input_paths, csv_file).changes


def category_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transactions with normalized categories and return the row count and revenue per correction."""
    return clean_categories(
        spark, data_dir, new_scratch_path(spark, "clean-categories")
    ).summary()


def user_erasure_job(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 3, 1)
) -> DataFrame:
    """Write both fact tables, erase long-inactive users from them, and return the audit table."""
    return erase_inactive_users(
        spark, data_dir, new_scratch_path(spark, "erased"), cutoff
    ).audit


def _import_to_scratch(spark: SparkSession, export: str, csv_path: str) -> DataFrame:
    return import_csv(spark, export, csv_path, new_scratch_path(spark, export)).rows


def _read_fact_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_line_archive(spark, data_dir, ACTIVITY_LINES), read_line_archive(
        spark, data_dir, TRANSACTION_LINES
    )


def _restore_to_scratch(spark: SparkSession, data_dir: str, name: str) -> str:
    preserve_order = name in (CATALOG_LINES, RANKING_LINES)
    return restore_files(
        read_line_archive(spark, data_dir, name),
        new_scratch_path(spark, name),
        keep_order=preserve_order,
    )
