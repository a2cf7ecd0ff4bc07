"""Validate and merge catalog uploads. One invalid line would fail the revenue report, so its whole file is rejected."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import row_count
from tallycart.plans.joins import lookup_join
from tallycart.sinks.tables import publish_table
from tallycart.sources.csv_files import (
    PRODUCTS_LAYOUT,
    get_latest_entries,
    parse_lines,
    products_from_lines,
)
from tallycart.storage.scratch import materialize
from tallycart.storage.store import TableStore, Table

# ``status`` records the outcome of the last merge: inserted, updated or unchanged.
STORED_CATALOG = Table(
    "catalog",
    "product_id string, product_name string, category string, price decimal(18,2), status string",
)


@dataclass(frozen=True)
class UploadValidationResult:
    """Per-file validation results, parsed data lines from accepted files, and the quarantined lines."""

    verdicts: DataFrame
    accepted: DataFrame
    quarantine: DataFrame


def validate_uploads(
    upload_lines_df: DataFrame, quarantine_dir: str
) -> UploadValidationResult:
    """Accept files in which every data line has a valid price, and quarantine all lines of the other files."""
    parsed_df = parse_lines(upload_lines_df, PRODUCTS_LAYOUT)
    is_data = ~F.col("is_header")
    is_invalid = is_data & F.isnull("price")
    file_stats_df = materialize(
        parsed_df.groupBy("file_name").agg(
            F.count_if(is_data).alias("data_lines"),
            F.count_if(is_invalid).alias("bad_lines"),
            F.min(F.when(is_invalid, F.col("line_id"))).alias("first_bad_id"),
        )
    )
    rejected_files_df = file_stats_df.filter("bad_lines > 0").select(
        "file_name", "first_bad_id"
    )
    quarantine_df = publish_table(
        lookup_join(upload_lines_df, rejected_files_df, ["file_name"]), quarantine_dir
    ).rows
    first_errors_df = (
        quarantine_df.filter("line_id <= first_bad_id")
        .groupBy("file_name")
        .agg(row_count("first_bad_line"))
    )
    file_results_df = file_stats_df.join(
        first_errors_df, "file_name", "left"
    ).selectExpr(
        "file_name",
        "data_lines",
        "bad_lines",
        "first_bad_line",
        "bad_lines = 0 AS accepted",
    )
    accepted_df = lookup_join(
        parsed_df.filter(is_data), rejected_files_df, ["file_name"], "left_anti"
    )
    return UploadValidationResult(file_results_df, accepted_df, quarantine_df)


def store_catalog(store: TableStore, catalog_lines_df: DataFrame) -> None:
    """Overwrite the stored catalog with the given files. An invalid line raises and leaves the store unchanged."""
    with store.change() as change:
        change.replace(
            STORED_CATALOG,
            products_from_lines(catalog_lines_df).withColumn(
                "status", F.lit("unchanged")
            ),
        )


def merge_uploads(
    store: TableStore, upload_lines_df: DataFrame, quarantine_dir: str
) -> UploadValidationResult:
    """Upsert the accepted uploads into the stored catalog in one commit, using the latest entry for each product."""
    validation_result = validate_uploads(upload_lines_df, quarantine_dir)
    attributes = F.struct("product_name", "category", "price")
    status = F.when(F.isnull("stored"), "inserted").when(
        F.col("uploaded") != F.col("stored"), "updated"
    )
    updates_df = get_latest_entries(validation_result.accepted).select(
        "product_id", attributes.alias("uploaded")
    )
    with store.change() as change:
        merged_df = (
            change.read(STORED_CATALOG)
            .select("product_id", attributes.alias("stored"))
            .join(updates_df, "product_id", "full")
            .withColumns(
                {
                    "final": F.coalesce("uploaded", "stored"),
                    "status": status.otherwise("unchanged"),
                }
            )
        )
        change.replace(
            STORED_CATALOG, merged_df.select("product_id", "final.*", "status")
        )
    return validation_result
