"""Readers for the shop's three CSV exports, mapping fields by position to fixed schemas.

Spark's CSV reader validates only the columns that a query selects and treats any first line as the header.
These readers parse text lines instead, so every job sees the same fields and headers are detected by name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.errors import InvalidCatalogError
from tallycart.functions.text import (
    prevent_inlining,
    csv_field,
    parse_amount,
    parse_quantity,
    parse_time,
    split_csv,
)
from tallycart.operators.catalog import get_latest_products
from tallycart.sources.lines import read_lines


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file's first header field, ordered column names and parsers for non-string columns."""

    header: str
    columns: tuple[str, ...]
    parsers: Mapping[str, Callable[[Column], Column]]


# Header names and column order for the three exports.
ACTIVITY_LAYOUT = CsvLayout(
    header="LogID",
    columns=("log_id", "user_id", "activity_type", "product_id", "activity_ts"),
    parsers={"activity_ts": parse_time},
)
TRANSACTIONS_LAYOUT = CsvLayout(
    header="TransactionID",
    columns=(
        "transaction_id",
        "user_id",
        "category",
        "product_id",
        "quantity",
        "revenue",
        "transaction_ts",
    ),
    parsers={
        "quantity": parse_quantity,
        "revenue": parse_amount,
        "transaction_ts": parse_time,
    },
)
PRODUCTS_LAYOUT = CsvLayout(
    header="ProductID",
    columns=("product_id", "product_name", "category", "price"),
    parsers={"price": parse_amount},
)


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add the layout's columns, ``n_fields`` and ``is_header`` to every line.

    Strings are unquoted but never trimmed, and are empty if missing. Other values are null if they fail to parse.
    """
    fields = {
        name: csv_field("_fields", index) for index, name in enumerate(layout.columns)
    }
    typed_columns = fields | {
        name: parse(fields[name]) for name, parse in layout.parsers.items()
    }
    metadata_columns = {
        "n_fields": F.size("_fields"),
        "is_header": fields[layout.columns[0]] == layout.header,
    }
    tokenized = lines.withColumn("_fields", prevent_inlining(split_csv(F.col("line"))))
    return tokenized.withColumns(typed_columns | metadata_columns).drop("_fields")


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read one typed row per non-header activity line, including truncated and malformed lines."""
    return _read_records(spark, path, ACTIVITY_LAYOUT)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read one typed row per non-header transaction line, including truncated and malformed lines."""
    return _read_records(spark, path, TRANSACTIONS_LAYOUT)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog files into one row per product; see ``products_from_lines``."""
    return products_from_lines(read_lines(spark, path))


def products_from_lines(lines: DataFrame) -> DataFrame:
    """Return each product's latest catalog entry. Raises ``InvalidCatalogError`` if any entry lacks a valid price."""
    entries = parse_catalog(lines)
    invalid = (
        entries.filter("price IS NULL")
        .selectExpr("count(*) AS lines", "min(struct(file_name, line)) AS one")
        .first()
    )
    if invalid.lines:
        raise InvalidCatalogError(
            f"{invalid.lines} catalogue line(s) without a valid price, such as {invalid.one.line!r} in {invalid.one.file_name}"
        )
    return get_latest_entries(entries)


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse catalog lines and drop the headers."""
    return parse_lines(lines, PRODUCTS_LAYOUT).filter("NOT is_header")


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate parsed catalog entries, keeping the last per product by file name and line order."""
    ordered = entries.withColumn("entry_no", F.struct("file_name", "line_id"))
    return get_latest_products(ordered).select(*PRODUCTS_LAYOUT.columns)


def _read_records(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    return (
        parse_lines(read_lines(spark, path), layout)
        .filter("NOT is_header")
        .select(*layout.columns, "n_fields")
    )
