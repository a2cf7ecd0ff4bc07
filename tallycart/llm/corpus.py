"""Corpus table readers and row keys that identify documents with null or duplicate IDs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Non-null composite key used to join operator results back to their documents.
ROW_KEY = ["row_id", "row_tag"]
ROW_KEY_SCHEMA = "row_id long, row_tag int"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus table, which contains ``DOCUMENT_COLUMNS``, from a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (``item_id`` and ``text``) from a data folder."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_text_columns(docs: DataFrame, *label_columns: str) -> DataFrame:
    """Select only ``doc_id``, null-filled ``text`` and the given string columns to avoid column name collisions."""
    label_exprs = (F.col(name).cast("string") for name in label_columns)
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *label_exprs
    )


def with_row_key(docs: DataFrame, label_columns: Sequence[str] = ()) -> DataFrame:
    """Add the ``ROW_KEY`` columns. Rows with the same ID, text and ``label_columns`` values share a key."""
    doc_id = F.col("doc_id").cast("long")
    label_exprs = (
        expr
        for name in label_columns
        for expr in (F.isnull(name), F.col(name).cast("string"))
    )
    content_hash = F.hash(F.isnull(doc_id), text_or_empty(), *label_exprs)
    return docs.withColumns(
        {"row_id": F.coalesce(doc_id, F.lit(0)), "row_tag": content_hash}
    )


def with_duplicate_number(docs: DataFrame, *order_by: str) -> DataFrame:
    """Add ``repeat``, a 1-based row number per ``ROW_KEY``. No extra shuffle is needed after a join on that key."""
    return docs.withColumn(
        "repeat",
        F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY, *order_by)),
    )


def deduplicate_by_row_key(docs: DataFrame, *order_by: str) -> DataFrame:
    return with_duplicate_number(docs, *order_by).filter("repeat = 1").drop("repeat")


def select_documents_by_key(
    docs: DataFrame, selections: DataFrame, label_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the ``DOCUMENT_COLUMNS`` of documents matching ``selections`` on ``ROW_KEY``, each ``copies`` times.

    Copy counts are summed per key, and documents that share a key are deduplicated to the first row ordered by
    ``lang``, ``source`` and ``n_chars``.
    """
    copy_counts = (
        selections.filter("copies > 0")
        .groupBy(*ROW_KEY)
        .agg(F.sum("copies").alias("copies"))
    )
    selected_docs = with_row_key(docs.select(*DOCUMENT_COLUMNS), label_columns).join(
        copy_counts, ROW_KEY
    )
    deduplicated = deduplicate_by_row_key(selected_docs, "lang", "source", "n_chars")
    return deduplicated.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    ).select(*DOCUMENT_COLUMNS)
