"""Normalize category spellings so that reports do not split one category across its variants."""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.functions.measures import argmax_by, sum_revenue, row_count
from tallycart.operators.catalog import get_latest_products
from tallycart.plans.joins import lookup_join
from tallycart.sources import tables
from tallycart.storage.files import publishing
from tallycart.storage.scratch import materialize, temporary_results

MAPPING_FOLDER = "category_mapping"
TRANSACTIONS_FOLDER = "transactions"


@dataclass(frozen=True)
class CleanupResult:
    """The published output directory and the ``transactions`` read back from it."""

    folder: str
    transactions: DataFrame

    def summary(self) -> DataFrame:
        """Return the row count and revenue for each pair of raw and clean category."""
        return self.transactions.groupBy("raw_category", "clean_category").agg(
            row_count("n_rows"), sum_revenue()
        )


def clean_categories(spark: SparkSession, data_dir: str, output: str) -> CleanupResult:
    """Write the transactions with both raw and clean categories, plus the raw-to-canonical category mapping.

    A blank category is filled from the product's latest catalog entry, and stays empty if that has no category.
    """
    transactions = tables.transactions(spark, data_dir)
    with publishing(spark, output) as staging_dir, temporary_results():
        products = get_latest_products(tables.catalog_entries(spark, data_dir))
        product_categories = materialize(products.select("product_id", "category"))
        raw_categories = transactions.select("category").union(
            product_categories.select("category")
        )
        build_category_mapping(raw_categories).write.parquet(
            f"{staging_dir}/{MAPPING_FOLDER}"
        )
        mapping = spark.read.schema("category string, standard string").parquet(
            f"{staging_dir}/{MAPPING_FOLDER}"
        )

        fallbacks = lookup_join(product_categories, mapping, ["category"]).drop(
            "category"
        )
        mapped = lookup_join(transactions.where(~_is_blank()), mapping, ["category"])
        filled = lookup_join(
            transactions.where(_is_blank()), fallbacks, ["product_id"], "left"
        )
        cleaned = (
            mapped.unionByName(filled)
            .select(
                *transactions.columns,
                F.coalesce("standard", F.lit("")).alias("clean_category"),
            )
            .withColumnRenamed("category", "raw_category")
        )
        cleaned.write.parquet(f"{staging_dir}/{TRANSACTIONS_FOLDER}")
    return CleanupResult(
        output,
        spark.read.schema(cleaned.schema).parquet(f"{output}/{TRANSACTIONS_FOLDER}"),
    )


def build_category_mapping(raw_categories: DataFrame) -> DataFrame:
    """Map each non-blank ``category`` to its canonical spelling (``standard``), the most frequent variant.

    Variants differ only in leading or trailing spaces, case and Unicode form. Ties go to the one that sorts first.
    """

    # Spark has no built-in Unicode normalization. The UDF runs only on distinct spellings.
    @F.pandas_udf("string")
    def normalize_category(categories: pd.Series) -> pd.Series:
        return categories.str.strip(" ").str.lower().str.normalize("NFC")

    category_counts = (
        raw_categories.where(~_is_blank()).groupBy("category").agg(row_count("n_rows"))
    )
    variants = materialize(
        category_counts.withColumn("form", normalize_category("category"))
    )
    canonical_categories = variants.groupBy("form").agg(
        argmax_by("category", "n_rows").alias("standard")
    )
    return lookup_join(variants, canonical_categories, ["form"]).select(
        "category", "standard"
    )


def _is_blank() -> Column:
    return F.coalesce(F.trim("category"), F.lit("")) == ""
