"""Latest product catalog entries and category lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.operators.facts import fill_missing_category
from tallycart.plans.joins import lookup_join


def get_latest_products(catalog: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return each product's latest entry by ``entry_no``. Null strings become empty rather than being forward-filled."""
    return catalog.groupBy("product_id", *extra_group_cols).agg(
        F.max("entry_no").alias("entry_no"),
        *(
            F.coalesce(F.max_by(col_name, "entry_no"), F.lit("")).alias(col_name)
            for col_name in ("product_name", "category")
        ),
        F.max_by("price", "entry_no").alias("price"),
    )


def with_catalog_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add each product's catalog ``category``, using an empty string for null or unmatched product ids."""
    return fill_missing_category(
        lookup_join(
            df, products.select("product_id", "category"), ["product_id"], "left"
        )
    )
