"""Product history as a type 2 slowly changing dimension (SCD2), merged from catalog loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallycart.operators.catalog import get_latest_products
from tallycart.operators.facts import all_not_null
from tallycart.storage.store import StoreTransaction, Table

OPEN = "open"

# ``valid_to`` is exclusive, and null for each product's current (open) version. Closed versions are immutable, so a
# merge appends to the closed partition and overwrites only the open one.
CATALOG_HISTORY = Table(
    "catalog_history",
    "product_id bigint, version_no int, product_name string, category string, price decimal(18,2), "
    "valid_from date, valid_to date",
    partition=lambda: F.when(all_not_null("valid_to"), "closed").otherwise(OPEN),
)


def merge_catalog_history(change: StoreTransaction, batch: DataFrame) -> None:
    """Open a new version and close the previous one whenever a product's latest entry for a day changes its attributes.

    Loads must be applied in order: the merge fails if an entry is not later than its product's open version.
    """
    updates_df = (
        get_latest_products(batch, "load_day")
        .drop("entry_no")
        .withColumnRenamed("load_day", "valid_from")
    )
    timeline_df = change.read(CATALOG_HISTORY, [OPEN]).unionByName(
        updates_df, allowMissingColumns=True
    )

    # Each window partition has at most one row per load day.
    product_window = Window.partitionBy("product_id").orderBy(
        "valid_from", "version_no"
    )
    attributes = F.struct("product_name", "category", "price")
    out_of_order_error = F.raise_error(
        "catalogue loads must be merged in the order of their load days"
    )
    has_changed = ~attributes.eqNullSafe(F.col("previous"))
    starts_version = F.when(
        all_not_null("version_no", "previous"), out_of_order_error
    ).otherwise(has_changed)
    first_version_no = F.coalesce(F.first("version_no").over(product_window), F.lit(1))
    versions_df = (
        timeline_df.withColumn("previous", F.lag(attributes).over(product_window))
        .filter(starts_version)
        .withColumns(
            {
                "version_no": first_version_no
                + F.row_number().over(product_window)
                - 1,
                "valid_to": F.lead("valid_from").over(product_window),
            }
        )
    )
    change.replace(CATALOG_HISTORY, versions_df, [OPEN])
