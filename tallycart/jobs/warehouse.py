"""Load the three CSV exports into a star schema: facts partitioned by month, users and products with surrogate keys."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallycart.errors import JobError
from tallycart.functions.clock import month_start
from tallycart.functions.measures import sum_revenue, sum_columns
from tallycart.operators.facts import fill_missing_category, all_not_null
from tallycart.sources.admission import (
    ACCEPTED,
    INTERACTION_RULE,
    REVENUE_RULE,
    ValidationRule,
)
from tallycart.sources.csv_files import parse_lines, read_products
from tallycart.sources.lines import read_lines
from tallycart.storage.files import publishing
from tallycart.storage.scratch import materialize, temporary_results

logger = logging.getLogger(__name__)

_KEY_SCHEMA = "user_key bigint, product_key bigint"
SCHEMAS = {
    "users": "user_key bigint, user_id string",
    "products": "product_key bigint, product_id string, product_name string, category string, price decimal(18,2), "
    "listed boolean",
    "activity": f"log_id string, {_KEY_SCHEMA}, activity_type string, activity_ts timestamp_ntz, month_start date",
    "sales": f"transaction_id string, {_KEY_SCHEMA}, category string, quantity int, revenue decimal(18,2), "
    "transaction_ts timestamp_ntz, month_start date",
}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse folder and its rejected input line counts by rule and reason."""

    spark: SparkSession
    folder: str
    rejected: dict[str, dict[str, int]]

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(f"{self.folder}/{table}")

    def facts(self) -> DataFrame:
        """Union the keys and months of both fact tables. ``revenue`` is null for activity rows."""
        common_columns = ("month_start", "user_key", "product_key")
        sales = self.read("sales").select(*common_columns, "revenue")
        return (
            self.read("activity")
            .select(*common_columns)
            .unionByName(sales, allowMissingColumns=True)
        )

    def control_totals(self) -> DataFrame:
        """Return fact counts, distinct users and products, and revenue by month, catalog category and ``listed``."""
        products = self.read("products").select("product_key", "category", "listed")
        return (
            self.facts()
            .join(products, "product_key")
            .groupBy("month_start", "category", "listed")
            .agg(
                F.count_if(F.isnull("revenue")).alias("interactions"),
                F.count("revenue").alias("purchases"),
                F.count_distinct("user_key").alias("users"),
                F.count_distinct("product_key").alias("products"),
                sum_revenue(),
            )
        )


def build_warehouse(
    spark: SparkSession,
    activity_path: str,
    transactions_path: str,
    catalog_path: str,
    output: str,
) -> Warehouse:
    """Load the three exports into fact and dimension tables and publish them together atomically.

    Every accepted line becomes a fact row. Products missing from the catalog get a row with ``listed`` set to false,
    which prevents orphaned foreign keys. Surrogate keys are unique within one warehouse. A catalog line without a
    valid price fails the job.
    """
    with publishing(spark, output) as folder, temporary_results():
        staging = Warehouse(spark, folder, {})
        catalog = read_products(spark, catalog_path)
        activity, n_interactions = _load_valid_lines(
            staging, activity_path, INTERACTION_RULE
        )
        sales, n_purchases = _load_valid_lines(staging, transactions_path, REVENUE_RULE)

        natural_keys = activity.select("user_id", "product_id").union(
            sales.select("user_id", "product_id")
        )
        products = fill_missing_category(
            catalog.join(
                natural_keys.select("product_id").distinct(), "product_id", "full"
            )
        )
        # Facts look up their surrogate keys in the persisted dimensions, so a task retry cannot change a key.
        surrogate_key = F.monotonically_increasing_id()
        _write(
            staging,
            "users",
            natural_keys.select("user_id")
            .distinct()
            .withColumn("user_key", surrogate_key),
        )
        _write(
            staging,
            "products",
            products.withColumns(
                {"product_key": surrogate_key, "listed": all_not_null("price")}
            ),
        )
        for table, lines, timestamp_column in (
            ("activity", activity, "activity_ts"),
            ("sales", sales, "transaction_ts"),
        ):
            facts = lines.join(staging.read("users"), "user_id", "left")
            facts = facts.join(
                staging.read("products").select("product_id", "product_key"),
                "product_id",
                "left",
            )
            _write(
                staging,
                table,
                facts.withColumn("month_start", month_start(timestamp_column)),
                "month_start",
            )
        _check_referential_integrity(staging, n_interactions + n_purchases)
    logger.info("published %s; rejected lines: %s", output, staging.rejected)
    return Warehouse(spark, output, staging.rejected)


def _load_valid_lines(
    warehouse: Warehouse, path: str, rule: ValidationRule
) -> tuple[DataFrame, int]:
    """Parse an export once and return its valid lines and their count, recording reject counts on ``warehouse``."""
    parsed = parse_lines(read_lines(warehouse.spark, path), rule.layout)
    validated = materialize(
        parsed.select(*rule.layout.columns, rule.outcome().alias("outcome"))
    )
    outcome_counts = dict(validated.groupBy("outcome").count().collect())
    warehouse.rejected[rule.name] = {
        reason: outcome_counts.get(reason, 0) for reason in rule.reject_reasons
    }
    return validated.filter(F.col("outcome") == ACCEPTED), outcome_counts.get(
        ACCEPTED, 0
    )


def _write(
    warehouse: Warehouse, table: str, rows: DataFrame, *partition_by: str
) -> None:
    rows = rows.to(StructType.fromDDL(SCHEMAS[table]))
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.partitionBy(*partition_by).parquet(f"{warehouse.folder}/{table}")


def _check_referential_integrity(warehouse: Warehouse, n_accepted: int) -> None:
    """Raise unless there is one fact row per accepted line and each matches exactly one user and one product."""
    for dimension, key in (("users", "user_key"), ("products", "product_key")):
        dimension_keys = warehouse.read(dimension).select(
            key, F.lit(1).alias("entries")
        )
        fact_keys = warehouse.facts().select(key, F.lit(1).alias("facts"))
        key_counts = (
            dimension_keys.unionByName(fact_keys, allowMissingColumns=True)
            .groupBy(key)
            .agg(*sum_columns("entries", "facts"))
        )
        n_invalid_keys, n_facts = key_counts.agg(
            F.count_if(F.col("entries") != 1), *sum_columns("facts")
        ).first()
        if n_invalid_keys or n_facts != n_accepted:
            raise JobError(
                f"{n_accepted} lines gave {n_facts} facts, and {n_invalid_keys} keys lack one row in {dimension}"
            )
