"""Refresh a single product ranking CSV file and report the changes between versions."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.functions.measures import MONEY_TYPE, MONEY_TOTAL_TYPE
from tallycart.operators.revenue import TOP_PRODUCTS, rank_products
from tallycart.plans.ordered import SumBefore, scan_whole_groups
from tallycart.sinks.reports import write_ranking_csv
from tallycart.sources.admission import (
    REVENUE_RULE,
    AggregationSpec,
    aggregate_valid_lines,
)
from tallycart.sources.csv_files import read_products
from tallycart.sources.lines import read_lines
from tallycart.storage.files import FileSystem
from tallycart.storage.scratch import materialize

logger = logging.getLogger(__name__)

_CSV_SCHEMA = f"category string, product_name string, total_revenue {MONEY_TOTAL_TYPE}, price {MONEY_TYPE}"
_PRODUCT_KEY = ["category", "product_name"]


@dataclass(frozen=True)
class RankingVersion:
    """The path of a published ranking and its ``changes`` from the previous version."""

    path: str
    changes: DataFrame


def republish_ranking(
    spark: SparkSession,
    transactions_path: str,
    catalog_path: str,
    csv_file: str,
    k: int = TOP_PRODUCTS,
    before: date | None = None,
) -> RankingVersion:
    """Overwrite a CSV with each category's top products by revenue and report which entered, left, moved or stayed.

    If ``before`` is set, only earlier purchases are included. The file has no IDs, so versions are joined on category
    and product name, keeping the first row for a duplicate key. A failed run leaves the existing file unchanged.
    """
    cutoff_predicate = (
        "true"
        if before is None
        else f"to_date(transaction_ts) < DATE '{before.isoformat()}'"
    )
    sales_spec = AggregationSpec(
        REVENUE_RULE,
        {"product_id": "product_id", "in_time": cutoff_predicate},
        "purchases",
    )
    (totals,) = aggregate_valid_lines(
        read_lines(spark, transactions_path), [sales_spec]
    )
    ranking = rank_products(
        totals.rows.filter("in_time"), read_products(spark, catalog_path), k
    )

    fs = FileSystem(spark, csv_file)
    with fs.replacing(csv_file) as staging_path:
        write_ranking_csv(ranking, staging_path, ["category", "revenue_rank"])
        new_df = _read_ranking_version(spark, staging_path)
        changes = materialize(
            _compare(
                (
                    _read_ranking_version(spark, csv_file)
                    if fs.exists(csv_file)
                    else new_df.limit(0)
                ),
                new_df,
            )
        )
    logger.info("published %s; rejected lines: %s", csv_file, totals.rejected)
    return RankingVersion(csv_file, changes)


def _read_ranking_version(spark: SparkSession, path: str) -> DataFrame:
    """Read ``rank`` and ``revenue`` per product key, in multiline mode because names may contain newlines."""
    lines = spark.read.csv(
        path, _CSV_SCHEMA, header=True, escape='"', multiLine=True, mode="FAILFAST"
    )
    numbered = lines.fillna("", _PRODUCT_KEY).withColumn(
        "line_no", F.monotonically_increasing_id()
    )
    ranked = scan_whole_groups(
        numbered, ["category"], ["line_no"], above=SumBefore(F.lit(1))
    )
    return ranked.groupBy(*_PRODUCT_KEY).agg(
        (F.min("above") + 1).cast("int").alias("rank"),
        F.min_by("total_revenue", "above").alias("revenue"),
    )


def _compare(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    old_df = old_df.toDF(*_PRODUCT_KEY, "old_rank", "old_revenue")
    new_df = new_df.toDF(*_PRODUCT_KEY, "new_rank", "new_revenue")
    joined = old_df.join(new_df, _PRODUCT_KEY, "full")
    status = F.when(F.isnull("old_rank"), "entered").when(F.isnull("new_rank"), "left")
    return joined.withColumn(
        "status",
        status.when(F.col("old_rank") != F.col("new_rank"), "moved").otherwise(
            "stayed"
        ),
    )
