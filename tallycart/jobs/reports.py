"""The four report jobs. Each publishes a new folder atomically and fails if the folder already exists.

A job scans its fact files once, aggregates them by user, product or hour, and derives the report from the result. IDs
and categories are compared as exact strings, so 007 and 7 differ, and the empty string is a regular value.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallycart.functions.measures import MONEY_TOTAL_TYPE, sum_revenue
from tallycart.jobs.consolidation import consolidate_rankings
from tallycart.operators.conversion import conversion_from_funnel, funnel_from_tallies
from tallycart.operators.engagement import TOP_USERS, rank_levels, rank_users
from tallycart.operators.facts import fill_missing_category
from tallycart.operators.peak_hours import select_peak_hour
from tallycart.operators.revenue import TOP_PRODUCTS, rank_products
from tallycart.sinks.reports import (
    CONVERSION_LAYOUT,
    ENGAGEMENT_LAYOUT,
    PEAK_HOUR_LAYOUT,
    write_product_parts,
    write_text_report,
)
from tallycart.sources.admission import (
    ENGAGEMENT_RULE,
    INTERACTION_RULE,
    PEAK_HOUR_RULE,
    REVENUE_RULE,
    AggregationSpec,
    AggregationResult,
    aggregate_valid_lines,
)
from tallycart.sources.csv_files import read_products
from tallycart.sources.lines import read_lines
from tallycart.storage.files import publishing
from tallycart.storage.scratch import materialize

logger = logging.getLogger(__name__)

# Format of the start time appended to a run's folder name (yyyyMMddHHmmss).
RUN_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"

PARTS_FOLDER = "parts"
MERGED_FOLDER = "merged"

USER_COUNTS = AggregationSpec(ENGAGEMENT_RULE, {"user_id": "user_id"}, "interactions")
PRODUCT_COUNTS = AggregationSpec(
    INTERACTION_RULE, {"product_id": "product_id"}, "interactions"
)
PRODUCT_SALES = AggregationSpec(
    REVENUE_RULE, {"product_id": "product_id", "category": "category"}, "purchases"
)
HOUR_COUNTS = AggregationSpec(
    PEAK_HOUR_RULE,
    {"category": "category", "hour_of_day": "hour(transaction_ts)"},
    "purchases",
)


class AggregateCache:
    """Per-run aggregate cache. An export's first lookup also computes its ``expected`` aggregates in the same pass."""

    def __init__(
        self, spark: SparkSession, expected: Iterable[AggregationSpec] = ()
    ) -> None:
        self._spark = spark
        self._expected = list(expected)
        self._made: dict[tuple[str, AggregationSpec], AggregationResult] = {}

    def of(self, path: str, requested_spec: AggregationSpec) -> AggregationResult:
        if (path, requested_spec) not in self._made:
            same_layout_specs = (
                spec
                for spec in self._expected
                if spec.rule.layout is requested_spec.rule.layout
            )
            specs = list(dict.fromkeys([requested_spec, *same_layout_specs]))
            results = aggregate_valid_lines(read_lines(self._spark, path), specs)
            self._made |= {
                (path, spec): result
                for spec, result in zip(specs, results, strict=True)
            }
        return self._made[path, requested_spec]


@dataclass(frozen=True)
class ReportResult:
    """A published report's folder, rows, and rejected line counts by rule and reason."""

    folder: str
    rows: DataFrame
    rejected: dict[str, dict[str, int]]


def engagement_report(
    spark: SparkSession,
    activity_path: str,
    output: str,
    k: int = TOP_USERS,
    one_per_count: bool = False,
    tallies: AggregateCache | None = None,
) -> ReportResult:
    """Write the most engaged users and their interaction counts in descending order.

    Ties are broken by lowest ID. With ``one_per_count``, tied users occupy only one of the ``k`` ranks.
    """
    with publishing(spark, output) as folder:
        user_counts = (tallies or AggregateCache(spark)).of(activity_path, USER_COUNTS)
        rank_fn = rank_levels if one_per_count else rank_users
        rows = materialize(
            rank_fn(user_counts.rows, k).withColumnRenamed("level_rank", "user_rank")
        )
        write_text_report(rows, folder, ENGAGEMENT_LAYOUT)
    return _build_report_result(output, rows, user_counts)


def conversion_report(
    spark: SparkSession,
    activity_path: str,
    transactions_path: str,
    output: str,
    tallies: AggregateCache | None = None,
) -> ReportResult:
    """Write each category's conversion rate and revenue. A product is assigned the max category among its sales."""
    with publishing(spark, output) as folder:
        tallies = tallies or AggregateCache(spark)
        interactions = tallies.of(activity_path, PRODUCT_COUNTS)
        sales = tallies.of(transactions_path, PRODUCT_SALES)
        combined = fill_missing_category(
            interactions.rows.unionByName(sales.rows, allowMissingColumns=True)
        )
        rows = materialize(conversion_from_funnel(funnel_from_tallies(combined)))
        write_text_report(rows, folder, CONVERSION_LAYOUT)
    return _build_report_result(output, rows, interactions, sales)


def stamped_conversion_report(
    spark: SparkSession,
    activity_path: str,
    transactions_path: str,
    output_prefix: str,
    started: datetime | None = None,
) -> ReportResult:
    """Write each category's conversion rate and revenue to a new folder suffixed with the run's start time."""
    output = output_prefix + (started or datetime.now()).strftime(RUN_TIMESTAMP_FORMAT)
    return conversion_report(spark, activity_path, transactions_path, output)


def peak_hour_report(
    spark: SparkSession,
    transactions_path: str,
    output: str,
    tallies: AggregateCache | None = None,
) -> ReportResult:
    """Write each category's peak purchase hour, breaking ties by earliest hour of the day."""
    with publishing(spark, output) as folder:
        hour_counts = (tallies or AggregateCache(spark)).of(
            transactions_path, HOUR_COUNTS
        )
        rows = materialize(select_peak_hour(hour_counts.rows, "category"))
        write_text_report(rows, folder, PEAK_HOUR_LAYOUT)
    return _build_report_result(output, rows, hour_counts)


def top_products_report(
    spark: SparkSession,
    transactions_path: str,
    catalog_path: str,
    output: str,
    k: int = TOP_PRODUCTS,
    tallies: AggregateCache | None = None,
) -> ReportResult:
    """Write each category's top products by revenue as ranking files, then merge those files into a CSV.

    Name, category and price come from the catalog. A catalog line without a valid price fails the job.
    """
    with publishing(spark, output) as folder:
        products = read_products(spark, catalog_path)
        sales = (tallies or AggregateCache(spark)).of(transactions_path, PRODUCT_SALES)
        product_revenue = sales.rows.groupBy("product_id").agg(
            sum_revenue("total_revenue")
        )
        rows = materialize(rank_products(product_revenue, products, k))
        write_product_parts(rows, f"{folder}/{PARTS_FOLDER}")
        consolidate_rankings(
            spark,
            f"{folder}/{PARTS_FOLDER}",
            f"{folder}/{MERGED_FOLDER}",
            MONEY_TOTAL_TYPE,
        )
    return _build_report_result(output, rows, sales)


def _build_report_result(
    folder: str, rows: DataFrame, *aggregates: AggregationResult
) -> ReportResult:
    rejected_counts = {
        aggregate.rule.name: aggregate.rejected for aggregate in aggregates
    }
    logger.info("published %s; rejected lines: %s", folder, rejected_counts)
    return ReportResult(folder, rows, rejected_counts)
