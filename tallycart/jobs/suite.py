"""Write all four reports to one run folder. A resumed run writes only the missing reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.errors import JobError
from tallycart.functions.measures import MONEY_TOTAL_TYPE
from tallycart.jobs import reports
from tallycart.plans.ordered import with_row_number
from tallycart.sinks.reports import (
    CONVERSION_LAYOUT,
    ENGAGEMENT_LAYOUT,
    PEAK_HOUR_LAYOUT,
)
from tallycart.sources.lines import LINE_FEED, read_lines
from tallycart.sources.rankings import read_rankings
from tallycart.storage.files import FileSystem, is_published

logger = logging.getLogger(__name__)

# Maps each report to the aggregations it depends on.
_GROUPINGS = {
    "engagement": [reports.USER_COUNTS],
    "conversion": [reports.PRODUCT_COUNTS, reports.PRODUCT_SALES],
    "peak_hour": [reports.HOUR_COUNTS],
    "top_products": [reports.PRODUCT_SALES],
}
REPORTS = tuple(_GROUPINGS)

# Maps each plain-text report to its layout and the label and measure columns used in the summary.
_REPORT_SUMMARY_SPECS = {
    "engagement": (ENGAGEMENT_LAYOUT, "user_id", "interactions"),
    "conversion": (CONVERSION_LAYOUT, "category", "total_revenue"),
    "peak_hour": (PEAK_HOUR_LAYOUT, "category", "purchases"),
}


@dataclass(frozen=True)
class SuiteRun:
    """A run folder and the reports ``written`` during this attempt."""

    folder: str
    written: dict[str, reports.ReportResult]


def run_suite(
    spark: SparkSession,
    activity_path: str,
    transactions_path: str,
    catalog_path: str,
    run_folder: str,
    only: Sequence[str] = REPORTS,
) -> SuiteRun:
    """Write any of the four reports that are missing from a run folder, skipping completed ones.

    Each export is read once, even if several missing reports depend on it.
    """
    jobs = {
        "engagement": partial(reports.engagement_report, spark, activity_path),
        "conversion": partial(
            reports.conversion_report, spark, activity_path, transactions_path
        ),
        "peak_hour": partial(reports.peak_hour_report, spark, transactions_path),
        "top_products": partial(
            reports.top_products_report, spark, transactions_path, catalog_path
        ),
    }
    folders = {name: resolve_report_folder(spark, run_folder, name) for name in only}
    missing_reports = [name for name in only if not is_published(spark, folders[name])]
    logger.info("%s lacks the reports %s", run_folder, missing_reports)
    aggregate_cache = reports.AggregateCache(
        spark, (spec for name in missing_reports for spec in _GROUPINGS[name])
    )
    results = {
        name: jobs[name](folders[name], tallies=aggregate_cache)
        for name in missing_reports
    }
    return SuiteRun(run_folder, results)


def resolve_report_folder(spark: SparkSession, run_folder: str, name: str) -> str:
    """Return a report's published folder or next unused path, skipping partial output from interrupted runs."""
    fs = FileSystem(spark, run_folder)
    candidates = (
        f"{run_folder}/{name}-retry{retry}" if retry else f"{run_folder}/{name}"
        for retry in count()
    )
    return next(
        folder
        for folder in candidates
        if not fs.exists(folder) or is_published(spark, folder)
    )


def read_suite(spark: SparkSession, run_folder: str) -> DataFrame:
    """Return the ``report``, ``line_no``, ``label`` and primary ``measure`` of every line in a completed run."""
    lines = reduce(
        DataFrame.union,
        (_read_report_summary(spark, run_folder, name) for name in REPORTS),
    )
    return with_row_number(lines, ["report"], ["line_id"], "line_no").select(
        "report", "line_no", "label", "measure"
    )


def _read_report_summary(spark: SparkSession, run_folder: str, name: str) -> DataFrame:
    folder = resolve_report_folder(spark, run_folder, name)
    if not is_published(spark, folder):
        raise JobError(f"{run_folder} has no complete {name} report")
    if name in _REPORT_SUMMARY_SPECS:
        layout, *columns = _REPORT_SUMMARY_SPECS[name]
        lines = read_lines(spark, folder, line_end=LINE_FEED)
        label, measure = (layout.value_in("line", column) for column in columns)
    else:
        lines = read_rankings(
            spark, f"{folder}/{reports.PARTS_FOLDER}", MONEY_TOTAL_TYPE
        )
        label = F.col("category")
        measure = F.col("total_revenue")
    return lines.select(
        F.lit(name).alias("report"),
        "line_id",
        label.alias("label"),
        measure.cast(MONEY_TOTAL_TYPE).alias("measure"),
    )
