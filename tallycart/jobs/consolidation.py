"""Merge a directory of product ranking files into one CSV."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.functions.measures import MONEY_TYPE
from tallycart.plans.ordered import with_row_number
from tallycart.sinks.reports import write_ranking_csv
from tallycart.sources.rankings import read_rankings
from tallycart.storage.files import publishing
from tallycart.storage.scratch import materialize

logger = logging.getLogger(__name__)

CSV_FILE = "ranking.csv"
BAD_LINES_FOLDER = "bad_lines"

_LINE_ORDER = ("file_name", "line_id")


@dataclass(frozen=True)
class ConsolidationResult:
    """The published output directory, the parsed lines written to the CSV and the number of skipped lines."""

    folder: str
    good_lines: DataFrame
    skipped: int

    def numbered_rows(self) -> DataFrame:
        """Return the CSV rows with a 1-based ``row_no`` in output order."""
        numbered = with_row_number(
            self.good_lines.drop("line"), [], _LINE_ORDER, "row_no"
        )
        return numbered.select(
            "row_no", "category", "product_name", "total_revenue", "price"
        )


def consolidate_rankings(
    spark: SparkSession, rankings_path: str, output: str, total_type: str = MONEY_TYPE
) -> ConsolidationResult:
    """Write the valid lines of all ranking files to a single ``ranking.csv``, in file and line order.

    Rows are not re-ranked or re-aggregated, and content is parsed, never evaluated. Any malformed lines are skipped
    and written next to the CSV as JSON, each with its source file name.
    """
    with publishing(spark, output) as staging_dir:
        lines = materialize(read_rankings(spark, rankings_path, total_type))
        is_valid = F.col("is_good")
        skipped_count = lines.filter(~is_valid).count()
        write_ranking_csv(
            lines.filter(is_valid), f"{staging_dir}/{CSV_FILE}", _LINE_ORDER
        )
        if skipped_count:
            lines.filter(~is_valid).select("file_name", "line").write.json(
                f"{staging_dir}/{BAD_LINES_FOLDER}"
            )
            logger.warning(
                "skipped %d bad ranking lines; see %s/%s",
                skipped_count,
                output,
                BAD_LINES_FOLDER,
            )
    return ConsolidationResult(output, lines.filter(is_valid), skipped_count)
