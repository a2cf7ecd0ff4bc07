"""Text report layouts and writers. Reading a report's part files in name order yields its lines in sorted order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.text import csv_text, json_text
from tallycart.storage.files import FileSystem


@dataclass(frozen=True)
class ReportLayout:
    """A line ``template`` with one ``%s`` for each of the ``columns``, and the sort order of the lines."""

    template: str
    columns: tuple[str, ...]
    order_by: tuple[str, ...]

    def line(self) -> Column:
        return F.format_string(
            self.template, *(F.col(name).cast("string") for name in self.columns)
        )

    def value_in(self, line_col: str, column: str) -> Column:
        """Extract the string value of ``column`` from the formatted line in ``line_col``."""
        pattern = "(.*)".join(
            rf"\Q{literal}\E" for literal in self.template.split("%s")
        )
        return F.regexp_extract(
            line_col, rf"(?s)\A{pattern}\z", self.columns.index(column) + 1
        )


# The line formats of the four reports, and the header of the merged ranking CSV.
ENGAGEMENT_LAYOUT = ReportLayout("%s\t%s", ("user_id", "interactions"), ("user_rank",))
CONVERSION_LAYOUT = ReportLayout(
    "%s\tConversionRate: %s, TotalRevenue: %s",
    ("category", "conversion_rate", "total_revenue"),
    ("category",),
)
PEAK_HOUR_LAYOUT = ReportLayout(
    "%s\tMost Popular Hour: %s with %s purchases",
    ("category", "peak_hour", "purchases"),
    ("category",),
)
RANKING_LAYOUT = ReportLayout(
    "%s\t[%s, %s, %s]",
    ("category_json", "name_json", "total_revenue", "price"),
    ("category", "revenue_rank"),
)
RANKING_CSV_HEADER = "Category,ProductName,TotalRevenue,Price"
CSV_LINE_END = "\r\n"


def write_text_report(df: DataFrame, output_dir: str, layout: ReportLayout) -> None:
    """Write one formatted line per row to a new directory."""
    df.orderBy(*layout.order_by).select(layout.line()).write.text(output_dir)


def write_product_parts(ranking: DataFrame, output_dir: str) -> None:
    """Write a product ranking as part files in the format that ``read_rankings`` expects."""
    json_columns = {
        "category_json": json_text(F.col("category")),
        "name_json": json_text(F.col("product_name")),
    }
    write_text_report(ranking.withColumns(json_columns), output_dir, RANKING_LAYOUT)


def write_ranking_csv(ranking: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a ranking of any size to a single new CSV file with a header and CRLF line endings.

    Tasks sort and format consecutive partitions. The part files are concatenated natively if the file system supports
    it, and copied sequentially otherwise.
    """
    fields = [
        csv_text(F.col("category")),
        csv_text(F.col("product_name")),
        "total_revenue",
        "price",
    ]
    with FileSystem(ranking.sparkSession, path).assembling(
        path, RANKING_CSV_HEADER + CSV_LINE_END
    ) as parts_dir:
        ranking.orderBy(*order_by).select(F.concat_ws(",", *fields)).write.text(
            parts_dir, "none", CSV_LINE_END
        )
