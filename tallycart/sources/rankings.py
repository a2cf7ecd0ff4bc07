"""Read product ranking files. Each line has a JSON category, a tab and a JSON array [name, total revenue, price]."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.functions.measures import MONEY_TYPE
from tallycart.functions.text import prevent_inlining, parse_amount
from tallycart.sources.lines import read_lines

RANKING_FILE_PREFIX = "part-"

# JSON strings, numbers and whitespace (RFC 8259). Spark's JSON reader alone would accept quoted numbers and NaN.
_STRING = r'("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
_NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
_WHITESPACE = r"[ \r\n]*+"
_RECORD = _WHITESPACE.join(
    [_STRING, r"\t", r"\[", _STRING, ",", _NUMBER, ",", _NUMBER, r"\]"]
)
_LINE = rf"(?sU)\A\s*+{_RECORD}(?:{_WHITESPACE}\t.*|\s*+)\z"


def parse_rankings(lines: DataFrame, revenue_type: str = MONEY_TYPE) -> DataFrame:
    """Add ``category``, ``product_name``, ``total_revenue``, ``price`` and ``is_good`` to every line.

    Surrounding whitespace and anything after a second tab are ignored. ``is_good`` is false if the line is malformed
    or its total revenue does not fit ``revenue_type``.
    """
    json_array = F.when(
        F.col("line").rlike(_LINE),
        F.regexp_replace("line", _LINE, '[$1, $2, "$3", "$4"]'),
    )
    parsed_columns = {
        "category": F.get("_values", 0),
        "product_name": F.get("_values", 1),
        "total_revenue": parse_amount(F.get("_values", 2), revenue_type),
        "price": parse_amount(F.get("_values", 3)),
    }
    return (
        lines.withColumn(
            "_values", prevent_inlining(F.from_json(json_array, "array<string>"))
        )
        .withColumns(parsed_columns)
        .withColumn("is_good", F.isnotnull("total_revenue") & F.isnotnull("price"))
        .drop("_values")
    )


def read_rankings(
    spark: SparkSession, input_dir: str, revenue_type: str = MONEY_TYPE
) -> DataFrame:
    """Read and parse the ranking files in a directory. Logs, backups and other unrelated files are not opened."""
    return parse_rankings(
        read_lines(spark, input_dir, RANKING_FILE_PREFIX), revenue_type
    )
