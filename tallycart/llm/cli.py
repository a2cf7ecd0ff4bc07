"""CLI for the corpus operators. Each command runs one operator on a data folder and writes the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallycart.cli import execute
from tallycart.llm import queries
from tallycart.sinks.tables import PublishedTable, publish_table

COMMANDS = {
    "quality": queries.document_quality,
    "languages": queries.document_languages,
    "licenses": queries.license_notices,
    "near-duplicates": queries.simhash_groups,
    "lines": queries.repeated_lines,
    "passages": queries.repeated_passages,
    "leaks": queries.benchmark_overlap,
    "mixture": queries.source_mixture,
    "token-counts": queries.unigram_token_counts,
}


def export_result(
    spark: SparkSession, command: str, data_dir: str, output: str
) -> PublishedTable:
    """Apply a command's operator to the corpus in a data folder and write the result as a Parquet table."""
    return publish_table(COMMANDS[command](spark, data_dir), output)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    parser = argparse.ArgumentParser(
        prog="tallycart.llm", description="Examine a text corpus on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in COMMANDS.items():
        summary = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "data_dir", help="folder of documents.parquet and benchmark.parquet"
        )
        subparser.add_argument("output", help="folder to write, which must not exist")
    options = vars(parser.parse_args(argv))
    return execute(options["command"], export_result, options)
