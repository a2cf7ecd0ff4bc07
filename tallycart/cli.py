"""Command-line interface. A command prints its output path and exits with 0, or prints an error and exits with 1."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallycart.errors import JobError
from tallycart.jobs import (
    cleanup,
    consolidation,
    erasure,
    imports,
    reports,
    republishing,
    screening,
    suite,
    upkeep,
    warehouse,
)
from tallycart.queries import QUERIES
from tallycart.session import build_session
from tallycart.sinks.tables import PublishedTable, publish_table
from tallycart.storage.scratch import temporary_results


def export_query(
    spark: SparkSession, query: str, data_dir: str, output: str
) -> PublishedTable:
    """Run a named query against a data directory and write its result as a Parquet table."""
    return publish_table(QUERIES[query](spark, data_dir), output)


# Each command exposes the job parameters listed in ``_ARGUMENTS``; those with a default become optional flags.
_COMMANDS: dict[str, Callable[..., Any]] = {
    "engagement": reports.engagement_report,
    "conversion": reports.stamped_conversion_report,
    "peak-hour": reports.peak_hour_report,
    "top-products": reports.top_products_report,
    "suite": suite.run_suite,
    "consolidate": consolidation.consolidate_rankings,
    "republish": republishing.republish_ranking,
    "screen": screening.screen_files,
    "import": imports.import_csv,
    "warehouse": warehouse.build_warehouse,
    "clean-categories": cleanup.clean_categories,
    "erase": erasure.erase_inactive_users,
    "store-catalog": upkeep.store_catalog,
    "merge-uploads": upkeep.merge_uploads,
    "load": upkeep.load_table,
    "ingest": upkeep.ingest_transactions,
    "stream": upkeep.stream_table,
    "query": export_query,
}

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "activity_path": {"help": "activity CSV file or folder"},
    "transactions_path": {"help": "transaction CSV file or folder"},
    "catalog_path": {"help": "catalogue CSV file or folder"},
    "uploads_path": {"help": "folder of uploaded catalogue files"},
    "rankings_path": {"help": "folder of 'part-' ranking files"},
    "csv_path": {"help": "CSV file or folder"},
    "csv_file": {"help": "the CSV file to write or replace"},
    "data_dir": {"help": "folder of the shop's Parquet tables"},
    "output": {"help": "folder to write, which must not exist"},
    "output_prefix": {
        "help": "start of the output folder's path; the start time is appended"
    },
    "quarantine_folder": {"help": "new folder for the lines of refused files"},
    "run_folder": {"help": "folder of the run, new or to be finished"},
    "store_path": {
        "help": "the job's own store folder, new or to be brought up to date"
    },
    "export": {"choices": imports.EXPORT_READERS, "help": "what the files hold"},
    "loaded_table": {"choices": upkeep.BATCH_TABLES, "help": "the table to maintain"},
    "live_table": {"choices": upkeep.STREAMING_TABLES, "help": "the table to maintain"},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "a name that the 'queries' command lists",
    },
    "k": {"type": int, "help": "places in the ranking (default: %(default)s)"},
    "before": {
        "type": date.fromisoformat,
        "help": "count only purchases before this date",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "users last seen before this date expire",
    },
    "one_per_count": {"action": "store_true", "help": "let tied users take one place"},
    "batches": {
        "type": int,
        "help": "commits to spread the new load days over (default: %(default)s)",
    },
    "batch_bytes": {
        "type": int,
        "help": "bytes of new files that one batch takes (default: %(default)s)",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    if command == "queries":
        print(
            "\n".join(
                f"{name}: {_get_help_summary(query)}" for name, query in QUERIES.items()
            )
        )
        return 0
    return execute(command, _COMMANDS[command], options)


def execute(command: str, job: Callable[..., Any], options: Mapping[str, Any]) -> int:
    """Run a job in a session, clean up its intermediate tables, print its output path and return the exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallycart").setLevel(logging.INFO)
    try:
        with temporary_results():
            result = job(build_session(f"tallycart {command}"), **options)
    except (JobError, AnalysisException, ValueError) as error:
        print(f"tallycart {command}: {error}", file=sys.stderr)
        return 1
    print(
        result.path
        if isinstance(result, republishing.RankingVersion)
        else result.folder
    )
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallycart", description="Analytics for online shops on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_help_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in _ARGUMENTS:
                continue
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **_ARGUMENTS[parameter.name])
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag, default=parameter.default, **_ARGUMENTS[parameter.name]
                )
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _get_help_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
