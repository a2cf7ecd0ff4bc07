"""Checkpoint the completed stages of a corpus run to a directory so that an interrupted run can resume."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.errors import JobError
from tallycart.functions.measures import row_count
from tallycart.storage.files import FileSystem, is_published, publishing
from tallycart.storage.scratch import temporary_results

logger = logging.getLogger(__name__)

_INPUT_MANIFEST_FILE = "inputs.json"


@dataclass(frozen=True)
class CorpusRun:
    """A resumable run that stores each step's output in a subdirectory named after the step."""

    spark: SparkSession
    folder: str

    @staticmethod
    def open(
        spark: SparkSession, folder: str, inputs: Mapping[str, DataFrame]
    ) -> CorpusRun:
        """Start or resume a run over Parquet tables. Raises ``JobError`` if the input files have changed."""
        fs = FileSystem(spark, folder)
        manifest_path = f"{folder}/{_INPUT_MANIFEST_FILE}"
        checksums = {name: _file_checksum(table) for name, table in inputs.items()}
        if not fs.exists(manifest_path):
            with fs.staged(manifest_path) as staging_path:
                fs.write_text(staging_path, json.dumps(checksums))
        elif json.loads(fs.read_text(manifest_path)) != checksums:
            raise JobError(
                f"the run in {folder} was started on other input files; choose a new folder"
            )
        return CorpusRun(spark, folder)

    def step(self, name: str, publish: Callable[[str], object]) -> str:
        """Return the step's output path, first calling ``publish`` with it unless it is already published."""
        path = f"{self.folder}/{name}"
        if is_published(self.spark, path):
            logger.info("%s is already finished", path)
        else:
            with temporary_results():
                publish(path)
            logger.info("finished %s", path)
        return path

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Run a ``step`` that writes a Parquet table, and read the table back."""

        def publish(path: str) -> None:
            with publishing(self.spark, path) as staging_path:
                compute().write.parquet(staging_path)

        return self.spark.read.parquet(self.step(name, publish))


def stage_report(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Report the remaining ``documents`` and ``n_chars`` per ``step`` (zero-based), ``stage`` and ``source``.

    The text column is not read. Sources with no remaining documents are omitted, and a null ``n_chars`` counts as 0.
    """
    stage_dfs = (
        docs.select(
            F.lit(step).alias("step"), F.lit(name).alias("stage"), "source", "n_chars"
        )
        for step, (name, docs) in enumerate(stages.items())
    )
    n_chars = F.coalesce(F.sum("n_chars"), F.lit(0)).alias("n_chars")
    combined = reduce(DataFrame.unionByName, stage_dfs)
    return combined.groupBy("step", "stage", "source").agg(
        row_count("documents"), n_chars
    )


def _file_checksum(table: DataFrame) -> int | None:
    """Checksum the names, sizes and modification times of a table's non-empty files. Return None if it has no rows."""
    files = table.select(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files.agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
