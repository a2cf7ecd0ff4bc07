"""Parquet tables with atomic, per-batch commits.

Spark's overwrite mode can leave a table partially written and cannot record input progress. Here a transaction writes
new directories alongside the existing ones and commits by adding a versioned manifest, which records each table's
current directories and the progress. Readers use the latest manifest, so they never see a partial write, and an
interrupted job resumes from the recorded progress. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallycart.plans.joins import KeyRange, filter_by_batch_keys
from tallycart.session import get_shuffle_partitions
from tallycart.storage.files import FileSystem, make_unique_path
from tallycart.storage.scratch import temporary_results

DEFAULT_PARTITION = "none"
MAX_INCREMENTS = 32


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store.

    ``partition`` returns the date or string expression to partition by. ``summary`` marks a table of small aggregates,
    written as one file per partition; other tables' partitions are split by size on write.

    A table with a ``fold`` is merge-on-read: each batch appends only deltas, which ``fold`` merges into the current
    rows. A partition is compacted once it has more than ``MAX_INCREMENTS`` directories.
    """

    name: str
    schema: str
    partition: Callable[[], Column] | None = None
    summary: bool = False
    fold: Callable[[DataFrame], DataFrame] | None = None

    def partitions_of(self, df: DataFrame, *agg_exprs: Column) -> dict[str, list[Any]]:
        """Map each table partition present in ``df`` to its ``agg_exprs`` results."""
        return collect_partition_stats(df, self.partition(), *agg_exprs)


def collect_partition_stats(
    df: DataFrame, partition_expr: Column, *agg_exprs: Column
) -> dict[str, list[Any]]:
    """Collect ``agg_exprs`` by partition name. Partitions are time-based, so the result is small enough to collect."""
    grouped = (
        df.withColumn("part", partition_expr)
        .fillna(DEFAULT_PARTITION, "part")
        .groupBy("part")
    )
    return {
        name: stats
        for name, *stats in grouped.agg(_partition_name("part"), *agg_exprs)
        .drop("part")
        .collect()
    }


def _partition_name(partition_col: str) -> Column:
    return F.coalesce(F.col(partition_col).cast("string"), F.lit(DEFAULT_PARTITION))


class Snapshot:
    """A view of a store's tables at one manifest version."""

    def __init__(
        self, spark: SparkSession, root: str, manifest: dict[str, Any]
    ) -> None:
        self.spark = spark
        self.root = root
        self.progress = manifest["progress"]
        self.folders: dict[str, dict[str, list[str]]] = manifest["folders"]

    def paths(self, table: Table, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the Parquet directories of the given partitions, or of the whole table."""
        partition_dirs = self.folders.get(table.name, {})
        selected = (
            partition_dirs.keys()
            if partitions is None
            else partition_dirs.keys() & set(partitions)
        )
        return [
            f"{self.root}/{folder}"
            for partition in sorted(selected)
            for folder in partition_dirs[partition]
        ]

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table."""
        return self._read(table, partitions, lambda df: df)

    def search_area(
        self, table: Table, batch_df: DataFrame, column: str
    ) -> tuple[list[str], KeyRange]:
        """Return the batch's partitions and min/max of ``column``, computed in one scan, to prune ``read_matching``.

        The scan is skipped if the store is empty.
        """
        ranges = (
            table.partitions_of(batch_df, F.min(column), F.max(column))
            if any(self.folders.values())
            else {}
        )
        bounds = [
            bound
            for min_max in ranges.values()
            for bound in min_max
            if bound is not None
        ]
        return list(ranges), (min(bounds, default=None), max(bounds, default=None))

    def read_matching(
        self,
        table: Table,
        batch_df: DataFrame,
        key_cols: Sequence[str],
        partitions: Iterable[str] | None = None,
        key_range: KeyRange | None = None,
    ) -> DataFrame:
        """Read only the rows that match ``batch_df`` on ``key_cols``. The filter is applied before merging deltas."""
        return self._read(
            table,
            partitions,
            lambda df: filter_by_batch_keys(df, batch_df, key_cols, key_range),
        )

    def _read(
        self,
        table: Table,
        partitions: Iterable[str] | None,
        filter_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        paths = self.paths(table, partitions)
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        df = filter_fn(self.spark.read.schema(table.schema).parquet(*paths))
        return table.fold(df).to(df.schema) if table.fold else df


class StoreTransaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until commit."""

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, projected to the table's schema."""
        partition_dirs = self.folders.setdefault(table.name, {})
        for partition, folder in self._write(table, df).items():
            partition_dirs.setdefault(partition, []).append(folder)
        to_compact = [
            partition
            for partition in partition_dirs
            if len(partition_dirs[partition]) > MAX_INCREMENTS
        ]
        # Skip compaction for unpartitioned append-only tables: they only grow, so each rewrite would cost more.
        if to_compact and (table.fold or table.partition):
            self.replace(table, self.read(table, to_compact), to_compact)

    def replace(
        self, table: Table, df: DataFrame, partitions: Iterable[str] | None = None
    ) -> None:
        """Drop the given partitions, or the whole table, and append ``df``."""
        partition_dirs = self.folders.setdefault(table.name, {})
        for partition in list(partition_dirs) if partitions is None else partitions:
            partition_dirs.pop(partition, None)
        self.append(table, df)

    def upsert(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``df`` on ``key_cols``, which must determine the partition. Null keys never match."""
        affected_partitions = table.partitions_of(df)
        unchanged_df = self.read(table, affected_partitions).join(
            df, list(key_cols), "left_anti"
        )
        self.replace(table, unchanged_df.unionByName(df), affected_partitions)

    def _write(self, table: Table, df: DataFrame) -> dict[str, str]:
        folder = make_unique_path(table.name, "write")
        target = f"{self.root}/{folder}"
        df = df.to(StructType.fromDDL(table.schema))
        if table.partition is None:
            df.write.parquet(target)
            return {DEFAULT_PARTITION: folder}
        df = df.withColumn("part", table.partition()).withColumn(
            "part", _partition_name("part")
        )
        if table.summary:
            df = df.repartition(get_shuffle_partitions(self.spark), "part")
        else:
            df = df.hint("rebalance", "part")
        df.write.partitionBy("part").parquet(target)
        return {
            name.removeprefix("part="): f"{folder}/{name}"
            for name in FileSystem(self.spark, target).names(target)
        }


# Merges one input batch into a store's tables.
MergeFunction = Callable[[StoreTransaction, DataFrame], object]


class TableStore:
    """A directory of tables that are committed together atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)
        self._manifests = f"{self.folder}/manifests"

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit."""
        return Snapshot(self.spark, self.folder, self._last_manifest())

    def read(self, table: Table) -> DataFrame:
        """Read the table's committed rows. Later commits do not affect the returned DataFrame."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self, progress: Any = None) -> Iterator[StoreTransaction]:
        """Open a transaction that commits unless the block raises. Intermediate results are cleaned up either way.

        ``progress`` is any JSON value to record with the commit. If omitted, the previous value is kept.
        """
        manifest = self._last_manifest()
        txn = StoreTransaction(self.spark, self.folder, manifest)
        with temporary_results():
            yield txn
        version = manifest["version"] + 1
        progress = txn.progress if progress is None else progress
        manifest_json = json.dumps(
            {"version": version, "progress": progress, "folders": txn.folders}
        )
        with self._files.staged(
            f"{self._manifests}/{version:012d}.json"
        ) as staging_path:
            self._files.write_text(staging_path, manifest_json)

    def superseded_folders(self) -> list[str]:
        """Return the data directories that the latest commit does not reference.

        The store never deletes them, because only its owner knows when no job is writing and earlier readers are done.
        """
        tables = self._last_manifest()["folders"]
        referenced = (
            folder
            for table in tables.values()
            for folders in table.values()
            for folder in folders
        )
        active_dirs = {folder.partition("/part=")[0] for folder in referenced}
        all_dirs = (
            f"{table}/{name}"
            for table in tables
            for name in self._files.names(f"{self.folder}/{table}")
        )
        return [
            f"{self.folder}/{folder}"
            for folder in all_dirs
            if folder not in active_dirs
        ]

    def _last_manifest(self) -> dict[str, Any]:
        names = self._files.names(self._manifests)
        if not names:
            return {"version": 0, "progress": None, "folders": {}}
        return json.loads(self._files.read_text(f"{self._manifests}/{names[-1]}"))
