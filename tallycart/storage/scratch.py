"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallycart.errors import SharedFolderError
from tallycart.storage.files import FileSystem, ManagedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_DROP_SHUFFLE_FILES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, ManagedPath] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared directory. If none is set, fall back to a temporary one in local mode only."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise SharedFolderError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallycart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. It is cleaned up only if allocated within ``temporary_results``."""
    return _allocate_scratch_path(spark, label).path


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete the block's scratch directories on exit. DataFrames backed by them must not be used afterwards."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared directory and read it back, truncating its lineage.

    Unlike a checkpoint, a table provides size statistics for join planning and supports column pruning. The upstream
    shuffle files are no longer needed and are deleted immediately.
    """
    return materialize_with_cleanup(df.sparkSession, lambda: df)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete any intermediate scratch directories it created."""
    scratch_dir = _allocate_scratch_path(spark, "table")
    with temporary_results():
        df = compute()
        with _shuffle_file_cleanup(spark):
            df.write.parquet(scratch_dir.path)
    table = spark.read.schema(df.schema).parquet(scratch_dir.path)
    _materialized_paths[table] = scratch_dir
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``; they must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if table in _materialized_paths:
            _materialized_paths.pop(table).remove()


def replace_materialized(previous_table: DataFrame, df: DataFrame) -> DataFrame:
    """Materialize ``df`` as the next iteration's result, then release ``previous_table``."""
    next_table = materialize(df)
    release(previous_table)
    return next_table


def _allocate_scratch_path(spark: SparkSession, label: str) -> ManagedPath:
    parent = shared_folder(spark)
    scratch_dir = FileSystem(spark, parent).claim(parent, f"tallycart-{label}")
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(scratch_dir.remove)
    return scratch_dir


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    with ExitStack() as stack:
        if spark.conf.get(_DROP_SHUFFLE_FILES_SETTING, None) is None:
            spark.conf.set(_DROP_SHUFFLE_FILES_SETTING, "true")
            stack.callback(spark.conf.unset, _DROP_SHUFFLE_FILES_SETTING)
        yield
