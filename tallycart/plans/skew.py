"""Task count estimation and detection of hot keys, which have too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycart.functions.measures import row_count
from tallycart.session import get_shuffle_partitions

# A key with fewer rows than this is never treated as hot, regardless of its share of the table.
MIN_HOT_ROWS_SETTING = "spark.tallycart.hotKey.minRows"
DEFAULT_MIN_HOT_ROWS = 20_000
# Approximate maximum number of rows per sort or aggregation task.
TASK_ROWS_SETTING = "spark.tallycart.task.rows"
DEFAULT_TASK_ROWS = 500_000

SALT_COUNT_COLUMN = "_lanes"
_HOT_KEY_COLUMN = "_hot_key"


@dataclass(frozen=True)
class HotKeys:
    """The hot values of ``key``. Their count is less than twice the task count, so they are always broadcast."""

    key: Sequence[str]
    values: DataFrame

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._join(rows, "left_semi")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a non-hot key."""
        return self._join(rows, "left_anti")

    def with_lanes(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_COUNT_COLUMN``, the number of tasks that each row's key should be salted across."""
        return (
            self._join(rows, "left")
            .drop(_HOT_KEY_COLUMN)
            .fillna({SALT_COUNT_COLUMN: 1})
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        # Struct fields compare null-safely, so a null key can be hot like any other.
        return rows.join(
            F.broadcast(self.values), F.struct(*self.key) == F.col(_HOT_KEY_COLUMN), how
        )


@dataclass(frozen=True)
class KeySkewStats:
    """A table's ``hot`` keys (None if there are none) and its row counts for non-hot and hot keys."""

    hot: HotKeys | None
    ordinary_rows: int
    hot_rows: int


def measure_key_skew(rows: DataFrame, key: Sequence[str]) -> KeySkewStats:
    """Count rows per key. A key is hot if it exceeds half the average partition size or the per-task row limit."""
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    counts = rows.groupBy(*key).agg(row_count("_rows"))
    counts = counts.withColumn("_total", counts.agg(F.sum("_rows")).scalar())
    share = F.col("_rows") / F.col("_total")
    salt_count = F.ceil(
        F.greatest(
            2 * get_shuffle_partitions(spark) * share,
            F.col("_rows") / _get_max_rows_per_task(spark),
        )
    ).cast("int")
    is_hot = ((F.col("_rows") >= min_rows) & (salt_count > 1)).alias("_is_hot")
    key_stats = counts.select(
        F.struct(*key).alias(_HOT_KEY_COLUMN),
        salt_count.alias(SALT_COUNT_COLUMN),
        is_hot,
        "_rows",
        "_total",
    )
    # Also collect one non-hot key, so that the total is available even if no key is hot.
    collected = (
        key_stats.filter("_is_hot")
        .union(key_stats.filter("NOT _is_hot").limit(1))
        .toArrow()
    )
    total_rows = max(collected["_total"].to_pylist(), default=0)
    hot_stats = collected.filter(collected["_is_hot"])
    if not hot_stats.num_rows:
        return KeySkewStats(None, total_rows, 0)
    hot_values = spark.createDataFrame(
        hot_stats.select([_HOT_KEY_COLUMN, SALT_COUNT_COLUMN]),
        key_stats.select(_HOT_KEY_COLUMN, SALT_COUNT_COLUMN).schema,
    )
    hot_rows = sum(hot_stats["_rows"].to_pylist())
    return KeySkewStats(HotKeys(key, hot_values), total_rows - hot_rows, hot_rows)


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Return the hot keys found by ``measure_key_skew``, or None if there are none."""
    return measure_key_skew(rows, key).hot


def estimate_task_count(spark: SparkSession, rows: int) -> int | None:
    """Return a task count that respects the per-task row limit, or None if all rows fit in a single task.

    By default, Spark caps the task count at the number of shuffle partitions and coalesces them by compressed size,
    which for narrow rows is a small fraction of the memory needed to sort and aggregate them.
    """
    num_tasks = math.ceil(rows / _get_max_rows_per_task(spark))
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else None
    )


def _get_max_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
