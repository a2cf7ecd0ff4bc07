"""Running totals and look-back expressions over ordered groups of any size, including an entire table.

A window function processes each group in a single task. That suits groups of normal size and is what
``scan_whole_groups`` does. ``scan_in_slices`` gives the same result for groups too large for one task: it
range-partitions the rows into slices of similar size, scans each independently, and carries one row of state across
each slice boundary. ``analyse_by_key`` chooses between the two strategies for each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallycart.functions.measures import coalesce_zero
from tallycart.plans.skew import measure_key_skew, estimate_task_count
from tallycart.session import get_shuffle_partitions
from tallycart.storage.scratch import materialize

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class SumBefore:
    """The sum of ``value`` over the preceding rows of the group, or 0 if there are none."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return coalesce_zero(
            F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    @staticmethod
    def combine(earlier: Column, later: Column) -> Column:
        return coalesce_zero(earlier) + coalesce_zero(later)


@dataclass(frozen=True)
class LastNonNullBefore:
    """The last non-null ``value`` among the preceding rows of the group."""

    value: Column

    def over(self, window: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    @staticmethod
    def combine(earlier: Column, later: Column) -> Column:
        return F.coalesce(later, earlier)


class Lag(LastNonNullBefore):
    """The previous row's ``value``, which must never be null. Cheaper than ``LastNonNullBefore``."""

    def over(self, window: WindowSpec) -> Column:
        return F.lag(self.value).over(window)


LookBack = SumBefore | LastNonNullBefore


class WindowScan(Protocol):
    """Adds one column per look-back. Rows that tie on ``order_by`` are processed in one task, in arbitrary order."""

    def __call__(
        self,
        rows: DataFrame,
        group_by: Sequence[str],
        order_by: SortOrder,
        /,
        **added: LookBack,
    ) -> DataFrame: ...


def scan_whole_groups(
    rows: DataFrame, group_by: Sequence[str], order_by: SortOrder, /, **added: LookBack
) -> DataFrame:
    """Run a ``WindowScan`` over groups that each fit in a single task."""
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return rows.withColumns(
        {name: look_back.over(window) for name, look_back in added.items()}
    )


def scan_in_slices(
    rows: DataFrame, group_by: Sequence[str], order_by: SortOrder, /, **added: LookBack
) -> DataFrame:
    """Run a ``WindowScan`` over groups of any size. If ``group_by`` is empty, the whole table is one group."""
    return _scan_in_slices(None, rows, group_by, order_by, **added)


def _scan_in_slices(
    slices: int | None,
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    /,
    **added: LookBack,
) -> DataFrame:
    """Scan ``rows`` in ``slices`` range partitions. If ``slices`` is None, Spark chooses the partition count."""
    sort_keys = [*group_by, *order_by]
    sliced = (
        rows.repartitionByRange(slices, *sort_keys)
        if slices
        else rows.repartitionByRange(*sort_keys)
    )
    sliced = sliced.withColumn("_slice", F.spark_partition_id())
    # Hash-partitioning the slice ids for the window would give some tasks several slices and others none.
    sliced = sliced.repartitionById(
        slices or get_shuffle_partitions(rows.sparkSession), "_slice"
    )
    partition_by = ["_slice", *group_by]
    is_last = (
        F.lead("_slice")
        .over(Window.partitionBy(*partition_by).orderBy(*order_by))
        .isNull()
    )
    # Range boundaries are nondeterministic, so materialize to ensure both uses below read the same slices.
    scanned = materialize(
        scan_whole_groups(sliced, partition_by, order_by, **added).withColumn(
            "_is_last", is_last
        )
    )
    # A struct makes the join key null-safe. The first field keeps it from being a constant if ``group_by`` is empty.
    scanned = scanned.withColumn("_group", F.struct(F.isnotnull("_slice"), *group_by))

    # A group's last row in a slice holds the state at that boundary; scanning those gives each slice's initial state.
    end_states = {
        name: replace(expr, value=expr.combine(F.col(name), expr.value))
        for name, expr in added.items()
    }
    initial_states = (
        scan_whole_groups(
            scanned.filter("_is_last"),
            ["_group"],
            ["_slice"],
            _cuts=SumBefore(F.lit(1)),
            **end_states,
        )
        .filter("_cuts > 0")
        .select("_slice", "_group", F.struct(*added).alias("_carried"))
    )
    # Only a slice's first group can start in an earlier slice, so at most one row per shuffle partition is broadcast.
    return scanned.join(
        F.broadcast(initial_states), ["_slice", "_group"], "left"
    ).select(
        *rows.columns,
        *(
            expr.combine(F.col("_carried")[name], F.col(name)).alias(name)
            for name, expr in added.items()
        ),
    )


def analyse_by_key(
    rows: DataFrame,
    key: Sequence[str],
    analysis: Callable[[DataFrame, WindowScan], DataFrame],
    deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Run ``analysis`` with a ``WindowScan`` chosen by key skew. All of its groupings must include ``key``.

    Rows with non-hot keys are shuffled once, and all aggregations and windows of the analysis reuse that partitioning.
    Rows with hot keys, if any, go through the analysis separately and are scanned in slices. If the analysis does not
    drop or aggregate duplicates itself, pass ``deduplicate`` to do so for the hot-key rows.

    Task and slice counts scale with the row count, so per-task memory does not grow with the table.
    """
    spark = rows.sparkSession
    skew_stats = measure_key_skew(rows, key)
    non_hot = skew_stats.hot.without(rows) if skew_stats.hot else rows
    num_tasks = estimate_task_count(spark, skew_stats.ordinary_rows)
    result = analysis(
        (
            non_hot.repartition(num_tasks, *key)
            if num_tasks
            else non_hot.repartition(*key)
        ),
        scan_whole_groups,
    )
    if skew_stats.hot is None:
        return result
    sliced_scan = partial(
        _scan_in_slices, estimate_task_count(spark, skew_stats.hot_rows)
    )
    return result.unionByName(
        analysis(deduplicate(skew_stats.hot.only(rows)), sliced_scan)
    )


def with_row_number(
    rows: DataFrame, group_by: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table if ``group_by`` is empty."""

    def add_row_number(df: DataFrame, scan: WindowScan) -> DataFrame:
        return scan(df, group_by, order_by, **{name: SumBefore(F.lit(1))}).withColumn(
            name, F.col(name) + 1
        )

    return (
        analyse_by_key(rows, group_by, add_row_number)
        if group_by
        else add_row_number(rows, scan_in_slices)
    )
