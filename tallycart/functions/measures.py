"""Aggregate and metric expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def row_count(name: str) -> Column:
    """Count the rows in a group, aliased as ``name``."""
    return F.count("*").alias(name)


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. Empty or all-null input sums to 0."""
    return [coalesce_zero(F.sum(column)).alias(column) for column in columns]


def sum_where(value: Column | str, condition: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return coalesce_zero(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )


def sum_revenue(amount_col: str = "revenue") -> Column:
    """Return the exact sum of ``amount_col`` as ``total_revenue``. Empty or all-null input sums to 0."""
    return (
        coalesce_zero(F.sum(amount_col)).cast(MONEY_TOTAL_TYPE).alias("total_revenue")
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning 0 if the denominator is 0."""
    return coalesce_zero(F.try_divide(_as_double(numerator), _as_double(denominator)))


def argmax_by(label_col: str, measure_col: str) -> Column:
    """Return the label of the row with the highest measure in a group, breaking ties by lowest label."""
    return F.min_by(label_col, F.struct(-F.col(measure_col), label_col))


def _as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")
