"""Top-k selection. Each task keeps only its local top k rows per group before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, measure: str, tiebreaker: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, ranked from 1. Ties sort by ascending ``tiebreaker``, nulls last."""
    _require_positive(k)
    sort_keys = [-F.col(measure), F.isnull(tiebreaker), F.col(tiebreaker)]
    entry = F.struct(F.struct(*sort_keys), F.struct(*df.columns).alias("row"))
    top_entries = (
        df.orderBy(*sort_keys)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries.select(F.posexplode("entries")).select(
        (F.col("pos") + 1).alias(rank_col), "col.row.*"
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    measure: str,
    tiebreaker: str,
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, breaking ties as in ``top_k``.

    Spark prunes before the shuffle for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    _require_positive(k)
    window = Window.partitionBy(*group_by).orderBy(
        F.desc(measure), F.asc_nulls_last(tiebreaker)
    )
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )


def _require_positive(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
