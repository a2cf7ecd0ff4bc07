"""Many-to-one joins that handle key skew on the many side."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.plans.skew import HotKeys, find_hot_keys
from tallycart.storage.scratch import materialize

HotKeysProvider = Callable[[], HotKeys | None]
# The (min, max) of a column. Both are None if the column has no non-null values.
KeyRange = tuple[Any, Any]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that it is cheap to reread, unless it is only a scan with projections and filters."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return df if plan.children().isEmpty() else materialize(df)


def make_hot_keys_provider(df: DataFrame, key: Sequence[str]) -> HotKeysProvider:
    """Return a provider that lazily computes a materialized table's hot keys and caches them across lookups."""
    return cache(partial(find_hot_keys, df, key))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeysProvider | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per key; ``how`` is inner, left, left_semi or left_anti.

    A lookup table that is known to be small is broadcast. For a larger one, only its hot-key rows are broadcast, so
    rows with hot keys are never shuffled. This reads both inputs more than once, so they first go through
    ``ensure_materialized`` to avoid recomputation, however deeply lookups are nested.
    """
    key = list(key)
    if not fits_broadcast(lookup):
        lookup = ensure_materialized(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    df = ensure_materialized(df)
    hot = hot_keys() if hot_keys else find_hot_keys(df, key)
    if hot is None:
        return df.join(lookup, key, how)
    non_hot_joined = hot.without(df).join(lookup, key, how)
    return non_hot_joined.unionByName(
        hot.only(df).join(F.broadcast(hot.only(lookup)), key, how)
    )


def filter_by_batch_keys(
    df: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    key_range: KeyRange | None = None,
) -> DataFrame:
    """Filter a large ``df`` to rows whose ``key`` occurs in a much smaller ``batch``, using a null-safe semi join.

    Filtering on the batch's range of the first key column enables Parquet data skipping. Pass ``key_range`` if it is
    already known to avoid a scan of the batch.
    """
    min_key, max_key = key_range or batch.agg(F.min(key[0]), F.max(key[0])).first()
    pruned = df.filter(F.col(key[0]).between(min_key, max_key) | F.isnull(key[0]))
    batch_keys = batch.select(
        *(F.col(name).alias(f"_wanted_{name}") for name in key)
    ).distinct()
    return pruned.join(
        batch_keys,
        [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in key],
        "left_semi",
    )


def anti_join_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that are not in ``other``, like ``subtract`` without its deduplication shuffle."""
    flagged = other.select(
        F.lit(True).alias("_found"),
        *(F.col(name).alias(f"_other_{name}") for name in df.columns),
    )
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in df.columns
    ]
    # Use a left join: Spark would push an anti join below a ``distinct``, into the most memory-intensive tasks.
    return (
        df.join(flagged, join_condition, "left")
        .filter(F.isnull("_found"))
        .select(*df.columns)
    )
