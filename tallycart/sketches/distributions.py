"""Approximate revenue percentiles and heavy hitters, using single-pass sketches instead of sorts or exact counts."""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import MONEY_TYPE, row_count, sum_columns
from tallycart.operators.facts import all_not_null, drop_null_revenue

PERCENTILES = (25, 50, 75, 90, 99)
CENT = Decimal("0.01")

# A KLL sketch of this size has a normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

# Pre-merge the per-task frequent-item sketches into this many groups so that no single task merges them all.
MERGE_GROUPS = 256


def estimate_revenue_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate transaction revenue percentiles per category, along with an exact count of ``purchases``.

    The sketch stores integer cents, so every estimate is an amount that occurs in the data.
    """
    cents = (100 * F.col("revenue")).cast("bigint")
    sketches = (
        drop_null_revenue(transactions)
        .groupBy("category")
        .agg(
            row_count("purchases"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    return sketches.select(
        "category",
        "purchases",
        F.explode(F.map_from_arrays(F.lit(list(percentiles)), estimates)).alias(
            "pct", "cents"
        ),
    ).select(
        "category",
        "pct",
        "purchases",
        (F.col("cents") * CENT).cast(MONEY_TYPE).alias("approx_revenue"),
    )


def find_heavy_hitters(activity: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the users and products that account for at least ``min_share`` of the rows where that ID is not null.

    There are no false negatives. Counts may be overestimated by up to ``min_share / 4`` of those rows, so IDs just
    below the threshold may be included.
    """
    return _find_frequent_ids(activity, "user", min_share).union(
        _find_frequent_ids(activity, "product", min_share)
    )


def _find_frequent_ids(
    activity: DataFrame, dimension: str, min_share: float
) -> DataFrame:
    # The sketch's count error is at most 3.5 * row count / max_items_tracked.
    max_items_tracked = F.lit(math.ceil(14 / min_share))
    id_column = f"{dimension}_id"
    return (
        activity.filter(all_not_null(id_column))
        .select(id_column, (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(id_column), max_items_tracked
            ).alias("sketch"),
            row_count("total_interactions"),
        )
        .groupBy(F.lit(dimension).alias("dimension"))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            *sum_columns("total_interactions"),
        )
        .select(
            "*",
            F.inline(
                F.call_function(
                    "approx_top_k_estimate", F.col("sketch"), max_items_tracked
                )
            ),
        )
        .filter(F.col("count") >= Decimal(str(min_share)) * F.col("total_interactions"))
        .selectExpr(
            "dimension",
            "item AS entity_id",
            "count AS approx_interactions",
            "total_interactions",
        )
    )
