"""User churn prediction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.models.logistic import fit_logistic_regression
from tallycart.operators.facts import all_not_null
from tallycart.storage.scratch import materialize

INACTIVITY_DAYS = 28

# Smoothing term added to a user's active span, so that a single visit does not imply a daily visit rate.
HABIT_PRIOR_DAYS = 14

# Cap on the missed-visits feature; higher values add no signal.
MAX_MISSED_VISITS = 10


def user_churn_risk(
    activity: DataFrame, cutoff: date, inactivity_days: int = INACTIVITY_DAYS
) -> DataFrame:
    """Return the ``churned`` label and predicted ``risk`` for each user seen before ``cutoff``.

    A user has churned if they have no activity for ``inactivity_days`` from the cutoff. The model is trained on a
    snapshot taken ``inactivity_days`` earlier, so all labels are known by the cutoff. It uses recency and frequency.
    """
    train_cutoff = cutoff - timedelta(days=inactivity_days)
    snapshots = materialize(
        _build_user_snapshots(activity, [train_cutoff, cutoff], inactivity_days)
    )
    risk = fit_logistic_regression(
        snapshots.filter(F.col("as_of") == train_cutoff),
        "churned",
        _build_feature_columns(),
    )
    return snapshots.filter(F.col("as_of") == cutoff).select(
        "user_id", "last_seen", "churned", risk.alias("risk")
    )


def _build_user_snapshots(
    activity: DataFrame, snapshot_dates: Sequence[date], inactivity_days: int
) -> DataFrame:
    """Compute each user's point-in-time activity metrics and churn label for each ``as_of`` date."""
    days_ago = F.datediff("as_of", "day")
    return (
        activity.filter(all_not_null("user_id", "activity_ts"))
        .groupBy("user_id", F.to_date("activity_ts").alias("day"))
        .agg(F.max("activity_ts").alias("last_ts"))
        .withColumn("as_of", F.explode(F.lit(list(snapshot_dates))))
        .groupBy("user_id", "as_of")
        .agg(
            F.max(F.when(days_ago > 0, F.col("last_ts"))).alias("last_seen"),
            F.min("day").alias("first_day"),
            F.count_if(days_ago > 0).alias("active_days"),
            F.count_if(days_ago.between(1, inactivity_days)).alias("recent_days"),
            (~F.bool_or(days_ago.between(1 - inactivity_days, 0))).alias("churned"),
        )
        .filter("active_days > 0")
    )


def _build_feature_columns() -> list[Column]:
    last_day = F.to_date("last_seen")
    recency = F.datediff("as_of", last_day)
    visit_rate = F.col("active_days") / (
        F.datediff(last_day, "first_day") + HABIT_PRIOR_DAYS
    )
    return [
        F.log1p(recency),
        F.log1p("recent_days"),
        F.log(visit_rate),
        F.least(recency * visit_rate, F.lit(MAX_MISSED_VISITS)),
    ]
