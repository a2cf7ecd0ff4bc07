"""Revenue forecasts per buyer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.measures import (
    MONEY_TOTAL_TYPE,
    safe_divide,
    sum_where,
    sum_columns,
)
from tallycart.models.logistic import fit_logistic_regression
from tallycart.operators.facts import all_not_null
from tallycart.storage.scratch import materialize

HORIZON_DAYS = 28

# Pseudo-count that smooths a buyer's mean spend per purchase towards the global mean.
PRIOR_PURCHASES = 10


def forecast_customer_value(
    transactions: DataFrame,
    activity: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return ``forecast`` and ``actual`` revenue over the next ``horizon_days`` for each buyer before ``cutoff``.

    The forecast is repurchase probability * expected purchases given a repurchase * spend per purchase. The probability
    model and a global calibration factor are fitted on a snapshot taken one horizon earlier, so all labels are known by
    the cutoff. ``past_revenue`` covers all days before the cutoff and ``recent_revenue`` covers the last horizon.
    """
    train_cutoff = cutoff - timedelta(days=horizon_days)
    snapshots = materialize(
        _build_buyer_snapshots(
            transactions, activity, [train_cutoff, cutoff], horizon_days
        )
    )
    train_df, scoring_df = (
        snapshots.filter(F.col("as_of") == day) for day in (train_cutoff, cutoff)
    )

    (avg_spend,) = scoring_df.agg(
        F.round(safe_divide(F.sum("past_revenue"), F.sum("purchases")), 2)
    ).first()
    smoothed_revenue = F.greatest(
        F.col("past_revenue") + PRIOR_PURCHASES * avg_spend, F.lit(0.0)
    )
    spend_per_purchase = smoothed_revenue / (F.col("purchases") + PRIOR_PURCHASES)
    purchase_rate = (
        horizon_days * F.col("purchases") / (F.col("days_known") + horizon_days)
    )
    expected_purchases = fit_logistic_regression(
        train_df, "buys_again", _features(purchase_rate)
    ) * (1 + purchase_rate)
    # Calibrate on purchase counts, which are unaffected by a few mistyped amounts.
    (calibration,) = train_df.agg(
        F.round(F.try_divide(F.sum("later_purchases"), F.sum(expected_purchases)), 6)
    ).first()
    forecast = (
        (1.0 if calibration is None else calibration)
        * expected_purchases
        * spend_per_purchase
    )
    return scoring_df.select(
        "user_id",
        "past_revenue",
        "recent_revenue",
        "actual",
        forecast.alias("forecast"),
    )


def _build_buyer_snapshots(
    transactions: DataFrame,
    activity: DataFrame,
    snapshot_dates: Sequence[date],
    horizon_days: int,
) -> DataFrame:
    """Compute each buyer's point-in-time metrics and next-horizon outcomes for each ``as_of`` date."""
    sales = transactions.filter(all_not_null("user_id", "revenue", "transaction_ts"))
    visits = activity.filter(all_not_null("user_id", "activity_ts")).select(
        "user_id", F.to_date("activity_ts").alias("day")
    )
    daily = (
        sales.select("user_id", F.to_date("transaction_ts").alias("day"), "revenue")
        .unionByName(visits, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(F.count("revenue").alias("bought"), *sum_columns("revenue"))
    )
    days_ago = F.datediff("as_of", "day")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, horizon_days)
    in_horizon = days_ago.between(1 - horizon_days, 0)
    periods = {
        "past_revenue": is_past,
        "recent_revenue": is_recent,
        "actual": in_horizon,
    }
    return (
        daily.withColumn("as_of", F.explode(F.lit(list(snapshot_dates))))
        .groupBy("user_id", "as_of")
        .agg(
            *(
                sum_where("revenue", period).cast(MONEY_TOTAL_TYPE).alias(name)
                for name, period in periods.items()
            ),
            sum_where("bought", is_past).alias("purchases"),
            F.count_if(is_recent).alias("recent_days"),
            F.min(F.when(is_past, days_ago)).alias("days_away"),
            F.max(days_ago).alias("days_known"),
            sum_where("bought", in_horizon).alias("later_purchases"),
        )
        .withColumn("buys_again", F.col("later_purchases") > 0)
        .filter("purchases > 0")
    )


def _features(purchase_rate: Column) -> list[Column]:
    return [
        F.sqrt("days_away"),
        F.col("days_away"),
        F.log1p("recent_days"),
        F.log(purchase_rate),
    ]
