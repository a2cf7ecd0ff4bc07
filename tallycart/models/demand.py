"""Hourly purchase forecasts per category."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycart.functions.clock import hour_start, day_start
from tallycart.functions.measures import coalesce_zero, row_count
from tallycart.operators.facts import drop_null_timestamps
from tallycart.storage.scratch import materialize

LEVEL_DAYS = 28

# Pseudo-counts added to each hour and weekday to smooth the seasonality of low-volume categories.
HOUR_PRIOR = 2
WEEKDAY_PRIOR = 10


def forecast_hourly_demand(
    transactions: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` purchases per category for ``horizon_days`` starting at ``cutoff``.

    The forecast is the category's weekly level over the last four weeks, multiplied by its weekday and hour-of-day
    shares. Categories with no purchases before the cutoff are omitted.
    """
    hourly = materialize(
        drop_null_timestamps(transactions)
        .groupBy("category", hour_start("transaction_ts").alias("hour_start"))
        .agg(row_count("actual"))
    )
    forecast = (
        F.col("level")
        * _seasonal_share("by_weekday", F.weekday("hour_start"))
        * _seasonal_share("by_hour", F.hour("hour_start"))
    )
    return (
        _fit_seasonality(hourly, cutoff)
        .withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(24 * horizon_days - 1)))
        )
        .withColumn("hour_start", day_start(cutoff) + F.make_dt_interval(hours="ahead"))
        .select("category", "hour_start", forecast.alias("forecast"))
        .join(hourly, ["category", "hour_start"], "left")
        .select(
            "category",
            "hour_start",
            coalesce_zero("actual").alias("actual"),
            "forecast",
        )
    )


def _fit_seasonality(hourly: DataFrame, cutoff: date) -> DataFrame:
    """Estimate each category's weekly ``level`` and ``by_hour`` and ``by_weekday`` profiles from pre-cutoff data."""
    history = hourly.withColumn(
        "age", F.datediff(F.lit(cutoff), F.to_date("hour_start"))
    ).filter("age > 0")
    history = history.withColumn("span", history.agg(F.max("age")).scalar())
    age, span = F.col("age"), F.col("span")
    # Use only full weeks so that every weekday is equally represented.
    in_full_week = age <= span - span % 7
    weekday_conditions = (
        in_full_week & (F.weekday("hour_start") == weekday) for weekday in range(7)
    )
    return history.groupBy("category").agg(
        (
            7
            * _sum_purchases_if(age <= LEVEL_DAYS)
            / F.least(F.max(span), F.lit(LEVEL_DAYS))
        ).alias("level"),
        _seasonal_profile(
            (F.hour("hour_start") == hour for hour in range(24)), HOUR_PRIOR
        ).alias("by_hour"),
        _seasonal_profile(weekday_conditions, WEEKDAY_PRIOR).alias("by_weekday"),
    )


def _sum_purchases_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("actual")).otherwise(0))


def _seasonal_profile(conditions: Iterable[Column], prior: int) -> Column:
    return F.array(*(_sum_purchases_if(condition) + prior for condition in conditions))


def _seasonal_share(profile_col: str, index: Column) -> Column:
    return F.col(profile_col)[index] / F.aggregate(
        profile_col, F.lit(0.0), lambda acc, x: acc + x
    )
