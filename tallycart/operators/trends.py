"""Sales trend analysis: month-over-month revenue bridge, price change impact and daily anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.clock import month_start
from tallycart.functions.measures import (
    MONEY_TOTAL_TYPE,
    safe_divide,
    row_count,
    sum_where,
    sum_columns,
)
from tallycart.operators.facts import (
    all_not_null,
    drop_null_revenue,
    drop_null_timestamps,
)
from tallycart.storage.scratch import materialize

COMPARISON_WINDOW_DAYS = 14
BASELINE_WEEKS = 5


def build_revenue_change_bridge(transactions: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month revenue change into its drivers.

    A regular sale is a row with a product id and a positive quantity. Products whose regular sales started or stopped
    contribute ``new_revenue`` and ``lost_revenue``. For continuing products, ``volume_effect`` is the change in units
    valued at the previous month's mean price, rounded to cents per product, and ``price_effect`` is the remainder.
    All other rows, such as refunds, contribute ``other_change``. With lost revenue subtracted, the five components sum
    exactly to the total change. The first month is omitted because it has no baseline.
    """
    # Group each category's non-regular rows under a null product id.
    product_id = F.when(F.col("quantity") > 0, F.col("product_id")).alias("product_id")
    monthly = materialize(
        drop_null_timestamps(drop_null_revenue(transactions))
        .groupBy("category", product_id, month_start("transaction_ts").alias("month"))
        .agg(*sum_columns("revenue", "quantity"))
    )
    first_month, last_month = monthly.agg(F.min("month"), F.max("month")).first()
    is_current_month = F.col("age") == 0
    month_over_month = (
        monthly.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(
            F.add_months("month", "age").alias("month_start"), "category", "product_id"
        )
        .agg(
            *(
                sum_where(name, is_current_month).alias(name)
                for name in ("revenue", "quantity")
            ),
            *(
                sum_where(name, ~is_current_month).alias(f"old_{name}")
                for name in ("revenue", "quantity")
            ),
        )
        .filter(
            (F.col("month_start") > first_month) & (F.col("month_start") <= last_month)
        )
    )
    revenue, old_revenue, units, old_units = map(
        F.col, ("revenue", "old_revenue", "quantity", "old_quantity")
    )
    has_product = all_not_null("product_id")
    is_continuing = has_product & (units > 0) & (old_units > 0)
    volume_effect = sum_where(
        _prorate(old_revenue, units - old_units, old_units), is_continuing
    )
    amounts = {
        "previous_revenue": F.sum(old_revenue),
        "total_revenue": F.sum(revenue),
        "new_revenue": sum_where(revenue, has_product & (old_units == 0)),
        "lost_revenue": sum_where(old_revenue, has_product & (units == 0)),
        "volume_effect": volume_effect,
        "price_effect": sum_where(revenue - old_revenue, is_continuing) - volume_effect,
        "other_change": sum_where(revenue - old_revenue, ~has_product),
    }
    return month_over_month.groupBy("month_start", "category").agg(
        *(amount.cast(MONEY_TOTAL_TYPE).alias(name) for name, amount in amounts.items())
    )


def compute_price_change_impact(
    catalog: DataFrame,
    activity: DataFrame,
    transactions: DataFrame,
    window_days: int = COMPARISON_WINDOW_DAYS,
) -> DataFrame:
    """Compare interactions, purchases, revenue and conversion before and after each list price change.

    The last catalog entry of a day sets that day's price. Each period spans up to ``window_days`` and is truncated at
    the product's adjacent price changes or its first entry. The day of the change belongs to the after period. Rows
    with a null timestamp are excluded.
    """
    # Each product has at most one row per calendar day in the windows and on either side of the join.
    product_window = Window.partitionBy("product_id").orderBy("change_day")
    price_changes = (
        catalog.groupBy("product_id", F.col("load_day").alias("change_day"))
        .agg(F.max_by("price", "entry_no").alias("new_price"))
        .withColumn("old_price", F.lag("new_price").over(product_window))
        .filter("NOT old_price <=> new_price")
        .select(
            "product_id",
            "change_day",
            "old_price",
            "new_price",
            F.least(
                F.datediff("change_day", F.lag("change_day").over(product_window)),
                F.lit(window_days),
            ).alias("days_before"),
            F.least(
                F.datediff(F.lead("change_day").over(product_window), "change_day"),
                F.lit(window_days),
            ).alias("days_after"),
        )
        .filter(all_not_null("old_price"))
    )
    interactions = activity.filter(all_not_null("activity_ts")).select(
        "product_id", F.to_date("activity_ts").alias("day")
    )
    purchases = drop_null_timestamps(drop_null_revenue(transactions)).select(
        "product_id", F.to_date("transaction_ts").alias("day"), "revenue"
    )
    daily = (
        interactions.unionByName(purchases, allowMissingColumns=True)
        .groupBy("product_id", "day")
        .agg(
            F.count_if(F.isnull("revenue")).alias("interactions"),
            F.count("revenue").alias("purchases"),
            *sum_columns("revenue"),
        )
    )
    periods = {"before": F.col("offset") < 0, "after": F.col("offset") >= 0}
    agg_exprs = (
        sum_where(measure, in_period).cast(data_type).alias(f"{measure}_{period}")
        for measure, data_type in (
            ("interactions", "bigint"),
            ("purchases", "bigint"),
            ("revenue", MONEY_TOTAL_TYPE),
        )
        for period, in_period in periods.items()
    )
    return (
        price_changes.withColumn(
            "offset",
            F.explode(F.sequence(-F.col("days_before"), F.col("days_after") - 1)),
        )
        .withColumn("day", F.date_add("change_day", "offset"))
        .join(daily, ["product_id", "day"], "left")
        .groupBy(*price_changes.columns)
        .agg(*agg_exprs)
        .withColumns(
            {
                f"conversion_{period}": safe_divide(
                    f"purchases_{period}", f"interactions_{period}"
                )
                for period in periods
            }
        )
    )


def detect_sales_anomalies(transactions: DataFrame, threshold: int = 3) -> DataFrame:
    """Find dates on which a category's ``purchases`` were unusually high or low for that weekday.

    ``expected`` is the median for the same weekday over the previous five weeks. ``score`` is the deviation divided by
    ``sqrt(expected + 1)``, and its absolute value must exceed ``threshold``. Dates without purchases count as 0, so
    outages are detected.
    """
    daily = materialize(
        drop_null_timestamps(transactions)
        .groupBy("category", F.to_date("transaction_ts").alias("day"))
        .agg(row_count("sold"))
    )
    first_day, last_day = daily.agg(F.min("day"), F.max("day")).first()
    actual, *baseline = (
        sum_where("sold", F.col("weeks") == n) for n in range(BASELINE_WEEKS + 1)
    )
    deviation = F.col("purchases") - F.col("expected")
    # A date with no purchases of its own or in its baseline weeks has zero deviation, so it needs no row.
    return (
        daily.withColumn(
            "weeks", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)))
        )
        .groupBy("category", F.date_add("day", 7 * F.col("weeks")).alias("sale_date"))
        .agg(
            actual.alias("purchases"),
            F.sort_array(F.array(*baseline))[BASELINE_WEEKS // 2].alias("expected"),
        )
        .filter(
            F.col("sale_date").between(
                F.date_add(F.lit(first_day).cast("date"), 7 * BASELINE_WEEKS), last_day
            )
        )
        .filter(
            deviation.cast("decimal(19)") * deviation
            > threshold**2 * (F.col("expected") + 1)
        )
        .withColumn("score", deviation / F.sqrt(F.col("expected") + 1))
        .withColumn("direction", F.when(deviation > 0, "spike").otherwise("drop"))
    )


def _prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
    """Compute ``amount * numerator / denominator`` to the cent, rounding half away from zero.

    Uses integer arithmetic because plain decimal division would round twice.
    """
    cents = (100 * amount).cast("decimal(30)") * numerator
    dividend = 2 * F.abs(cents) + denominator
    divisor = 2 * denominator
    rounded = (dividend - dividend % divisor) / divisor / 100
    return F.when(cents < 0, -rounded).otherwise(rounded).cast("decimal(27,2)")
