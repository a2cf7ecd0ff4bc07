"""User profiles, RFM scores and repeat purchase intervals. Guests (null user ids) are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallycart.functions.measures import (
    MONEY_TOTAL_TYPE,
    argmax_by,
    sum_revenue,
    coalesce_zero,
    row_count,
    sum_columns,
)
from tallycart.operators.facts import (
    ADD_TO_CART,
    BROWSE,
    get_latest_transactions,
    has_activity_type,
    all_not_null,
    drop_null_revenue,
    drop_null_timestamps,
)
from tallycart.operators.peak_hours import select_peak_hour, count_purchases_by_hour
from tallycart.plans.ordered import SumBefore, scan_in_slices
from tallycart.storage.scratch import materialize

RFM_BUCKETS = 5


def user_profiles(activity: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build one profile per user with engagement metrics, spending and a ``last_seen`` timestamp.

    ``peak_hour`` is the hour of day with the most purchases, and ``top_category`` is the category with the highest
    spend. Ties are broken by lowest value. Without matching rows, counts and sums are 0 and other columns are null.
    """
    engagement = (
        activity.filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            row_count("interactions"),
            F.count_if(has_activity_type(BROWSE)).alias("browses"),
            F.count_if(has_activity_type(ADD_TO_CART)).alias("carts"),
            F.count_distinct("product_id").alias("products_seen"),
            F.max("activity_ts").alias("last_seen"),
        )
    )
    purchases = drop_null_revenue(transactions).filter(all_not_null("user_id"))
    spending = (
        purchases.groupBy("user_id", "category")
        .agg(row_count("purchases"), *sum_columns("revenue"))
        .groupBy("user_id")
        .agg(
            *sum_columns("purchases"),
            sum_revenue(),
            argmax_by("category", "revenue").alias("top_category"),
        )
    )
    peak_hours = select_peak_hour(
        count_purchases_by_hour(purchases, "user_id"), "user_id"
    ).select("user_id", "peak_hour")
    metric_cols = (
        "interactions",
        "browses",
        "carts",
        "products_seen",
        "purchases",
        "total_revenue",
    )
    return engagement.join(
        spending.join(peak_hours, "user_id", "left"), "user_id", "full"
    ).select(
        "user_id",
        *(coalesce_zero(col_name).alias(col_name) for col_name in metric_cols),
        "last_seen",
        "peak_hour",
        "top_category",
    )


def compute_rfm_scores(transactions: DataFrame) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, using the latest transaction versions.

    A score is the quintile of the value's minimum rank among all buyers, so tied values get the same score.
    """
    buyers = materialize(
        drop_null_timestamps(drop_null_revenue(get_latest_transactions(transactions)))
        .filter(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(
            F.to_date(F.max("transaction_ts")).alias("last_purchase_date"),
            row_count("purchases"),
            sum_revenue(),
        )
    )
    return _with_quantile_scores(
        buyers,
        recency_score=F.unix_date("last_purchase_date"),
        frequency_score=F.col("purchases"),
        monetary_score=F.col("total_revenue"),
    )


def compute_repeat_purchase_gaps(transactions: DataFrame) -> DataFrame:
    """Compute each category's buyer count, repeat buyer count, and exact median and 90th percentile purchase gap.

    A gap is the number of days between a user's consecutive purchase dates in the category.
    """
    purchase_dates = (
        drop_null_timestamps(transactions)
        .filter(all_not_null("user_id"))
        .select("category", "user_id", F.to_date("transaction_ts").alias("day"))
        .distinct()
    )
    # In both windows, partition size is bounded by the number of calendar days.
    buyer_window = Window.partitionBy("category", "user_id").orderBy("day")
    category_window = Window.partitionBy("category")
    histogram = (
        purchase_dates.withColumns(
            {
                "gap": F.datediff("day", F.lag("day").over(buyer_window)),
                "visit": F.row_number().over(buyer_window),
            }
        )
        .groupBy("category", "gap")
        .agg(
            F.count_if(F.col("visit") == 1).alias("buyers"),
            F.count_if(F.col("visit") == 2).alias("repeat_buyers"),
            F.count("gap").alias("n_gaps"),
        )
        .withColumn("reached", F.sum("n_gaps").over(category_window.orderBy("gap")))
        .withColumn("total", F.sum("n_gaps").over(category_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("reached") >= percent * F.col("total"), F.col("gap"))
        )

    return histogram.groupBy("category").agg(
        *sum_columns("buyers", "repeat_buyers", "n_gaps"),
        percentile(50).alias("median_gap_days"),
        percentile(90).alias("p90_gap_days"),
    )


def _with_quantile_scores(buyers: DataFrame, **measures: Column) -> DataFrame:
    """Add a quantile score for each measure. Bucket boundaries come from histograms to avoid a global sort of buyers."""
    values = buyers.select(
        *(value.cast(MONEY_TOTAL_TYPE).alias(name) for name, value in measures.items())
    )
    histograms = (
        values.unpivot([], None, "name", "value")
        .groupBy("name", "value")
        .agg(row_count("users"))
    )
    total_buyers = buyers.agg(F.count("*")).scalar()
    # Collect one row per measure and score above 1, holding the minimum value for that score.
    boundaries = (
        scan_in_slices(histograms, ["name"], ["value"], below=SumBefore(F.col("users")))
        .withColumn(
            "grade",
            F.call_function("div", RFM_BUCKETS * F.col("below"), total_buyers) + 1,
        )
        .filter("grade > 1")
        .groupBy("name", "grade")
        .agg(F.min("value"))
        .collect()
    )
    score_exprs = dict.fromkeys(measures, F.lit(1))
    for name, score, lower_bound in sorted(boundaries):
        score_exprs[name] = F.when(measures[name] >= lower_bound, score).otherwise(
            score_exprs[name]
        )
    return buyers.withColumns(score_exprs)
