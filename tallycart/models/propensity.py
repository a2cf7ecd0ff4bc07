"""Purchase propensity model for cart additions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycart.functions.clock import day_start
from tallycart.functions.measures import coalesce_zero, row_count
from tallycart.models.logistic import fit_logistic_regression
from tallycart.operators.carts import (
    CART_CONVERSION_WINDOW,
    get_cart_additions,
    cart_outcomes,
    get_eligible_purchases,
)
from tallycart.operators.facts import USER_PRODUCT_KEY, all_not_null
from tallycart.plans.joins import lookup_join
from tallycart.storage.scratch import materialize

# Pseudo-counts that smooth per-user and per-product conversion rates towards the global rate.
USER_PRIOR_CARTS = 5
PRODUCT_PRIOR_CARTS = 10


def predict_cart_purchase_propensity(
    activity: DataFrame, transactions: DataFrame, cutoff: date
) -> DataFrame:
    """Return each cart from ``cutoff`` onwards, whether it was ``bought`` within a day, and the predicted ``probability``.

    Features are the historical conversion log odds of the user and the product; new users and products default to the
    global rate. The model is trained on carts whose conversion window closed before the cutoff.
    """
    carts = materialize(
        cart_outcomes(
            get_cart_additions(activity), get_eligible_purchases(transactions)
        ).select(
            *USER_PRODUCT_KEY,
            "cart_ts",
            all_not_null("transaction_id").alias("bought"),
            (F.col("cart_ts") + CART_CONVERSION_WINDOW < day_start(cutoff)).alias(
                "is_history"
            ),
        )
    )
    history = carts.filter("is_history")
    (base_rate,) = history.agg((F.count_if("bought") + 1) / (F.count("*") + 2)).first()
    carts = _with_historical_log_odds(
        carts, history, "user", base_rate, USER_PRIOR_CARTS
    )
    carts = materialize(
        _with_historical_log_odds(
            carts, history, "product", base_rate, PRODUCT_PRIOR_CARTS
        )
    )

    probability = fit_logistic_regression(
        carts.filter("is_history"),
        "bought",
        [F.col("user_odds"), F.col("product_odds")],
    )
    scoring_df = carts.filter(F.col("cart_ts") >= day_start(cutoff))
    return scoring_df.select(
        *USER_PRODUCT_KEY, "cart_ts", "bought", probability.alias("probability")
    )


def _with_historical_log_odds(
    carts: DataFrame,
    history: DataFrame,
    entity: str,
    base_rate: float,
    prior_carts: int,
) -> DataFrame:
    """Add the smoothed, leave-one-out log odds of conversion over past carts of the same user or product."""
    join_key = f"{entity}_id"
    entity_stats = history.groupBy(join_key).agg(
        row_count("past_carts"), F.count_if("bought").alias("past_sales")
    )
    self_count = F.col("is_history").cast("int")
    smoothed_carts = coalesce_zero("past_carts") - self_count + prior_carts
    smoothed_sales = (
        coalesce_zero("past_sales")
        - self_count * F.col("bought").cast("int")
        + prior_carts * base_rate
    )
    log_odds = F.log(smoothed_sales / (smoothed_carts - smoothed_sales)).alias(
        f"{entity}_odds"
    )
    return lookup_join(carts, entity_stats, [join_key], "left").select(
        *carts.columns, log_odds
    )
