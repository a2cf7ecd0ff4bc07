"""Logistic regression whose fitted model is a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE_PENALTY = 0.001

# Weights are rounded to keep scores reproducible; further digits depend on the order in which task results are summed.
WEIGHT_DIGITS = 6


def fit_logistic_regression(
    train_df: DataFrame, label_col: str, features: Sequence[Column]
) -> Column:
    """Fit a model of the boolean ``label_col`` on ``features`` and return its predicted probability as an expression.

    Falls back to the Laplace-smoothed positive rate if the training data does not contain both classes.
    """
    total_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if positive_count in (0, total_count):
        return F.lit((positive_count + 1) / (total_count + 2))
    feature_vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    )
    assembled_df = train_df.select(
        feature_vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY).fit(assembled_df)
    intercept, *weights = (
        round(float(weight), WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    return 1 / (1 + F.exp(-log_odds))
