"""Predict which order lines are unprofitable.

A sale makes a loss when its discount exceeds its list-price margin; for a return the sign is reversed. The model
estimates each sub-category's list margin, then fits a logistic regression on the discount in excess of that margin.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import is_finite
from starmart.learning.linear import feature_vector, linear_score
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

# Discounts are rounded to multiples of 1 / RATE_STEPS, which bounds the number of distinct training examples.
RATE_STEPS = 1000

# Keeps the coefficients finite when the training data is linearly separable.
REGULARIZATION = 1e-4
TOLERANCE = 1e-4


def score_losses(lines: DataFrame, cutoff: date) -> DataFrame:
    """Train on lines before ``cutoff`` and return those from ``cutoff`` on with ``is_loss`` and ``loss_probability``.

    Lines with identical features are first aggregated into weighted examples, so the regression iterates over the
    aggregates and training scans the lines only once.
    """
    labelled = _add_features(lines.filter(is_finite("profit"))).withColumn(
        "is_loss", F.col("profit") < 0
    )
    examples = materialize(
        _aggregate_examples(labelled.filter(F.col("order_date") < cutoff))
    )
    margins = examples.groupBy("sub_category").agg(
        F.try_divide(F.sum("margin_sum"), F.sum("priced")).alias("margin")
    )
    log_odds = (
        F.lit(0.0)
        if examples.isEmpty()
        else _fit_log_odds(lookup_join(examples, margins, ["sub_category"]))
    )
    return lookup_join(
        labelled.filter(F.col("order_date") >= cutoff), margins, ["sub_category"]
    ).select(
        "order_id",
        "product_id",
        "order_date",
        "is_loss",
        (1 / (1 + F.exp(-log_odds))).alias("loss_probability"),
    )


def _add_features(lines: DataFrame) -> DataFrame:
    """Add the discount ``rate`` (null if outside [0, 1]) and ``direction`` (1 for a sale, -1 for a return)."""
    discount = F.col("discount")
    is_return = F.coalesce(F.nullifzero("sales"), "quantity") < 0
    rate = F.when(discount.between(0, 1), F.rint(discount * RATE_STEPS) / RATE_STEPS)
    return lines.withColumns(
        {"rate": rate, "direction": F.when(is_return, -1.0).otherwise(1.0)}
    )


def _aggregate_examples(train_df: DataFrame) -> DataFrame:
    list_margin = 1 - (1 - F.try_divide("profit", "sales")) * (1 - F.col("rate"))
    valid_margin = F.when(F.abs(list_margin) <= 1, list_margin)
    return train_df.groupBy("sub_category", "rate", "direction", "is_loss").agg(
        F.count("*").alias("weight"),
        F.sum(valid_margin).alias("margin_sum"),
        F.count(valid_margin).alias("priced"),
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    excess_discount = F.col("rate") - F.col("margin")
    fallback_rate = F.when(F.isnull("margin"), F.col("rate"))
    base_features = (
        F.zeroifnull(excess_discount),
        F.zeroifnull(fallback_rate),
        F.isnull(excess_discount).cast("double"),
    )
    features = [F.col("direction") * feature for feature in base_features]
    regression = LogisticRegression(
        family="binomial", weightCol="weight", regParam=REGULARIZATION, tol=TOLERANCE
    )
    label = F.col("is_loss").cast("double").alias("label")
    return linear_score(
        regression.fit(examples.select(feature_vector(features), label, "weight")),
        features,
    )
