"""Impute the shipping cost of order lines where it is 0 or null after cleaning.

Freight is modelled as a fraction of sales that depends on ship mode and order priority and decreases as a line's
sales increase. The relationship is linear in log space.
"""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import is_finite
from starmart.learning.linear import feature_vector, linear_score
from starmart.operators.frequent import find_frequent_values
from starmart.operators.joins import lookup_join
from starmart.scratch import materialize

CATEGORICAL_COLUMNS = ["ship_mode", "order_priority"]

# Rarer categories are not one-hot encoded, which bounds the feature count. Their mean residual corrects for them later.
MIN_CATEGORY_SHARE = 0.005
REGULARIZATION = 1e-3

# Pseudo-count that shrinks corrections toward zero, so a rare value such as a typo gets almost no correction.
PRIOR_LINES = 10

# Log values are clamped to this magnitude so that exp() returns a finite, positive double.
LOG_LIMIT = 700.0


def estimate_freight(order_lines: DataFrame, cutoff: date) -> DataFrame:
    """Predict ``estimated_cost`` for sales with no known shipping cost, training on known costs before ``cutoff``.

    Imputed rows have ``row_kind`` set to ``missing``. Rows with a known cost on or after ``cutoff`` are also returned,
    as ``test`` rows for evaluating the model.
    """
    sales_lines = order_lines.filter(_is_positive("sales"))
    has_cost = _is_positive("shipping_cost")
    is_training = has_cost & (F.col("order_date") < cutoff)
    log_cost = F.col("log_cost")
    estimated = sales_lines.withColumn(
        "log_cost", F.ln("sales") + _fit_log_rate(sales_lines.filter(is_training))
    )
    for column in CATEGORICAL_COLUMNS:
        correction = F.sum(F.ln("shipping_cost") - log_cost) / (
            F.count("*") + PRIOR_LINES
        )
        corrections = materialize(
            estimated.filter(is_training)
            .groupBy(column)
            .agg(correction.alias("correction"))
        )
        joined = lookup_join(estimated, corrections, [column], keys_from=sales_lines)
        estimated = joined.withColumn(
            "log_cost", log_cost + F.zeroifnull("correction")
        ).drop("correction")
    return estimated.filter(~has_cost | (F.col("order_date") >= cutoff)).select(
        "order_id",
        "product_id",
        F.when(has_cost, "test").otherwise("missing").alias("row_kind"),
        "sales",
        "shipping_cost",
        F.exp(F.greatest(F.lit(-LOG_LIMIT), F.least(F.lit(LOG_LIMIT), log_cost))).alias(
            "estimated_cost"
        ),
    )


def _is_positive(column: str) -> Column:
    return is_finite(column) & (F.col(column) > 0)


def _fit_log_rate(train_df: DataFrame) -> Column:
    """Fit log(cost / sales) and return the prediction expression. The fit solves the normal equations in one pass."""
    frequent = find_frequent_values(
        train_df.unpivot([], CATEGORICAL_COLUMNS, "name", "value"), MIN_CATEGORY_SHARE
    ).collect()
    if not frequent and train_df.isEmpty():
        return F.lit(0.0)
    indicators = [
        F.equal_null(row.name, F.lit(row.value)).cast("double")
        for row in sorted(frequent, key=str)
    ]
    features = [F.ln("sales"), *indicators]
    examples = train_df.select(
        feature_vector(features), (F.ln("shipping_cost") - F.ln("sales")).alias("label")
    )
    return linear_score(
        GeneralizedLinearRegression(regParam=REGULARIZATION).fit(examples), features
    )
