"""Feature assembly and scoring helpers for Spark ML linear models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble columns into the ``features`` vector column that Spark ML estimators expect."""
    return array_to_vector(F.array(*features)).alias("features")


def linear_score(
    model: LogisticRegressionModel | GeneralizedLinearRegressionModel,
    features: Sequence[Column],
) -> Column:
    """Return a fitted model's linear predictor as a column expression, which avoids building a vector per row."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return sum(terms, F.lit(model.intercept))
