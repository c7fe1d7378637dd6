"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.learning.linear import feature_vector
from starmart.reports.customers import customer_activity
from starmart.scratch import materialize

RFM_FEATURES = ("recency_days", "order_count", "sales_amount")
CELLS_PER_STDDEV = 50
SEED = 1

# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100


def cluster_customers(
    order_lines: DataFrame, as_of: date, num_clusters: int = 5
) -> DataFrame:
    """Return each customer's recency, order count and sales, with the ``cluster_no`` assigned by k-means.

    The three features are log-transformed and standardised. Centroids are fitted to the weighted cells of a fine grid,
    so iteration cost does not scale with the number of customers. Each customer is assigned to the nearest centroid.
    """
    customers = materialize(customer_activity(order_lines, as_of))
    features = _standardised_features(customers)
    if not features:
        return customers.withColumn("cluster_no", F.lit(0))

    grid_cells = customers.groupBy(
        *(F.floor(feature * CELLS_PER_STDDEV) for feature in features)
    ).agg(
        feature_vector([F.avg(feature) for feature in features]),
        F.count("*").alias("weight"),
    )
    kmeans = KMeans(
        k=num_clusters,
        weightCol="weight",
        predictionCol="cluster_no",
        seed=SEED,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    model = kmeans.fit(grid_cells.select("features", "weight"))
    return model.transform(customers.select("*", feature_vector(features))).drop(
        "features"
    )


def _standardised_features(customers: DataFrame) -> list[Column]:
    """Log-transform the RFM features and scale them to zero mean and unit variance, dropping constant features."""
    log_features = [F.log1p(F.greatest(feature, F.lit(0))) for feature in RFM_FEATURES]
    stats = customers.agg(
        *(
            F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x))
            for x in log_features
        )
    ).first()
    return [
        (x - mean) / stddev
        for x, (mean, stddev, has_variance) in zip(log_features, stats)
        if has_variance
    ]
