"""Queries that run the models on a snapshot. Evaluated models hold out the snapshot's last full year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart.learning import baskets
from starmart.learning.clusters import cluster_customers
from starmart.learning.forecast import forecast_sales
from starmart.learning.freight import estimate_freight
from starmart.learning.identity import identity_groups
from starmart.learning.losses import score_losses
from starmart.learning.recommendations import recommend_products
from starmart.model import PRODUCT
from starmart.operators.calendar import FIRST_DAY
from starmart.operators.columns import union_by_name
from starmart.snapshot import YEAR_END, Snapshot

HOLDOUT_START = date(YEAR_END.year - 1, 1, 1)


def product_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of products that are ordered together, with their lift."""
    return baskets.product_pairs(Snapshot(spark, sf_dir).lines())


def frequent_subcategory_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all frequent itemsets of sub-categories that are ordered together."""
    return baskets.frequent_subcategory_sets(Snapshot(spark, sf_dir).lines())


def product_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the product ids in bronze and the stored dimension that are relistings of the same product."""
    snapshot = Snapshot(spark, sf_dir)
    listings = (
        df.select("product_id", "product_name")
        for df in (snapshot.lines(), snapshot.stored(PRODUCT))
    )
    return identity_groups(union_by_name(*listings))


def loss_line_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the loss probability of each holdout line without using its profit."""
    return score_losses(Snapshot(spark, sf_dir).lines(), HOLDOUT_START)


def shipping_cost_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate freight for lines where it is missing and, for evaluation, for holdout lines where it is known."""
    return estimate_freight(Snapshot(spark, sf_dir).lines(), HOLDOUT_START)


def customer_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and monetary value (RFM)."""
    return cluster_customers(Snapshot(spark, sf_dir).lines(), YEAR_END)


def monthly_sales_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each market's monthly sales forecast for the last full year, alongside the actuals."""
    return forecast_sales(
        Snapshot(spark, sf_dir).lines(), FIRST_DAY.year, HOLDOUT_START.year
    )


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend to each customer ten products that they have not purchased yet."""
    return recommend_products(Snapshot(spark, sf_dir).lines())
