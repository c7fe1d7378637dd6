"""Customer reports. The data is skewed: the walk-in account is one customer with a large share of all order lines."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_key
from starmart.functions.keys import all_not_null
from starmart.functions.money import from_cents, total_amount, total_cents
from starmart.operators.running import with_running_aggregates
from starmart.scratch import materialize

SCORE_LEVELS = 5


def customer_activity(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute ``recency_days``, ``order_count`` and ``sales_amount`` per customer from orders before ``as_of``."""
    return (
        lines.filter(F.isnotnull("customer_id") & (F.col("order_date") < as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_id").alias("order_count"),
            total_amount("sales").alias("sales_amount"),
        )
    )


def rfm_scores(lines: DataFrame, as_of: date) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5.

    Each score is based on the share of customers with a worse value. Exact score thresholds are computed from a
    running count over the distinct values. Comparing customers with these fifteen thresholds avoids sorting or
    joining the customer rows.
    """
    customers = materialize(customer_activity(lines, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("order_count"),
        "m_score": F.col("sales_amount"),
    }
    histogram = (
        customers.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
    )
    thresholds = (
        with_running_aggregates(
            histogram.count(), ["merit"], {"worse": F.col("count")}, group_by=["score"]
        )
        .withColumn(
            "level",
            F.floor(F.col("worse") * SCORE_LEVELS / max(customers.count(), 1)) + 1,
        )
        .groupBy("score", "level")
        .agg(F.min("merit"))
        .collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for score_name, level, threshold in sorted(thresholds):
        scores[score_name] = F.when(metrics[score_name] >= threshold, level).otherwise(
            scores[score_name]
        )
    return customers.withColumns(scores)


def running_sales(lines: DataFrame) -> DataFrame:
    """Number each customer's purchases chronologically, with days since the previous purchase and cumulative sales."""
    group_keys = ["customer_id", "order_date", "order_id"]
    purchases = (
        lines.filter(all_not_null(*group_keys))
        .groupBy(*group_keys)
        .agg(total_cents("sales").alias("cents"))
    )
    return with_running_aggregates(
        purchases,
        order_by=["order_date", "order_id"],
        sums={"purchases_before": F.lit(1), "cents_before": F.col("cents")},
        maxima={"previous_date": F.col("order_date")},
        group_by=["customer_id"],
    ).select(
        "customer_id",
        (F.col("purchases_before") + 1).alias("purchase_no"),
        "order_date",
        "order_id",
        from_cents("cents").alias("sales_amount"),
        F.datediff("order_date", "previous_date").alias("days_since_previous"),
        from_cents(F.col("cents_before") + F.col("cents")).alias("running_sales"),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month.

    Both windows have one row per month in each partition, so partition size is bounded by the number of months.
    """
    return (
        lines.filter(all_not_null("customer_id", "order_date"))
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month")
        .agg(F.count("*").alias("active_customers"))
        .select(
            month_key("first_month").alias("cohort_month"),
            F.months_between("month", "first_month").cast("int").alias("months_since"),
            "active_customers",
            F.max("active_customers")
            .over(Window.partitionBy("first_month"))
            .alias("cohort_size"),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
