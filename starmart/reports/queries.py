"""Report queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from starmart.model import CUSTOMER, LOCATION, ORDER, PRODUCT, fact_sales
from starmart.operators.calendar import expand_date_range, dim_date
from starmart.operators.dimensions import merge_dimension
from starmart.reports import customers, estimates, products, sales, star
from starmart.snapshot import YEAR_END, Snapshot


def quarterly_category_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales, profit and units by quarter and category, using a star schema built from bronze."""
    lines = Snapshot(spark, sf_dir).lines()
    calendar = dim_date(spark, *expand_date_range(lines))
    return star.quarterly_category_sales(
        fact_sales(lines), merge_dimension(PRODUCT, None, lines), calendar
    )


def geography_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up warehouse sales by region, country, state and city, with subtotals."""
    snapshot = Snapshot(spark, sf_dir)
    return star.geography_rollup(snapshot.warehouse_facts(), snapshot.stored(LOCATION))


def segment_category_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate warehouse sales and customer counts by customer segment and product category, with all subtotals."""
    snapshot = Snapshot(spark, sf_dir)
    return star.segment_category_cube(
        snapshot.warehouse_facts(), snapshot.stored(CUSTOMER), snapshot.stored(PRODUCT)
    )


def shipping_by_mode_priority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare shipping cost with sales in the warehouse, by order priority and ship mode."""
    snapshot = Snapshot(spark, sf_dir)
    return star.shipping_by_mode_priority(
        snapshot.warehouse_facts(), snapshot.stored(ORDER)
    )


def daily_sales_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report warehouse sales for every date in the default calendar, with a trailing 7-day total."""
    return star.daily_sales(Snapshot(spark, sf_dir).warehouse_facts(), dim_date(spark))


def monthly_sales_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly sales and year-over-year growth per market."""
    return sales.monthly_growth(Snapshot(spark, sf_dir).lines())


def discount_profit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report profitability by sub-category and discount rate."""
    return sales.discount_profit(Snapshot(spark, sf_dir).lines())


def order_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the size and value of each order."""
    return sales.order_totals(Snapshot(spark, sf_dir).lines())


def top_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten products by sales per market and year."""
    return products.top_products(Snapshot(spark, sf_dir).lines())


def product_abc_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign ABC classes to products by cumulative sales share."""
    return products.abc_classes(Snapshot(spark, sf_dir).lines())


def customer_rfm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) as of the end of the last full year."""
    return customers.rfm_scores(Snapshot(spark, sf_dir).lines(), YEAR_END)


def customer_running_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number each customer's purchases chronologically, with cumulative lifetime sales."""
    return customers.running_sales(Snapshot(spark, sf_dir).lines())


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    return customers.cohort_retention(Snapshot(spark, sf_dir).lines())


def approx_dimension_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct customers, products, orders and locations per month in bronze."""
    return estimates.estimate_dimension_sizes(Snapshot(spark, sf_dir).lines())


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per market."""
    return estimates.order_value_quantiles(Snapshot(spark, sf_dir).lines())


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hot keys: customers, products and cities with a disproportionate share of all order lines."""
    return estimates.find_heavy_hitters(
        Snapshot(spark, sf_dir).lines(), ["customer_id", "product_id", "city"]
    )
