"""Data quality checks for the bronze table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_key, utc_date
from starmart.functions.keys import all_not_null, row_hash
from starmart.functions.money import safe_divide, sum_or_zero
from starmart.functions.spelling import plain_spelling
from starmart.operators.inspection import describe_schema
from starmart.operators.repeats import find_duplicates
from starmart.operators.running import with_running_aggregates
from starmart.schema import BATCH_KEY, LINE_TYPES

LATE_AFTER_DAYS = 30

# SQL predicates that match invalid order lines. Nulls only violate rules that explicitly check for them.
LINE_RULES = {
    "missing_key": "order_id IS NULL OR order_date IS NULL OR customer_id IS NULL OR product_id IS NULL",
    "missing_batch": "batch_id IS NULL OR arrival_time IS NULL",
    "discount_out_of_range": "discount NOT BETWEEN 0 AND 1",
    "units_without_sales": "quantity <> 0 AND sales = 0",
    "sales_without_units": "quantity = 0 AND sales <> 0",
    "signs_disagree": "(quantity < 0 AND sales > 0) OR (quantity > 0 AND sales < 0)",
    "profit_above_sales": "sales > 0 AND profit > sales",
    "negative_freight": "shipping_cost < 0",
    "booked_in_another_year": "year <> year(order_date)",
}


def profile(df: DataFrame) -> DataFrame:
    """Return each column's name, position and type, with exact row, null and distinct counts.

    The table is scanned once, and only each task's distinct values are shuffled.
    """
    value_exprs = ", ".join(
        _typed_value_expr(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    )
    is_null = F.isnull("whole") & F.isnull("fraction") & F.isnull("text")
    counts = (
        df.selectExpr(f"inline(array({value_exprs}))")
        .groupBy("column_no", "whole", "fraction", "text")
        .agg(F.count("*").alias("rows"))
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_null, F.col("rows"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    schema_df = describe_schema(df)
    return (
        schema_df.join(counts, "column_no", "left")
        .select(*schema_df.columns, *counts.columns[1:])
        .fillna(0)
    )


def _typed_value_expr(position: int, name: str, dtype: str) -> str:
    """Build a SQL struct with the value in a bigint, double or string field, to avoid casting numbers to strings."""
    value = "`" + name.replace("`", "``") + "`"
    bigint_exprs = {
        "int": value,
        "bigint": value,
        "date": f"unix_date({value})",
        "timestamp": f"unix_micros({value})",
    }
    bigint_expr = bigint_exprs.get(dtype, "NULL")
    double_expr = value if dtype in ("float", "double") else "NULL"
    string_expr = value if bigint_expr == double_expr == "NULL" else "NULL"
    fields = f"bigint({bigint_expr}) AS whole, double({double_expr}) AS fraction, string({string_expr}) AS text"
    return f"struct({position} AS column_no, {fields})"


def late_arrivals(
    lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the lag in days from order date to arrival, by market and arrival month.

    The exact median is computed from a histogram of lags, which stays small regardless of the number of lines.
    """
    lag, count = F.col("lag"), F.col("count")
    return (
        lines.filter(all_not_null("order_date", "arrival_time"))
        .withColumn("arrival_date", utc_date("arrival_time"))
        .withColumns(
            {
                "arrival_month": month_key("arrival_date"),
                "lag": F.datediff("arrival_date", "order_date"),
            }
        )
        .groupBy("market", "arrival_month", "lag")
        .count()
        .groupBy("market", "arrival_month")
        .agg(
            F.sum(count).alias("line_count"),
            sum_or_zero(F.when(lag > late_after_days, count)).alias("late_lines"),
            sum_or_zero(F.when(lag < 0, count)).alias("future_lines"),
            F.percentile(lag, 0.5, frequency=count).alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )


def rule_violations(
    lines: DataFrame, rules: Mapping[str, str] = LINE_RULES
) -> DataFrame:
    """Return the count, share and latest arrival time of the lines matching each rule's SQL violation predicate."""
    rule_stats = (
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(F.expr(predicate)).alias("line_count"),
            safe_divide(F.count_if(F.expr(predicate)), F.count("*")).alias(
                "line_share"
            ),
            F.max(F.when(F.expr(predicate), F.col("arrival_time"))).alias(
                "last_arrival"
            ),
        )
        for rule, predicate in rules.items()
    )
    return lines.agg(F.array(*rule_stats).alias("findings")).select(
        F.inline("findings")
    )


def resent_batches(lines: DataFrame) -> DataFrame:
    """Find batches whose lines exactly duplicate an earlier batch, and pair each with its original.

    A batch's fingerprint is two sums of its line hashes. Sums are order-independent and partially aggregated
    before the shuffle, so a batch's lines never need to be collected in one partition.
    """
    hash_sums = (
        F.sum(F.xxhash64(F.lit(salt), "digest").cast("decimal(28)"))
        for salt in range(2)
    )
    batches = (
        lines.withColumn("digest", row_hash(LINE_TYPES))
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("line_count"), F.struct(*hash_sums).alias("fingerprint")
        )
    )
    return find_duplicates(
        batches, ["line_count", "fingerprint"], order_by=["arrival_time", "batch_id"]
    ).select(*BATCH_KEY, "line_count", "original_batch_id", "original_arrival_time")


def batch_gaps(batches: DataFrame) -> DataFrame:
    """Find gaps in the ``batch_id`` sequence, which indicate batches that were lost or arrived without an ID.

    Negative IDs are excluded because they are synthetic rather than sequential.
    """
    batch_ids = batches.filter("batch_id >= 0").select("batch_id").distinct()
    return (
        with_running_aggregates(
            batch_ids, ["batch_id"], sums={}, maxima={"previous": F.col("batch_id")}
        )
        .filter("batch_id - previous > 1")
        .selectExpr(
            "previous + 1 AS first_missing",
            "batch_id - 1 AS last_missing",
            "batch_id - previous - 1 AS missing_batches",
        )
    )


def spelling_variants(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values in key ``columns`` that differ from a more common one only in case, whitespace or Unicode form.

    Keys are compared exactly, so each variant becomes a separate dimension member.
    """
    spellings = (
        lines.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("line_count"))
        .withColumns(
            {"plain": plain_spelling("spelling"), "rarity": -F.col("line_count")}
        )
    )
    return find_duplicates(
        spellings, ["column_name", "plain"], order_by=["rarity", "spelling"]
    ).select(
        "column_name",
        "spelling",
        "line_count",
        F.col("original_spelling").alias("usual_spelling"),
        F.col("original_line_count").alias("usual_line_count"),
    )
