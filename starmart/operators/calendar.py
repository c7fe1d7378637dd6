"""The calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key

# Default date range of the calendar.
FIRST_DAY = date(2011, 1, 1)
LAST_DAY = date(2015, 12, 31)

# Days of the week run from 1 (Sunday) to 7 (Saturday). Weeks are ISO weeks, so 2011-01-01 falls in week 52.
DAY_ATTRIBUTES = (
    "year(date) AS year",
    "month(date) AS month",
    "day(date) AS day",
    "date_format(date, 'EEEE') AS day_name",
    "dayofweek(date) AS day_of_week",
    "weekofyear(date) AS week_of_year",
    "quarter(date) AS quarter",
    "weekday(date) >= 5 AS is_weekend",
)


def dim_date(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension with one row per day from ``start_date`` to ``end_date``, inclusive.

    A single partition is enough, since a century has only 36,525 days.
    """
    if end_date < start_date:
        raise ValueError(
            f"the calendar cannot end on {end_date}, before it starts on {start_date}"
        )
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    dates = offsets.selectExpr(f"date_add(DATE '{start_date}', int(id)) AS date")
    return dates.withColumn("date_key", date_key("date")).selectExpr(
        "date_key", "date", *DAY_ATTRIBUTES
    )


def expand_date_range(
    lines: DataFrame, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> tuple[date, date]:
    """Extend the date range to cover all order dates, rounding any extended bound out to a year boundary."""
    earliest, latest = lines.agg(F.min("order_date"), F.max("order_date")).first()
    if earliest is not None and earliest < start_date:
        start_date = date(earliest.year, 1, 1)
    if latest is not None and latest > end_date:
        end_date = date(latest.year, 12, 31)
    return start_date, end_date
