"""Retail star schema: four dimensions derived from order lines, a date dimension and a line-grain fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmart.functions.dates import date_key
from starmart.operators.columns import (
    cast_rename,
    normalize_columns,
    parse_temporal,
    require_columns,
)
from starmart.operators.dimensions import Dimension
from starmart.operators.joins import lookup_join_all
from starmart.schema import BATCH_KEY, FACT_SOURCES, LINE_COLUMNS

# The source feed has no customer or order types, so every customer is "Retail" and every order is "Standard".
CUSTOMER = Dimension(
    "customer",
    keys=("customer_id",),
    attributes=("customer_name", "segment"),
    constants={"customer_type": "Retail"},
    first_loaded="created_date",
)
PRODUCT = Dimension(
    "product",
    keys=("product_id",),
    attributes=("product_name", "category", "sub_category"),
    derived={"product_category_code": "replace(category, ' ', '_')"},
)
LOCATION = Dimension(
    "location",
    keys=("city", "state", "country"),
    attributes=("region",),
    surrogate="location_key",
)
ORDER = Dimension(
    "order",
    keys=("order_id",),
    attributes=("order_priority", "ship_mode"),
    constants={"order_type": "Standard"},
)
DIMENSIONS = (CUSTOMER, PRODUCT, LOCATION, ORDER)
KEY_COLUMNS = tuple(key for dimension in DIMENSIONS for key in dimension.keys)

CALENDAR_TABLE = "dim_date"
FACT_TABLE = "fact_sales"

# Warehouse tables use the gold table names in upper case.
WAREHOUSE_FACT = FACT_TABLE.upper()

# Join keys from the fact table to each of the five dimension tables.
TABLE_KEYS = {CALENDAR_TABLE: ("date_key",)} | {
    dimension.table: dimension.keys for dimension in DIMENSIONS
}
STAR_TABLES = (*TABLE_KEYS, FACT_TABLE)


def conform_lines(bronze_df: DataFrame) -> DataFrame:
    """Normalize and validate a bronze table's columns from any writer, and parse its order date and arrival time."""
    normalized_df = require_columns(
        normalize_columns(bronze_df), LINE_COLUMNS + BATCH_KEY
    )
    return parse_temporal(
        normalized_df, dates=["order_date"], timestamps=["arrival_time"]
    )


def fact_sales(lines: DataFrame) -> DataFrame:
    """Build one fact row per order line, with natural keys, date key, five measures and batch columns.

    No rows are dropped and no nulls are filled.
    """
    return cast_rename(
        lines.withColumn("date_key", date_key("order_date")), FACT_SOURCES
    )


def join_star(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the fact table with the day name and the customer, product, location and order attributes."""
    fact_df = tables[FACT_TABLE]
    # Join the largest dimensions first so that shuffle joins move the narrowest rows.
    lookups = {
        dim.keys: tables[dim.table].select(*dim.line_columns)
        for dim in (ORDER, CUSTOMER, PRODUCT, LOCATION)
    }
    date_lookup = {("date_key",): tables[CALENDAR_TABLE].select("date_key", "day_name")}
    joined_df = lookup_join_all(fact_df, lookups | date_lookup, growing=[ORDER.keys])
    return joined_df.select(
        *fact_df.columns,
        "day_name",
        *(name for dim in DIMENSIONS for name in dim.attributes)
    )
