"""Column names and types of an order line at each stage of a load."""

from collections.abc import Mapping

# Order line headers as they appear in the sales files, in file order.
LINE_HEADERS = (
    "Order.ID",
    "Order.Date",
    "Customer.ID",
    "Customer.Name",
    "Product.ID",
    "Product.Name",
    "Sales",
    "Quantity",
    "Profit",
    "Discount",
    "Shipping.Cost",
    "Category",
    "Sub.Category",
    "City",
    "State",
    "Country",
    "Region",
    "Segment",
    "Order.Priority",
    "Ship.Mode",
    "Year",
    "Market",
)


def normalize_name(header: str) -> str:
    """Convert a header to a column name by trimming it, lowercasing it and replacing dots with underscores."""
    return header.strip().lower().replace(".", "_")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


LINE_COLUMNS = tuple(map(normalize_name, LINE_HEADERS))

MEASURE_TYPES = {
    "sales": "double",
    "quantity": "int",
    "profit": "double",
    "discount": "double",
    "shipping_cost": "double",
}

# Order line columns that are parsed into non-string types.
PARSED_TYPES = {"order_date": "date", **MEASURE_TYPES, "year": "int"}

LINE_TYPES = {name: PARSED_TYPES.get(name, "string") for name in LINE_COLUMNS}

# Optional batch metadata that a source system may add to each order line.
LINEAGE_TYPES = {
    "batch_id": "bigint",
    "arrival_time": "timestamp",
    "simulated_customer_group": "string",
    "event_time": "string",
}

# Schema for landing files, with one row per file.
FILE_TYPES = {"file_name": "string", "modified_at": "timestamp", "content": "string"}

BRONZE_TYPES = LINE_TYPES | LINEAGE_TYPES

# The ingest jobs also record the source file of each order line.
INGESTED_TYPES = BRONZE_TYPES | {"file_name": "string"}

# Source systems reuse batch IDs, so a batch is identified by a composite key of ID and arrival time.
BATCH_KEY = ("batch_id", "arrival_time")

# Maps each fact column to its source order line column and data type.
FACT_SOURCES = {
    "order_id": ("order_id", "string"),
    "customer_id": ("customer_id", "string"),
    "product_id": ("product_id", "string"),
    "city": ("city", "string"),
    "state": ("state", "string"),
    "country": ("country", "string"),
    "date_key": ("date_key", "int"),
    "sales_amount": ("sales", "double"),
    "quantity": ("quantity", "int"),
    "profit_amount": ("profit", "double"),
    "discount_rate": ("discount", "double"),
    "shipping_cost": ("shipping_cost", "double"),
    "batch_id": ("batch_id", "bigint"),
    "arrival_time": ("arrival_time", "timestamp"),
}

FACT_TYPES = {name: data_type for name, (_, data_type) in FACT_SOURCES.items()}
