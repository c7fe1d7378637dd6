"""Row counts, samples and schema summaries for reporting on job output tables."""

from collections.abc import Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.columns import union_by_name

SAMPLE_ROWS = 5
SAMPLE_WIDTH = 24


def compare_row_counts(**sides: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``table_name`` with a row count column for each side. Missing or empty tables count as 0.

    All tables are counted in one job, and no Parquet columns are decoded.
    """
    tables = {
        (name, side): df
        for side, side_tables in sides.items()
        for name, df in side_tables.items()
    }
    tagged_dfs = (
        df.select(F.lit(name), F.lit(side)).toDF("table_name", "side")
        for (name, side), df in tables.items()
    )
    union_df = union_by_name(*tagged_dfs)
    all_table_names = union_df.sparkSession.createDataFrame(
        pa.table({"table_name": [name for name, _ in tables]})
    )
    counts = (F.count_if(F.col("side") == side).alias(side) for side in sides)
    return (
        union_df.unionByName(all_table_names, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(*counts)
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return compare_row_counts(row_count=tables)


def preview(
    rows: DataFrame, n: int = SAMPLE_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by`` with nulls last. Neither needs a full sort."""
    if order_by:
        rows = rows.orderBy(*map(F.asc_nulls_last, order_by))
    return rows.limit(n)


def sample_text(rows: DataFrame) -> str:
    """Format a few rows as a text table for job logs."""
    return pd.DataFrame(preview(rows).collect(), columns=rows.columns).to_string(
        index=False, max_colwidth=SAMPLE_WIDTH
    )


def describe_schema(rows: DataFrame) -> DataFrame:
    """Return the ``column_name``, ``column_no`` (1-based) and ``data_type`` of each column."""
    names, dtypes = zip(*rows.dtypes)
    ordinals = pa.array(range(1, len(names) + 1), pa.int32())
    return rows.sparkSession.createDataFrame(
        pa.table({"column_name": names, "column_no": ordinals, "data_type": dtypes})
    )
