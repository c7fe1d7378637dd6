"""Helpers for filtering documents by id while shuffling as little text as possible."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.scratch import materialize

# A broadcast table of this many ids takes about 60 MB.
MAX_BROADCAST_IDS = 1_000_000


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold`` of ``num_folds`` deterministic folds. A null id is in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def filter_by_id(
    docs: DataFrame,
    ids: DataFrame,
    how: str,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Filter ``docs`` with a ``semi`` or ``anti`` join to ``ids`` on ``doc_id``. Null ids never match.

    The ids are counted eagerly. Small sets are broadcast to avoid shuffling text; larger sets use a shuffle hash join,
    which avoids a sort.
    """
    join_key = unique_column_name(docs, "id")
    ids = materialize(ids.select(F.col("doc_id").alias(join_key)).distinct())
    strategy = "broadcast" if ids.count() <= max_broadcast_ids else "shuffle_hash"
    return docs.join(ids.hint(strategy), F.col("doc_id") == F.col(join_key), how)
