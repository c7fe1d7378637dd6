"""Find the source rows missing from a target table so that loads are idempotent.

Order lines have no primary key and may contain valid duplicates, so they are compared by batch.
"""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import sum_or_zero
from starmart.operators.columns import union_with_flag, union_by_name
from starmart.operators.joins import lookup_join
from starmart.operators.repeats import except_all
from starmart.schema import BATCH_KEY
from starmart.scratch import materialize


class RecheckPolicy(Enum):
    """Which batches already in the target to compare row by row. The rest are treated as fully loaded."""

    NONE = "false"
    SHORT = "held_rows < due_rows"
    ALL = "due_rows > 0"


def find_missing_rows(
    source: DataFrame,
    target: DataFrame,
    recheck: RecheckPolicy,
    target_counts: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Return the ``source`` rows missing from ``target``, and their count.

    The result no longer depends on ``target``, so the target can safely be modified afterwards.

    The two sides are first compared by row count per batch. ``target_counts`` supplies the ``row_count`` of each target
    batch if it is known without a scan. A load adds few batches, so selecting their rows rarely needs a shuffle.
    """
    if target_counts is None:
        target_counts = target.select(*BATCH_KEY, F.lit(1).alias("row_count"))
    is_new = F.col("held_rows") == 0
    batches = materialize(
        union_with_flag(source.select(*BATCH_KEY), target_counts, "is_due")
        .groupBy(*BATCH_KEY)
        .agg(
            F.count_if("is_due").alias("due_rows"),
            sum_or_zero("row_count").alias("held_rows"),
        )
        .filter(is_new | F.expr(recheck.value))
    )
    recheck_id = F.when(~is_new, F.col("batch_id"))
    new_row_count, recheck_batch_count, min_batch_id, max_batch_id = batches.agg(
        sum_or_zero(F.when(is_new, F.col("due_rows"))),
        F.count_if(~is_new),
        F.min(recheck_id),
        F.max(recheck_id),
    ).first()
    new_df = lookup_join(source, batches.filter(is_new), BATCH_KEY, "semi")
    if not recheck_batch_count:
        return new_df, new_row_count

    recheck_df = batches.filter(~is_new)
    target = target.filter(
        F.isnull("batch_id") | F.col("batch_id").between(min_batch_id, max_batch_id)
    )
    missing_df = materialize(
        except_all(
            lookup_join(source, recheck_df, BATCH_KEY, "semi"),
            lookup_join(target, recheck_df, BATCH_KEY, "semi"),
        )
    )
    return union_by_name(new_df, missing_df), new_row_count + missing_df.count()
