"""Streaming jobs that load order lines into bronze, dimension tables and the warehouse."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.dates import utc_date
from starmart.functions.keys import row_hash
from starmart.model import WAREHOUSE_FACT, fact_sales
from starmart.operators.columns import union_with_flag, with_constants
from starmart.operators.dedupe import dedupe_by_key, distinct_rows
from starmart.operators.dimensions import Dimension
from starmart.operators.joins import null_safe_join
from starmart.operators.records import bronze_lines, check_headers, get_rejected_files
from starmart.schema import LINE_TYPES, to_ddl
from starmart.scratch import materialize
from starmart.sources.lake import Lake
from starmart.sources.landing import LandingFolder
from starmart.sources.table import KeyedTable
from starmart.sources.warehouse import FolderWarehouse
from starmart.streaming.runner import Checkpoint, configure_state_store


def ingest_stream(
    landing: LandingFolder,
    lake: Lake,
    checkpoint: Checkpoint,
    max_files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Append each new file's typed lines to bronze, or record its rejection reason in the rejected files table.

    The job is stateless and needs no shuffle. Bronze is written with Spark's file sink so downstream streams see only
    committed files. That sink has a single output, so rejections are written by a separate query.
    """
    if lake.bronze.locations() not in ([], [lake.bronze.path]):
        raise ValueError(
            f"{lake.bronze.path} is written by a batch ingest, whose versions would hide a stream's rows"
        )
    rejected_table = lake.rejected_files

    def write_rejections(rejected_df: DataFrame, label: str) -> None:
        """Append any rejections, including empty files, which trigger a micro-batch but produce no row in it."""
        empty_files = get_rejected_files(check_headers(landing.empty_files()))
        if rejected_table.exists():
            empty_files = empty_files.join(
                rejected_table.read(), ["file_name", "modified_at"], "anti"
            )
        all_rejected_df = materialize(rejected_df.union(empty_files))
        if not (rejected_table.exists() and all_rejected_df.isEmpty()):
            rejected_table.append(all_rejected_df, label)
            rejected_table.fold_appends()

    files = landing.stream(max_files_per_batch)
    return [
        checkpoint.child("lines").to_parquet(bronze_lines(files), lake.bronze.path),
        checkpoint.child("rejected_files").for_each_batch(
            get_rejected_files(check_headers(files)), write_rejections
        ),
    ]


def publish_facts(
    lines: DataFrame, warehouse: FolderWarehouse, checkpoint: Checkpoint
) -> StreamingQuery:
    """Append one fact per order line to the warehouse. Replayed micro-batches are detected by label and skipped."""

    def append_batch(facts: DataFrame, label: str) -> None:
        warehouse.append_once(WAREHOUSE_FACT, facts, label)

    return checkpoint.for_each_batch(fact_sales(lines), append_batch)


def dedupe_lines(
    lines: DataFrame,
    output_path: str,
    checkpoint: Checkpoint,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate order lines and append them to a Parquet folder, no matter how late a duplicate arrives.

    The state store holds a 32-byte hash per line, so each micro-batch does key lookups instead of scanning history.
    """

    def is_first_in_batch(hashes: pa.Array) -> pa.Array:
        """Flag first occurrences. Streaming ``dropDuplicates`` has no map-side combine, so hot keys would stall it."""
        return pa.array(~hashes.to_pandas().duplicated())

    hashed_df = lines.select(*LINE_TYPES, row_hash(LINE_TYPES).alias("digest"))
    is_first_udf = F.arrow_udf(is_first_in_batch, "boolean").asNondeterministic()
    deduped_df = (
        hashed_df.where(is_first_udf("digest"))
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    with configure_state_store(lines.sparkSession, state_partitions):
        return checkpoint.to_parquet(deduped_df, output_path)


def merge_members(
    dimension: Dimension,
    lines: DataFrame,
    table: KeyedTable,
    checkpoint: Checkpoint,
    load_date: date | None = None,
) -> StreamingQuery:
    """Merge new members from ``lines`` into a dimension table, leaving members that predate the stream unchanged.

    A new member takes its attributes and first-loaded date from its earliest line by arrival time, even if the
    stream delivers that line last. A lineage table stored with the checkpoint tracks each member's source line.
    Each micro-batch writes only new or changed members.
    """
    if dimension.surrogate:
        raise ValueError(
            f"{dimension.table} needs surrogate keys, which only the batch merge assigns"
        )
    lineage = KeyedTable(table.spark, checkpoint.child("origins").path, dimension.keys)
    if not lineage.exists():
        initial_df = (
            table.read()
            if table.exists()
            else table.spark.createDataFrame([], to_ddl(dimension.types))
        )
        table.replace(dedupe_by_key(initial_df, dimension.keys))
        lineage_defaults = {
            "arrival_time": F.lit(None).cast("timestamp"),
            "streamed": F.lit(False),
        }
        lineage.replace(
            table.read().select(*dimension.line_columns).withColumns(lineage_defaults)
        )

    def upsert_changes(batch_df: DataFrame, _label: str) -> None:
        existing_df = null_safe_join(
            lineage.read(),
            distinct_rows(batch_df, dimension.keys),
            dimension.keys,
            "semi",
        )
        earliest_df = dedupe_by_key(
            union_with_flag(batch_df, existing_df, "changed"),
            dimension.keys,
            ["streamed", "arrival_time"],
        )
        staged_version = lineage.stage_upsert(
            earliest_df.where("changed").drop("changed")
        )
        members = dimension.complete(lineage.read_versions(staged_version), load_date)
        if first_loaded_col := dimension.first_loaded:
            members = members.withColumn(
                first_loaded_col, F.coalesce(utc_date("arrival_time"), first_loaded_col)
            )
        table.upsert(members.select(*dimension.types))
        # Commit the lineage last so that an interrupted micro-batch detects the same changes on replay.
        lineage.commit(staged_version)

    source_df = with_constants(
        lines.select(*dimension.line_columns, "arrival_time"), {"streamed": True}
    )
    return checkpoint.child("position").for_each_batch(source_df, upsert_changes)
