"""Full and incremental ingestion of landing files into the bronze table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.columns import parse_text, with_constants
from starmart.operators.inspection import sample_text
from starmart.operators.records import (
    bronze_lines,
    check_headers,
    read_records,
    get_rejected_files,
    require_unique_batch_ids,
)
from starmart.operators.running import number_rows
from starmart.operators.sizing import repartition_if_small
from starmart.schema import BRONZE_TYPES, FILE_TYPES, INGESTED_TYPES, to_ddl
from starmart.scratch import materialize
from starmart.session import run_concurrently, small_file_settings, temporary_settings
from starmart.sources.lake import Lake
from starmart.sources.landing import Landing, LandingFolder
from starmart.sources.table import numbered_label

log = logging.getLogger(__name__)

REJECTED_MESSAGE = "rejected %d files; the reasons are in %s"

# Writer labels for bronze appends: one for loads with sequential batch IDs, one for loads that keep source lineage.
RENUMBERED_LOADS = "renumbered-load"
LOADS = "load"

INGESTED_FILE_TYPES = {
    "file_name": "string",
    "load_no": "int",
    "batch_no": "bigint",
    "landed_at": "timestamp",
}


@dataclass(frozen=True)
class IngestReport:
    """Summary of a full ingest: record count, resulting bronze schema and sample rows, and rejected files."""

    record_count: int
    schema: StructType
    sample: str
    rejected_files: DataFrame

    def __str__(self) -> str:
        return (
            f"read {self.record_count} records\n{self.schema.treeString()}{self.sample}"
        )


def ingest_bronze(landing: Landing, lake: Lake) -> IngestReport:
    """Overwrite bronze with the typed records of all landing files, and record the rejected files in the lake.

    The existing table is left unchanged if the job fails or the files contain no records.
    """
    if lake.ingested_files.exists():
        raise ValueError(
            f"the lake at {lake.root} is loaded file by file; a full ingest would renumber its batches"
        )

    def validate(lines_df: DataFrame) -> None:
        steps = [
            lambda: require_unique_batch_ids(lines_df),
            lambda: _report_rejected(landing, lines_df, lake),
        ]
        run_concurrently(lake.spark, steps)

    with temporary_settings(lake.spark, small_file_settings(lake.spark)):
        record_count = lake.bronze.replace_unless_empty(
            bronze_lines(repartition_if_small(landing.files())), validate
        )
    bronze_df = lake.bronze.read()
    report = IngestReport(
        record_count,
        bronze_df.schema,
        sample_text(bronze_df),
        lake.rejected_files.read(),
    )
    log.info("%s: %s", landing.path, report)
    return report


def _report_rejected(landing: Landing, lines_df: DataFrame, lake: Lake) -> None:
    lake.rejected_files.replace(
        get_rejected_files(check_headers(_find_rejection_candidates(landing, lines_df)))
    )
    if rejected_count := lake.rejected_files.read().count():
        log.warning(REJECTED_MESSAGE, rejected_count, lake.rejected_files.path)


def _find_rejection_candidates(landing: Landing, lines_df: DataFrame) -> DataFrame:
    """Return the files that may have been rejected.

    For a folder, re-read only files that produced no order lines. For an archive, a full scan is cheaper than a join.
    """
    if not isinstance(landing, LandingFolder):
        return landing.files()
    files_df = landing.open(
        landing.listing().join(
            lines_df.select("file_name").distinct(), "file_name", "anti"
        )
    )
    return (
        landing.spark.createDataFrame([], to_ddl(FILE_TYPES))
        if files_df is None
        else files_df
    )


def ingest_new_files(landing: Landing, lake: Lake, renumber: bool = True) -> None:
    """Append new files to bronze, assigning batch numbers in file name order after the current maximum.

    With ``renumber``, each order line gets its file's batch number as ``batch_id`` and landing time as
    ``arrival_time``. Otherwise, lineage matches a full ingest. Batch numbers are committed to ``lake.ingested_files``
    before the lines become visible, so an interrupted load resumes with the same numbers. Only new files are read,
    and each only once. A rejected file is retried only after it has been replaced.
    """
    writer = RENUMBERED_LOADS if renumber else LOADS
    with temporary_settings(lake.spark, small_file_settings(lake.spark)):
        listing_df = landing.listing()
        load_no, batch_no = _last_load(lake, writer)
        if load_no > (lake.bronze.position(writer) or 0):
            manifest_df = lake.ingested_files.read().filter(F.col("load_no") == load_no)
            if missing_file := manifest_df.join(
                listing_df, "file_name", "anti"
            ).first():
                raise FileNotFoundError(
                    f"load {load_no} broke off and cannot be finished without {missing_file.file_name}"
                )
            files_df = landing.open(listing_df.join(manifest_df, "file_name", "semi"))
            lake.bronze.append(
                _lines(files_df, manifest_df, renumber), numbered_label(writer, load_no)
            )

        new_files_df = landing.open(_find_new_files(listing_df, lake))
        if new_files_df is not None:
            _ingest_files(
                materialize(repartition_if_small(new_files_df)),
                lake,
                load_no + 1,
                batch_no + 1,
                writer,
            )


def ingested_record_counts(lake: Lake) -> DataFrame:
    """Return each file from :func:`ingest_new_files` with its load, batch number, landing time and bronze row count."""
    if not lake.ingested_files.exists():
        return lake.spark.createDataFrame(
            [], to_ddl(INGESTED_FILE_TYPES | {"record_count": "bigint"})
        )
    counts_df = (
        lake.bronze.read().groupBy("file_name").agg(F.count("*").alias("record_count"))
    )
    return (
        lake.ingested_files.read()
        .join(counts_df, "file_name", "left")
        .fillna({"record_count": 0})
    )


def _last_load(lake: Lake, writer: str) -> tuple[int, int]:
    """Return the highest load number and batch number recorded so far."""
    if lake.bronze.exists() and lake.bronze.position(writer) is None:
        raise ValueError(
            f"the lake at {lake.root} has a bronze table whose batches were numbered in another way"
        )
    manifest_df = lake.ingested_files.read_if_exists()
    return (
        (0, 0)
        if manifest_df is None
        else tuple(manifest_df.agg(F.max("load_no"), F.max("batch_no")).first())
    )


def _find_new_files(listing_df: DataFrame, lake: Lake) -> DataFrame:
    """Return the listed files that have been neither ingested nor rejected."""
    if (manifest_df := lake.ingested_files.read_if_exists()) is not None:
        listing_df = listing_df.join(manifest_df, "file_name", "anti")
    if (rejected_df := lake.rejected_files.read_if_exists()) is not None:
        listing_df = listing_df.join(rejected_df, ["file_name", "modified_at"], "anti")
    return listing_df


def _ingest_files(
    files_df: DataFrame, lake: Lake, load_no: int, first_batch_no: int, writer: str
) -> None:
    """Record the rejected files and append the accepted files to bronze as the next load."""
    header_checks_df = materialize(check_headers(files_df))
    accepted_count, rejected_count = header_checks_df.agg(
        F.count_if("accepted"), F.count_if(~F.col("accepted"))
    ).first()
    if rejected_count:
        lake.rejected_files.append(get_rejected_files(header_checks_df))
        log.warning(REJECTED_MESSAGE, rejected_count, lake.rejected_files.path)
    if not accepted_count:
        return
    accepted_df = header_checks_df.filter("accepted").select(
        "file_name", F.col("modified_at").alias("landed_at")
    )
    manifest_df = with_constants(
        number_rows(accepted_df, ["file_name"], "batch_no", first_batch_no),
        {"load_no": load_no},
    )
    manifest_table = lake.ingested_files
    staged_manifest = manifest_table.stage(
        manifest_df.select(*INGESTED_FILE_TYPES), "append"
    )
    lines_df = _lines(
        files_df,
        manifest_table.read_versions(staged_manifest),
        writer == RENUMBERED_LOADS,
    )
    staged_bronze = lake.bronze.stage(
        lines_df, "append", numbered_label(writer, load_no)
    )
    if writer == LOADS:
        require_unique_batch_ids(
            lake.bronze.read_versions(staged_bronze), manifest_table.read_if_exists()
        )
    manifest_table.commit(staged_manifest)
    lake.bronze.commit(staged_bronze)
    log.info("appended load %d to %s", load_no, lake.bronze.path)


def _lines(files_df: DataFrame, manifest_df: DataFrame, renumber: bool) -> DataFrame:
    if not renumber:
        return bronze_lines(files_df)
    lineage_columns = {
        "batch_id": F.col("batch_no"),
        "arrival_time": F.col("landed_at"),
    }
    records_df = read_records(files_df.join(manifest_df, "file_name")).withColumns(
        lineage_columns
    )
    return parse_text(records_df, BRONZE_TYPES).select(*INGESTED_TYPES)
