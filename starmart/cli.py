"""Command-line interface with one subcommand per job. Cluster settings come from ``spark-submit`` or ``--conf``."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from pathlib import Path

from pyspark.sql import SparkSession

from starmart.catalog import snapshot_queries
from starmart.model import FACT_TABLE, WAREHOUSE_FACT
from starmart.plans.compaction import ROWS_PER_FILE, compact_by_date
from starmart.plans.etl import resume_etl, run_etl
from starmart.plans.export import land_extract
from starmart.plans.incremental import run_incremental_etl
from starmart.plans.ingest import ingest_bronze, ingest_new_files
from starmart.plans.placeholders import (
    add_placeholders,
    fill_placeholders,
    inferred_members,
)
from starmart.plans.publish import publish_dimensions, publish_star, republish_batches
from starmart.plans.star import build_star
from starmart.plans.withdrawal import withdraw_batches
from starmart.quality.audit import audit
from starmart.session import start_session
from starmart.sources.archive import LandingArchive
from starmart.sources.extract import RECORDS_PER_FILE
from starmart.sources.lake import Lake
from starmart.sources.landing import Landing, LandingFolder
from starmart.sources.warehouse import (
    CatalogWarehouse,
    ConnectorWarehouse,
    FolderWarehouse,
    Warehouse,
)
from starmart.streaming.load import ingest_stream
from starmart.streaming.runner import Checkpoint, await_all


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a CSV export and write it to the landing folder as small files."""
    land_extract(
        spark,
        args.export,
        args.landing,
        None,
        args.customer_group,
        args.max_records,
        args.splittable,
    )


def pack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the landing folder's new files to its Parquet archive."""
    LandingArchive(spark, args.archive).add(LandingFolder(spark, args.landing))


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the bronze table with the records from all landing files."""
    ingest_bronze(
        _get_landing(spark, args), Lake(spark, args.lake)
    ).rejected_files.show(truncate=False)


def ingest_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append files that have not been ingested yet to the bronze table."""
    ingest_new_files(_get_landing(spark, args), Lake(spark, args.lake))


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest landing files as a stream, processing each file exactly once."""
    lake = Lake(spark, args.lake)
    checkpoint = Checkpoint(lake.path("checkpoints", "ingest"), args.interval)
    await_all(
        ingest_stream(
            LandingFolder(spark, args.landing), lake, checkpoint, args.max_files
        )
    )


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build or refresh the six gold tables from bronze."""
    build_star(
        Lake(spark, args.lake, args.bronze), args.load_date, args.widen_calendar
    ).changes().show()


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the warehouse dimensions and append any missing fact batches."""
    publish_star(
        Lake(spark, args.lake), _get_warehouse(spark, args), args.complete_batches
    ).show()


def republish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the warehouse fact table by replacing every batch that exists in the lake."""
    lake = Lake(spark, args.lake)
    republish_batches(lake.gold[FACT_TABLE].read(), _get_warehouse(spark, args), lake)


def withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back the batches that arrived within a date range, in both the lake and the warehouse."""
    start, end = (
        datetime.combine(day, time(), UTC)
        for day in (args.arrived_from, args.arrived_before)
    )
    withdraw_batches(
        Lake(spark, args.lake), _get_warehouse(spark, args), start, end
    ).show()


def infer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add inferred dimension members for orphaned warehouse facts, and backfill those found in bronze."""
    lake = Lake(spark, args.lake)
    warehouse = _get_warehouse(spark, args)
    facts = warehouse.read(WAREHOUSE_FACT)
    add_placeholders(lake, facts, args.load_date)
    fill_placeholders(lake)
    publish_dimensions(lake, warehouse)
    inferred_members(lake, facts).show()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a folder warehouse's fact table into fewer files, sorted by date."""
    print(
        compact_by_date(
            FolderWarehouse(spark, args.to_folder).table(WAREHOUSE_FACT), args.max_rows
        )
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the pipeline end to end: ingest, build and publish."""
    job = run_incremental_etl if args.incremental else run_etl
    lake = Lake(spark, args.lake)
    job(
        _get_landing(spark, args),
        lake,
        _get_warehouse(spark, args),
        args.load_date,
        args.widen_calendar,
    ).show()


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume the latest full run from the stage where it stopped."""
    resume_etl(
        _get_landing(spark, args),
        Lake(spark, args.lake),
        _get_warehouse(spark, args),
        args.widen_calendar,
    ).show()


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the data quality checks and store the results in the lake."""
    audit(
        Lake(spark, args.lake, args.bronze),
        _get_landing(spark, args),
        _get_warehouse(spark, args),
    ).show()


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of superseded and abandoned table versions, for a retention policy to expire."""
    for folder in Lake(spark, args.lake).superseded():
        print(folder)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a check, report, model or job on a snapshot."""
    result = snapshot_queries()[args.name](spark, args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _get_landing(spark: SparkSession, args: argparse.Namespace) -> Landing | None:
    if args.archive:
        return LandingArchive(spark, args.archive)
    return LandingFolder(spark, args.landing) if args.landing else None


def _read_json(path: Path | None) -> dict:
    return json.loads(path.read_text(encoding="utf-8")) if path else {}


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse | None:
    options = _read_json(args.options_file)
    if args.to_folder:
        return FolderWarehouse(spark, args.to_folder)
    if args.to_catalog:
        return CatalogWarehouse(spark, args.to_catalog, options=options)
    if args.to_connector:
        return ConnectorWarehouse(
            spark,
            args.to_connector,
            options,
            read_options=_read_json(args.read_options_file),
        )
    return None


ARGUMENTS = {
    "--export": {"help": "CSV file, or folder of CSV parts"},
    "--landing": {"help": "landing folder"},
    "--archive": {"help": "Parquet archive of a landing folder"},
    "--lake": {"help": "root folder of the bronze and gold tables"},
    "--bronze": {"help": "bronze table that lies outside the lake"},
    "--to-folder": {"metavar": "FOLDER", "help": "warehouse of Parquet tables"},
    "--to-catalog": {
        "metavar": "NAMESPACE",
        "help": "warehouse in the session's catalog",
    },
    "--to-connector": {
        "metavar": "FORMAT",
        "help": "warehouse behind a Spark data source, such as jdbc",
    },
    "--options-file": {
        "type": Path,
        "help": "JSON object with the warehouse's options",
    },
    "--read-options-file": {
        "type": Path,
        "help": "JSON object with a connector's extra read options for each table",
    },
    "--splittable": {
        "action": "store_true",
        "help": "no field has a line break, so tasks may share a large part",
    },
    "--arrived-from": {
        "type": date.fromisoformat,
        "help": "first UTC day of the delivery",
    },
    "--arrived-before": {
        "type": date.fromisoformat,
        "help": "first UTC day after the delivery",
    },
    "--max-rows": {
        "type": int,
        "default": ROWS_PER_FILE,
        "help": "most facts in a compacted file",
    },
    "--customer-group": {"default": "", "help": "label for the landed records"},
    "--max-records": {
        "type": int,
        "default": RECORDS_PER_FILE,
        "help": "most records in a landing file",
    },
    "--max-files": {"type": int, "help": "most files in a micro-batch"},
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "--load-date": {
        "type": date.fromisoformat,
        "help": "day on which new customers count as loaded (today)",
    },
    "--incremental": {
        "action": "store_true",
        "help": "parse and write only what is new",
    },
    "--widen-calendar": {
        "action": "store_true",
        "help": "extend the calendar to every year with an order",
    },
    "--complete-batches": {
        "action": "store_true",
        "help": "also fill up half-loaded batches",
    },
    "--name": {
        "choices": sorted(snapshot_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--snapshot": {"help": "folder of the snapshot's Parquet tables"},
    "--output": {"help": "new Parquet folder for the result, which is otherwise shown"},
}

# A tuple defines a group of mutually exclusive arguments.
FILE_ARGS = ("--landing", "--archive")
TARGET_ARGS = ("--to-folder", "--to-catalog", "--to-connector")

OPTIONS_FILE_ARGS = ("--options-file", "--read-options-file")

# Each command's required and optional arguments.
COMMANDS = {
    land: (
        ["--export", "--landing"],
        ["--customer-group", "--max-records", "--splittable"],
    ),
    pack: (["--landing", "--archive"], []),
    ingest: ([FILE_ARGS, "--lake"], []),
    ingest_new: ([FILE_ARGS, "--lake"], []),
    watch: (["--landing", "--lake"], ["--interval", "--max-files"]),
    build: (["--lake"], ["--bronze", "--load-date", "--widen-calendar"]),
    publish: (["--lake", TARGET_ARGS], [*OPTIONS_FILE_ARGS, "--complete-batches"]),
    republish: (["--lake", TARGET_ARGS], [*OPTIONS_FILE_ARGS]),
    withdraw: (
        ["--lake", TARGET_ARGS, "--arrived-from", "--arrived-before"],
        [*OPTIONS_FILE_ARGS],
    ),
    infer: (["--lake", TARGET_ARGS], [*OPTIONS_FILE_ARGS, "--load-date"]),
    compact: (["--to-folder"], ["--max-rows"]),
    run: (
        [FILE_ARGS, "--lake", TARGET_ARGS],
        [*OPTIONS_FILE_ARGS, "--incremental", "--load-date", "--widen-calendar"],
    ),
    resume: (
        [FILE_ARGS, "--lake", TARGET_ARGS],
        [*OPTIONS_FILE_ARGS, "--widen-calendar"],
    ),
    check: (["--lake"], ["--bronze", FILE_ARGS, TARGET_ARGS, *OPTIONS_FILE_ARGS]),
    superseded: (["--lake"], []),
    query: (["--name", "--snapshot"], ["--output"]),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Turn flat sales files into a star schema."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, (required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in required + optional:
            if isinstance(argument, str):
                subparser.add_argument(
                    argument, required=argument in required, **ARGUMENTS[argument]
                )
            else:
                group = subparser.add_mutually_exclusive_group(
                    required=argument in required
                )
                for flag in argument:
                    group.add_argument(flag, **ARGUMENTS[flag])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command. Job exceptions propagate and terminate the process."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    args.job(start_session(dict(setting.split("=", 1) for setting in args.conf)), args)
