"""End-to-end full load: landing folder to bronze, gold star schema and warehouse.

Stages exchange data only through persisted tables, and each completed stage is checkpointed in the lake, so another
process can resume an interrupted run.
"""

import logging
import re
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from starmart.filesystem import create_marker, list_names
from starmart.model import FACT_TABLE
from starmart.plans.ingest import ingest_bronze
from starmart.plans.publish import publish_dimensions, publish_facts, warehouse_counts
from starmart.plans.star import build_star
from starmart.sources.lake import Lake
from starmart.sources.landing import Landing
from starmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RUN_MARKER_PATTERN = re.compile(
    r"(?P<number>\d{8})\.(?P<load_date>[\d-]{10})\.(?P<stage>\w+)"
)


@dataclass(frozen=True)
class Run:
    """State of one ETL run, as recorded by the marker files in the lake's ``runs`` folder."""

    number: int
    load_date: date
    finished: frozenset[str] = frozenset()

    @classmethod
    def latest(cls, lake: Lake) -> "Run | None":
        markers = list(
            filter(
                None,
                map(
                    RUN_MARKER_PATTERN.fullmatch,
                    list_names(lake.spark, lake.path("runs")),
                ),
            )
        )
        if not markers:
            return None
        latest_marker = markers[-1]
        finished_stages = frozenset(
            marker["stage"]
            for marker in markers
            if marker["number"] == latest_marker["number"]
        )
        return cls(
            int(latest_marker["number"]),
            date.fromisoformat(latest_marker["load_date"]),
            finished_stages,
        )

    def note(self, lake: Lake, stage: str) -> None:
        create_marker(
            lake.spark, lake.path("runs", f"{self.number:08d}.{self.load_date}.{stage}")
        )
        log.info("run %d: %s", self.number, stage)


def run_etl(
    landing: Landing,
    lake: Lake,
    warehouse: Warehouse,
    load_date: date | None = None,
    widen_calendar: bool = False,
) -> DataFrame:
    """Load the landing folder into the warehouse and return ``table_name`` and ``row_count`` for its six tables.

    A failing stage aborts the run and its exception propagates. Rerunning on the same files is idempotent.
    """
    previous_run = Run.latest(lake)
    run = Run(
        previous_run.number + 1 if previous_run else 1,
        load_date or datetime.now(UTC).date(),
    )
    run.note(lake, "started")
    return _run_remaining_stages(run, landing, lake, warehouse, widen_calendar)


def resume_etl(
    landing: Landing, lake: Lake, warehouse: Warehouse, widen_calendar: bool = False
) -> DataFrame:
    """Resume the lake's latest run from its first incomplete stage, using the original load date."""
    run = Run.latest(lake)
    if run is None:
        raise ValueError(f"the lake at {lake.root} has no run to resume")
    return _run_remaining_stages(run, landing, lake, warehouse, widen_calendar)


def _run_remaining_stages(
    run: Run, landing: Landing, lake: Lake, warehouse: Warehouse, widen_calendar: bool
) -> DataFrame:
    stages = {
        "ingested": lambda: ingest_bronze(landing, lake),
        "star_built": lambda: build_star(lake, run.load_date, widen_calendar),
        "dimensions_published": lambda: publish_dimensions(lake, warehouse),
        "facts_published": lambda: publish_facts(
            lake.gold[FACT_TABLE].read(), warehouse, complete_batches=True
        ),
    }
    for stage, run_stage in stages.items():
        if stage not in run.finished:
            run_stage()
            run.note(lake, stage)
    return warehouse_counts(warehouse)
