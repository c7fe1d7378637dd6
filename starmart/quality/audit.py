"""Run all data quality checks as one job on a live lake and persist the findings as tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from starmart.model import DIMENSIONS, FACT_TABLE, KEY_COLUMNS, WAREHOUSE_FACT
from starmart.operators.inspection import row_counts
from starmart.operators.records import shared_batch_ids
from starmart.quality import bronze, landing, star
from starmart.session import run_concurrently
from starmart.sources.lake import Lake
from starmart.sources.landing import Landing
from starmart.sources.warehouse import Warehouse


def audit(
    lake: Lake,
    landing_source: Landing | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Check bronze, the star schema if it exists, and the landing files and warehouse if provided.

    Each check overwrites its findings table in the lake. Returns ``table_name`` and ``row_count`` for those tables.
    """
    lines = lake.lines()
    checks: dict[str, Callable[[], DataFrame]] = {
        "profile": lambda: bronze.profile(lines),
        "rule_violations": lambda: bronze.rule_violations(lines).filter(
            "line_count > 0"
        ),
        "late_arrivals": lambda: bronze.late_arrivals(lines),
        "resent_batches": lambda: bronze.resent_batches(lines),
        "batch_gaps": lambda: bronze.batch_gaps(lines),
        "spelling_variants": lambda: bronze.spelling_variants(lines, KEY_COLUMNS),
        "conflicts": lambda: star.conflicts(DIMENSIONS, lines),
    }
    if "file_name" in (bronze_df := lake.bronze.read()).columns:
        checks["shared_batch_ids"] = lambda: shared_batch_ids(bronze_df)
    if lake.gold[FACT_TABLE].exists():
        gold_tables = {name: table.read() for name, table in lake.gold.items()}
        checks["drift"] = lambda: star.drift(DIMENSIONS, gold_tables, lines)
        checks["key_audit"] = lambda: star.key_audit(
            gold_tables[FACT_TABLE], gold_tables
        )
    if landing_source:
        checks["header_layouts"] = lambda: landing.header_layouts(
            landing_source.files()
        )
        checks["resent_files"] = lambda: landing.resent_files(landing_source.files())
        checks["quarantine"] = lambda: landing.find_malformed_records(
            landing_source.files()
        )
    if warehouse:
        published = warehouse.read(WAREHOUSE_FACT)
        checks["unequal_batches"] = lambda: star.reconcile(lines, published).filter(
            "status <> 'equal'"
        )

    def run_check(name: str) -> DataFrame:
        table = lake.findings(name)
        table.replace(checks[name]())
        return table.read()

    return row_counts(
        dict(
            zip(
                checks,
                run_concurrently(
                    lake.spark, (partial(run_check, name) for name in checks)
                ),
            )
        )
    )
