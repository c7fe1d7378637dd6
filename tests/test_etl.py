"""End-to-end ETL tests. Full, incremental, repeated and resumed loads must produce the same warehouse contents."""

from datetime import date, datetime
from pathlib import Path

import pytest

from starmart.model import CUSTOMER, FACT_TABLE, WAREHOUSE_FACT
from starmart.plans.etl import resume_etl, run_etl
from starmart.plans.incremental import extend_star, run_incremental_etl
from starmart.plans.publish import read_warehouse_tables
from starmart.schema import LINE_HEADERS, LINEAGE_TYPES
from starmart.sources.lake import Lake
from starmart.sources.landing import LandingFolder
from starmart.sources.warehouse import ConnectorWarehouse, FolderWarehouse
from tests.support import (
    make_csv_text,
    data_files,
    land,
    line,
    lines,
    outage,
    to_normalized_rows,
)

EARLIER = date(2014, 1, 1)
LATER = date(2016, 6, 1)
COLUMNS_WITH_LINEAGE = [*LINE_HEADERS, *LINEAGE_TYPES]


def land_first(landing):
    land(
        landing,
        "m.csv",
        make_csv_text({}, {}, {"customer_id": ""}),
        datetime(2013, 1, 1),
    )
    land(
        landing,
        "n.csv",
        make_csv_text(
            {"batch_id": 900}, {"batch_id": ""}, headers=COLUMNS_WITH_LINEAGE
        ),
    )


def land_second(landing):
    new_record = {
        "customer_id": "C-2",
        "order_id": "O-2",
        "product_id": "P-2",
        "state": "",
    }
    land(
        landing,
        "a.csv",
        make_csv_text({"customer_name": "A New Name"}, {"customer_id": ""}, new_record),
        datetime(2015, 1, 1),
    )
    land(
        landing,
        "b.csv",
        make_csv_text(
            {"batch_id": 900},
            {"batch_id": 7, "arrival_time": ""},
            headers=COLUMNS_WITH_LINEAGE,
        ),
    )


def content(warehouse) -> dict[str, list[tuple]]:
    return {
        name: to_normalized_rows(df)
        for name, df in read_warehouse_tables(warehouse).items()
    }


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    landing = LandingFolder(spark, str(tmp_path_factory.mktemp("landing")))
    lake = Lake(spark, tmp_path_factory.mktemp("lake"))
    warehouse = FolderWarehouse(spark, tmp_path_factory.mktemp("w"))
    for land_files, load_date in ((land_first, EARLIER), (land_second, LATER)):
        land_files(landing)
        run_etl(landing, lake, warehouse, load_date)
    return content(warehouse)


def test_two_loads_produce_one_fact_per_record_and_preserve_customer_created_dates(
    unbroken,
):
    assert len(unbroken[WAREHOUSE_FACT]) == 10
    created_dates = [(row[0], row[-1]) for row in unbroken["DIM_CUSTOMER"]]
    assert created_dates == [("C-1", EARLIER), ("C-2", LATER), (None, EARLIER)]


def test_etl_resumes_after_failure_at_each_stage(
    spark, landing, lake, warehouse, unbroken, tmp_path
):
    land_first(landing)
    run_etl(landing, lake, warehouse, EARLIER)
    published_files = data_files(warehouse.root)
    land_second(landing)
    with outage(lake.bronze, "commit"):
        run_etl(landing, lake, warehouse, LATER)
    with outage(lake.gold[FACT_TABLE], "commit"):
        resume_etl(landing, lake, warehouse)
    assert data_files(warehouse.root) == published_files

    missing_landing = LandingFolder(spark, str(tmp_path / "gone"))
    for table in ("DIM_ORDER", WAREHOUSE_FACT):
        with outage(warehouse.table(table), "commit"):
            resume_etl(missing_landing, lake, warehouse)
    resume_etl(
        missing_landing, Lake(spark, lake.root), FolderWarehouse(spark, warehouse.root)
    )
    assert content(warehouse) == unbroken

    run_etl(landing, lake, warehouse)
    assert content(warehouse) == unbroken


def test_redelivered_file_with_same_batch_id_is_also_published(
    landing, lake, warehouse
):
    for name in ("first.csv", "again.csv"):
        land(landing, name, make_csv_text({}, {}, headers=COLUMNS_WITH_LINEAGE))
        counts_df = run_etl(landing, lake, warehouse)
    assert (WAREHOUSE_FACT, 4) in to_normalized_rows(counts_df)


def test_resume_fails_without_previous_run(landing, lake, warehouse):
    with pytest.raises(ValueError, match="no run to resume"):
        resume_etl(landing, lake, warehouse)


def test_failed_incremental_load_completes_on_rerun(landing, lake, warehouse, unbroken):
    land_first(landing)
    run_incremental_etl(landing, lake, warehouse, EARLIER)
    land_second(landing)
    for table in (
        lake.gold[CUSTOMER.table],
        lake.gold[FACT_TABLE],
        warehouse.table(WAREHOUSE_FACT),
    ):
        with outage(table, "commit"):
            run_incremental_etl(landing, lake, warehouse, LATER)
    run_incremental_etl(landing, lake, warehouse, LATER)
    written_files = data_files(lake.root) | data_files(warehouse.root)
    run_incremental_etl(landing, lake, warehouse)

    assert content(warehouse) == unbroken
    assert data_files(lake.root) | data_files(warehouse.root) == written_files
    committed_dirs = {
        marker.with_name(marker.stem.removeprefix("_"))
        for marker in Path(lake.root).rglob("_*.done")
    }
    orphaned_dirs = set(map(Path, lake.superseded()))
    assert committed_dirs and committed_dirs.isdisjoint(
        orphaned_dirs
    ), "history was rewritten"
    assert sorted(folder.parent.name for folder in orphaned_dirs) == [
        CUSTOMER.table,
        FACT_TABLE,
        FACT_TABLE,
    ]


def test_incremental_load_via_connector_matches_full_load(
    spark, landing, lake, unbroken, tmp_path
):
    connector = ConnectorWarehouse(
        spark, "orc", table_option="path", prefix=f"{tmp_path}/warehouse/"
    )
    for land_files, load_date in ((land_first, EARLIER), (land_second, LATER)):
        land_files(landing)
        run_incremental_etl(landing, lake, connector, load_date)
    assert content(connector) == unbroken


def test_incremental_load_skips_existing_facts_after_migration_from_full_loads(
    spark, landing, lake, warehouse, unbroken, tmp_path, monkeypatch
):
    land_first(landing)
    run_etl(landing, Lake(spark, tmp_path / "full"), warehouse, EARLIER)
    published_files = data_files(warehouse.root)
    run_incremental_etl(landing, lake, warehouse, EARLIER)
    assert data_files(warehouse.root) == published_files

    land_second(landing)
    with monkeypatch.context() as patched:
        for table in (
            lake.bronze,
            lake.gold[FACT_TABLE],
            warehouse.table(WAREHOUSE_FACT),
        ):
            patched.setattr(
                table, "read_if_exists", lambda: pytest.fail("old rows were read")
            )
        patched.setattr("starmart.plans.incremental.warehouse_counts", lambda _: None)
        run_incremental_etl(landing, lake, warehouse, LATER)
    assert content(warehouse) == unbroken


def test_extend_star_rejects_source_assigned_batch_ids(spark, lake):
    lake.bronze.replace(lines(spark, line()))
    with pytest.raises(ValueError, match="file by file"):
        extend_star(lake)
