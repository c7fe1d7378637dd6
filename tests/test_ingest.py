"""Tests for full and incremental ingestion from the landing folder into bronze."""

from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest

from starmart.operators.records import check_headers
from starmart.plans.ingest import (
    ingest_bronze,
    ingest_new_files,
    ingested_record_counts,
)
from starmart.schema import INGESTED_TYPES, LINE_HEADERS
from starmart.sources.archive import LandingArchive
from starmart.sources.landing import LandingFolder
from tests.support import (
    assert_same_rows,
    make_csv_text,
    data_files,
    land,
    outage,
    to_normalized_rows,
)

MAY_TIMESTAMP = datetime(2013, 5, 6, 7, 8, 9)


def numbers(lake) -> list[tuple]:
    return to_normalized_rows(ingested_record_counts(lake).drop("landed_at"))


def test_report_lists_rejected_files_with_reasons(landing, lake, caplog):
    land(landing, "good.csv", make_csv_text({}, {}))
    land(landing, "both.csv", make_csv_text({}, headers=[*LINE_HEADERS[:-2], "City"]))
    land(landing, "blank.csv", "\n")
    land(landing, "empty.csv", "")
    land(landing, "_unfinished.csv", make_csv_text({}))
    report = ingest_bronze(landing, lake)
    assert (report.record_count, report.schema.names) == (2, list(INGESTED_TYPES))
    assert "Customer One" in str(report)
    assert to_normalized_rows(report.rejected_files.drop("modified_at")) == [
        ("blank.csv", "no header"),
        ("both.csv", "missing columns: year, market; repeated column names"),
        ("empty.csv", "no header"),
    ]
    rejected_df = check_headers(landing.files()).filter("NOT accepted")
    assert_same_rows(
        report.rejected_files.drop("reason"),
        rejected_df.select("file_name", "modified_at"),
    )
    assert "_unfinished.csv is hidden" in caplog.text


def test_full_ingest_rescans_only_files_without_records(landing, lake):
    land(landing, "good.csv", make_csv_text({}))
    land(landing, "header_only.csv", make_csv_text())
    land(landing, "headless.csv", "O-1,2012-03-04\n")
    with patch.object(
        LandingFolder, "_scan", autospec=True, side_effect=LandingFolder._scan
    ) as scan_spy:
        report = ingest_bronze(landing, lake)
    scanned_names = [
        sorted(Path(path).name for path in call.args[1])
        for call in scan_spy.call_args_list
    ]
    assert scanned_names == [["landing"], ["header_only.csv", "headless.csv"]]
    assert to_normalized_rows(report.rejected_files.select("file_name")) == [
        ("headless.csv",)
    ]


@pytest.mark.parametrize(
    "ingest", [ingest_bronze, partial(ingest_new_files, renumber=False)]
)
def test_rejects_collision_between_generated_and_explicit_batch_ids(
    landing, lake, ingest
):
    land(landing, "a.csv", make_csv_text({}))
    ingest(landing, lake)
    (bronze_row,) = lake.bronze.read().collect()
    land(
        landing,
        "b.csv",
        make_csv_text(
            {"batch_id": bronze_row.batch_id}, headers=[*LINE_HEADERS, "batch_id"]
        ),
    )
    with pytest.raises(ValueError, match="a.csv would share its batch number"):
        ingest(landing, lake)
    assert lake.bronze.read().collect() == [bronze_row]


def test_late_file_does_not_trigger_rescan_of_ingested_files(
    spark, landing, lake, tmp_path
):
    archive = LandingArchive(spark, str(tmp_path / "archive"))
    land(landing, "a1.csv", make_csv_text({}))
    ingest_new_files(landing, lake)
    archive.add(landing)
    land(landing, "a[1].csv", make_csv_text({}, {}), MAY_TIMESTAMP)
    land(landing, "empty.csv", "")
    with patch.object(
        LandingFolder, "_scan", autospec=True, side_effect=LandingFolder._scan
    ) as scan_spy:
        ingest_new_files(landing, lake)
        archive.add(landing)
    assert [
        Path(path).name for call in scan_spy.call_args_list for path in call.args[1]
    ] == [r"a\[1\].csv"] * 2
    assert numbers(lake) == [("a1.csv", 1, 1, 1), ("a[1].csv", 2, 2, 2)]
    assert to_normalized_rows(lake.rejected_files.read().select("file_name")) == [
        ("empty.csv",)
    ]
    assert_same_rows(archive.files(), landing.files())


def test_generated_lineage_is_stable_when_new_files_arrive(landing, lake):
    land(
        landing,
        "b.csv",
        make_csv_text(
            {}, headers=[*LINE_HEADERS, "simulated_customer_group", "event_time"]
        ),
        MAY_TIMESTAMP,
    )
    ingest_bronze(landing, lake)
    (original_row,) = lake.bronze.read().collect()
    assert (
        original_row.batch_id < 0,
        original_row.arrival_time,
        original_row.simulated_customer_group,
    ) == (True, MAY_TIMESTAMP, "G")

    land(landing, "a.csv", make_csv_text({}))
    ingest_bronze(landing, lake)
    new_row, reingested_row = lake.bronze.read().orderBy("file_name").collect()
    assert reingested_row == original_row and new_row.batch_id != original_row.batch_id


def test_bronze_is_unchanged_when_landing_has_no_records_or_is_missing(
    spark, landing, lake, tmp_path
):
    land(landing, "a.csv", make_csv_text({}))
    ingest_bronze(landing, lake)
    rows_before = to_normalized_rows(lake.bronze.read())

    land(landing, "a.csv", make_csv_text())
    assert ingest_bronze(landing, lake).record_count == 0
    Path(landing.path, "a.csv").unlink()
    assert ingest_bronze(landing, lake).record_count == 0
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        ingest_bronze(LandingFolder(spark, tmp_path / "mistyped"), lake)
    assert to_normalized_rows(lake.bronze.read()) == rows_before


def test_later_loads_get_higher_batch_ids_regardless_of_mtime_or_name(landing, lake):
    land(landing, "m.csv", make_csv_text({}, {}))
    land(landing, "n.csv", make_csv_text())
    ingest_new_files(landing, lake)
    land(
        landing,
        "a.csv",
        make_csv_text({"batch_id": 1}, headers=[*LINE_HEADERS, "batch_id"]),
        MAY_TIMESTAMP,
    )
    ingest_new_files(landing, lake)
    files_before = data_files(lake.root)
    ingest_new_files(landing, lake)

    assert data_files(lake.root) == files_before
    assert numbers(lake) == [("a.csv", 2, 3, 1), ("m.csv", 1, 1, 2), ("n.csv", 1, 2, 0)]
    assert to_normalized_rows(
        lake.bronze.read()
        .filter("file_name = 'a.csv'")
        .select("batch_id", "arrival_time")
    ) == [(3, MAY_TIMESTAMP)]


def test_interrupted_load_resumes_with_same_batch_ids(landing, lake):
    land(landing, "m.csv", make_csv_text({}))
    with outage(lake.bronze, "commit"):
        ingest_new_files(landing, lake)
    Path(landing.path, "m.csv").unlink()
    with pytest.raises(FileNotFoundError, match="m.csv"):
        ingest_new_files(landing, lake)

    for name in ("m.csv", "a.csv"):
        land(landing, name, make_csv_text({}))
    ingest_new_files(landing, lake)
    assert numbers(lake) == [("a.csv", 2, 2, 1), ("m.csv", 1, 1, 1)]


def test_rejected_file_is_ingested_after_replacement(landing, lake):
    land(landing, "a.csv", make_csv_text({}, headers=LINE_HEADERS[1:]), MAY_TIMESTAMP)
    for _ in range(2):
        ingest_new_files(landing, lake)
    assert (numbers(lake), lake.rejected_files.read().count()) == ([], 1)
    land(landing, "a.csv", make_csv_text({}))
    ingest_new_files(landing, lake)
    assert numbers(lake) == [("a.csv", 1, 1, 1)]


@pytest.mark.parametrize(
    ("first", "second"),
    [(ingest_bronze, ingest_new_files), (ingest_new_files, ingest_bronze)],
)
def test_rejects_mixed_batch_numbering_schemes(landing, lake, first, second):
    land(landing, "a.csv", make_csv_text({}))
    first(landing, lake)
    with pytest.raises(ValueError, match=lake.root):
        second(landing, lake)


def test_archive_stores_each_file_once_and_supports_as_of_reads(
    spark, landing, tmp_path
):
    archive = LandingArchive(spark, str(tmp_path / "archive"))
    land(landing, "a.csv", make_csv_text({"product_name": "Café\r\n"}), MAY_TIMESTAMP)
    archive.add(landing)
    land(landing, "b.csv", make_csv_text({}))
    archive.add(landing)
    assert_same_rows(archive.files(), landing.files())
    as_of_archive = LandingArchive(
        spark, archive.path, as_of=datetime(2014, 1, 1, tzinfo=UTC)
    )
    assert to_normalized_rows(as_of_archive.files().drop("content")) == [
        ("a.csv", MAY_TIMESTAMP)
    ]
