"""Tests for streaming jobs across restarts, replays and late-arriving data."""

from datetime import date, datetime
from pathlib import Path

import pytest

from starmart.model import CUSTOMER, PRODUCT, WAREHOUSE_FACT, fact_sales
from starmart.plans.ingest import ingest_bronze
from starmart.quality.audit import audit
from starmart.schema import LINE_COLUMNS, LINE_HEADERS, to_ddl
from starmart.sources.table import KeyedTable, Table
from starmart.streaming import load, monitors
from starmart.streaming.runner import Checkpoint, await_all, stream_lines
from tests.support import (
    assert_same_rows,
    make_csv_text,
    data_files,
    make_df,
    land,
    line,
    lines,
    outage,
    to_normalized_rows,
)

LATE_EVENT_TIME = datetime(2009, 1, 1, 0, 59, 59)


class FileStreamSource:
    """A Parquet source directory of order lines and the checkpoint of the single query that reads it."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.path = str(base_dir / "feed")
        self.checkpoint = Checkpoint(str(base_dir / "checkpoint"))

    def run(self, start_query, *new_rows: tuple) -> None:
        if new_rows:
            lines(self.spark, *new_rows).coalesce(1).write.mode("append").parquet(
                self.path
            )
        await_all([start_query(stream_lines(self.spark, self.path), self.checkpoint)])

    def replay(self, start_query) -> None:
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        last_commit = max(Path(self.checkpoint.path).rglob("commits/[0-9]"))
        for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
            path.unlink(missing_ok=True)
        self.run(start_query)
        assert last_commit.exists()


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path)


def test_files_are_processed_exactly_once_from_landing_to_warehouse(
    spark, landing, lake, warehouse, tmp_path
):
    checkpoint = Checkpoint(str(tmp_path / "checkpoint"))

    def run_pipeline():
        await_all(load.ingest_stream(landing, lake, checkpoint.child("ingest")))
        await_all(
            [
                load.publish_facts(
                    stream_lines(spark, lake.bronze.path),
                    warehouse,
                    checkpoint.child("publish"),
                )
            ]
        )

    land(landing, "a.csv", make_csv_text({}, {}))
    land(landing, "a[1].csv", make_csv_text({}))
    land(landing, "headless.csv", "O-1,2012-03-04\n")
    land(landing, "empty.csv", "")
    Path(landing.path, "done").mkdir()
    land(landing, "done/old.csv", make_csv_text({}))
    run_pipeline()
    land(landing, "late.csv", make_csv_text({}), LATE_EVENT_TIME)
    land(landing, "void.csv", "")
    run_pipeline()
    files_before = data_files(tmp_path)
    run_pipeline()

    assert data_files(tmp_path) == files_before
    assert to_normalized_rows(lake.bronze.read().groupBy("file_name").count()) == [
        ("a.csv", 2),
        ("a[1].csv", 1),
        ("late.csv", 1),
    ]
    assert to_normalized_rows(lake.rejected_files.read().select("file_name")) == [
        ("empty.csv",),
        ("headless.csv",),
        ("void.csv",),
    ]
    assert not list(Path(checkpoint.path).rglob("state"))
    assert_same_rows(warehouse.read(WAREHOUSE_FACT), fact_sales(lake.lines()))
    with pytest.raises(ValueError, match="written by a stream"):
        ingest_bronze(landing, lake)


def test_audit_detects_batch_id_collision_between_streamed_files(
    landing, lake, tmp_path
):
    checkpoint = Checkpoint(str(tmp_path / "checkpoint"))
    land(landing, "a.csv", make_csv_text({}))
    await_all(load.ingest_stream(landing, lake, checkpoint))
    batch_id = lake.bronze.read().first().batch_id
    land(
        landing,
        "b.csv",
        make_csv_text({"batch_id": batch_id}, headers=[*LINE_HEADERS, "batch_id"]),
    )
    land(landing, "c.csv", make_csv_text({}))
    await_all(load.ingest_stream(landing, lake, checkpoint))
    audit(lake)
    assert to_normalized_rows(lake.findings("shared_batch_ids").read()) == [
        (batch_id, "a.csv", 2)
    ]


def test_stream_rejects_bronze_written_by_batch_ingest(landing, lake, tmp_path):
    land(landing, "a.csv", make_csv_text({}))
    ingest_bronze(landing, lake)
    with pytest.raises(ValueError, match="batch ingest"):
        load.ingest_stream(landing, lake, Checkpoint(str(tmp_path / "checkpoint")))


def test_fact_publishing_is_idempotent_per_stream(spark, feed, warehouse, tmp_path):
    def start_query(stream_df, checkpoint):
        return load.publish_facts(stream_df, warehouse, checkpoint)

    with outage(warehouse.table(WAREHOUSE_FACT), "commit"):
        feed.run(start_query, line(), line())
    feed.run(start_query)
    feed.replay(start_query)
    assert warehouse.read(WAREHOUSE_FACT).count() == 2
    FileStreamSource(spark, tmp_path / "other").run(start_query, line())
    assert warehouse.read(WAREHOUSE_FACT).count() == 3


def test_query_with_trigger_interval_keeps_running_with_bounded_micro_batches(
    spark, feed, warehouse
):
    def write_input_file():
        lines(spark, line()).coalesce(1).write.mode("append").parquet(feed.path)

    write_input_file()
    write_input_file()
    checkpoint = Checkpoint(feed.checkpoint.path, interval="100 milliseconds")
    query = load.publish_facts(
        stream_lines(spark, feed.path, max_files_per_batch=1), warehouse, checkpoint
    )
    try:
        query.processAllAvailable()
        write_input_file()
        # The first call may return early based on a file listing that started before the write.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        warehouse.read(WAREHOUSE_FACT).count()
        == len(warehouse.table(WAREHOUSE_FACT).labels())
        == 3
    )


def test_dedupe_keeps_only_first_occurrences_regardless_of_lateness(
    spark, feed, tmp_path
):
    def start_query(stream_df, checkpoint):
        return load.dedupe_lines(
            stream_df, str(tmp_path / "out"), checkpoint, state_partitions=2
        )

    unique_rows = [
        line(profit=0.0),
        line(state=None),
        line(state="", arrival_time=LATE_EVENT_TIME),
    ]
    feed.run(start_query, unique_rows[0], unique_rows[0], unique_rows[1])
    feed.run(
        start_query,
        line(profit=-0.0, batch_id=9, arrival_time=datetime(2030, 1, 1)),
        *unique_rows[1:],
    )
    feed.replay(start_query)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        lines(spark, *unique_rows).select(*LINE_COLUMNS),
    )


def test_new_customer_attributes_come_from_earliest_line_after_retry(spark, feed, lake):
    table = lake.gold[CUSTOMER.table]
    existing_row = ("C-1", "Stored", None, "Retail", date(2013, 1, 1))
    table.replace(make_df(spark, to_ddl(CUSTOMER.types), [existing_row]))

    def start_query(stream_df, checkpoint):
        return load.merge_members(CUSTOMER, stream_df, table, checkpoint)

    feed.run(start_query, line(customer_id=None, customer_name="Delivered First"))
    earliest_rows = [
        line(customer_id=key, customer_name="Earliest", arrival_time=LATE_EVENT_TIME)
        for key in ("C-1", None)
    ]
    with outage(table, "commit"):
        feed.run(start_query, *earliest_rows)
    feed.run(start_query)
    feed.replay(start_query)
    assert to_normalized_rows(table.read()) == [
        existing_row,
        (None, "Earliest", "Household", "Retail", LATE_EVENT_TIME.date()),
    ]


def test_late_order_updates_historical_daily_totals(spark, feed, tmp_path):
    totals = KeyedTable(spark, tmp_path / "totals", monitors.DAILY_SALES_KEY)

    def start_query(stream_df, checkpoint):
        return monitors.track_daily_sales(stream_df, totals, checkpoint)

    feed.run(start_query, line(), line(order_date=None, market=None))
    feed.run(start_query, line(sales=0.01, arrival_time=LATE_EVENT_TIME))
    feed.replay(start_query)
    assert to_normalized_rows(totals.read()) == [
        (date(2012, 3, 4), "M", 2, 4, 100.01, 20.0),
        (None, None, 1, 2, 100.0, 10.0),
    ]


@pytest.fixture
def ledger(spark, tmp_path, monkeypatch) -> Table:
    """Return a ledger table that is compacted after its second micro-batch."""
    monkeypatch.setattr("starmart.sources.table.MAX_UNFOLDED_APPENDS", 1)
    return Table(spark, tmp_path / "ledger")


def test_batch_spanning_micro_batches_is_counted_once(feed, ledger):
    def start_query(stream_df, checkpoint):
        return monitors.track_arrivals(stream_df, ledger, checkpoint)

    feed.run(start_query, line(), line(arrival_time=None))
    feed.run(
        start_query,
        line(product_id=None),
        line(batch_id=None, arrival_time=LATE_EVENT_TIME),
    )
    feed.replay(start_query)
    assert to_normalized_rows(monitors.hourly_arrivals(ledger)) == [
        (datetime(2009, 1, 1, 0), datetime(2009, 1, 1, 1), 1, 0, 0),
        (datetime(2012, 3, 5, 6), datetime(2012, 3, 5, 7), 2, 1, 1),
    ]


def test_unknown_member_counts_accumulate_across_micro_batches(spark, feed, ledger):
    known_df = lines(spark, line(), line(), line(customer_id=None))

    def start_query(stream_df, checkpoint):
        return monitors.track_unknown_members(
            stream_df, {CUSTOMER: known_df, PRODUCT: known_df}, ledger, checkpoint
        )

    feed.run(start_query, line(customer_id="P-1"), line(product_id=None))
    feed.run(start_query, line(customer_id="P-1", arrival_time=LATE_EVENT_TIME))
    feed.replay(start_query)
    assert to_normalized_rows(monitors.unknown_members(ledger)) == [
        ("customer", "P-1", 2, LATE_EVENT_TIME)
    ]
    assert (len(ledger.locations()), ledger.read().count()) == (1, 1)
