"""Tests for data lake tables and the shared scratch directory."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from starmart.model import fact_sales
from starmart.scratch import materialize, get_scratch_dir
from starmart.sources import table as tables
from starmart.sources.monthly import PARTITION_COLUMN, MonthlyFacts
from starmart.sources.table import KeyedTable, Table
from tests.support import (
    as_if_large,
    assert_same_rows,
    data_files,
    with_task_failure,
    make_df,
    line,
    lines,
    to_normalized_rows,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "table")


def test_missing_table_is_treated_as_initial_load(table):
    assert not table.exists() and table.read_if_exists() is None
    with pytest.raises(FileNotFoundError):
        table.read()


def test_corrupt_table_is_not_treated_as_initial_load(table):
    Path(table.path).mkdir()
    # Simulate a corrupt Parquet file.
    Path(table.path, "part-0.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="footer"):
        table.read_if_exists()


def test_replace_accepts_dataframe_derived_from_same_table(spark, table):
    table.replace(spark.range(2))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 10 AS id"))
    assert (
        to_normalized_rows(original_df),
        to_normalized_rows(Table(spark, table.path).read()),
    ) == ([(0,), (1,)], [(10,), (11,)])
    assert to_normalized_rows(
        spark.read.parquet(*table.superseded())
    ) == to_normalized_rows(original_df)


def test_failed_and_uncommitted_writes_leave_table_unchanged(spark, table):
    table.replace(spark.range(1))
    table.stage(spark.range(5))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="planned failure"):
            write(with_task_failure(spark.range(5)))
    assert to_normalized_rows(Table(spark, table.path).read()) == [(0,)]


def test_staged_write_is_superseded_only_after_later_commit(spark, table):
    uncommitted_write = table.stage(spark.range(1))
    assert table.superseded() == []
    table.replace(spark.range(2))
    table.stage(spark.range(3))
    assert table.superseded() == [f"{table.path}/{uncommitted_write.folder}"]


def test_conditional_writes_leave_existing_table_unchanged(spark, table):
    table.write_if_absent(spark.range(1))
    table.write_if_absent(spark.range(5))
    assert table.replace_unless_empty(spark.range(0)) == 0
    assert to_normalized_rows(table.read()) == [(0,)]


def test_labeled_append_is_idempotent_after_compaction(spark, table):
    table.append(spark.range(1), "first")
    table.append(spark.range(1))
    table.compact()
    table.append(spark.range(1), "first")
    assert (to_normalized_rows(table.read()), len(table.locations())) == (
        [(0,), (0,)],
        1,
    )
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_append_metadata_reads_do_not_grow_with_table_history(
    spark, warehouse, monkeypatch
):
    list_names_spy = Mock(wraps=tables.list_names)
    read_versions_spy = Mock(wraps=warehouse.table("T").read_versions)
    monkeypatch.setattr(tables, "VERSIONS_PER_SHELF", 4)
    monkeypatch.setattr(tables, "list_names", list_names_spy)
    monkeypatch.setattr(warehouse.table("T"), "read_versions", read_versions_spy)
    io_counts = []
    for batch_id in range(22):
        list_names_spy.reset_mock()
        read_versions_spy.reset_mock()
        warehouse.append_once(
            "T",
            spark.range(batch_id, batch_id + 1, 1, 1),
            tables.numbered_label("stream", batch_id),
        )
        io_counts.append(
            (
                list_names_spy.call_count,
                sum(len(call.args) for call in read_versions_spy.call_args_list),
            )
        )
    assert len(set(io_counts[4:])) == 1 and io_counts[1][1] == io_counts[-1][1] == 1

    table = Table(spark, warehouse.table("T").path)
    assert to_normalized_rows(table.read_since("stream", 18)) == [(19,), (20,), (21,)]
    appended_paths = table.locations()
    table.compact()
    for batch_id in (0, 21):
        table.append(spark.range(1), tables.numbered_label("stream", batch_id))
    assert_same_rows(table.read(), spark.range(22))
    assert sorted(table.superseded()) == sorted(appended_paths)


def test_plain_parquet_directory_is_usable_as_table(spark, table):
    spark.range(1).write.parquet(table.path)
    table.append(spark.range(1, 2))
    assert to_normalized_rows(table.read()) == [(0,), (1,)]
    table.replace(spark.range(7, 8))
    assert to_normalized_rows(table.read()) == [(7,)]
    assert table.path not in table.superseded()


def test_seed_data_is_read_but_never_modified_or_marked_superseded(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    spark.range(1).write.parquet(seed_path)
    seed_files = data_files(seed_path)
    table = Table(spark, tmp_path / "table", seed=seed_path)
    table.append(spark.range(1, 2))
    table.compact()
    assert to_normalized_rows(table.read()) == [(0,), (1,)]
    assert data_files(seed_path) == seed_files and seed_path not in table.superseded()


def test_upsert_keeps_latest_value_per_key_and_compacts_pending_upserts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    keyed_table = KeyedTable(spark, tmp_path, ["key"])
    expected = {}
    for updates in (
        {"a": 1, None: 1, "z": 0},
        {"a": 2},
        {"a": 3, None: None},
        {"b": 1},
    ):
        keyed_table.upsert(make_df(spark, "key string, value int", updates.items()))
        expected |= updates
        assert_same_rows(keyed_table.read(), expected.items())
    assert len(keyed_table.locations()) == 2
    with pytest.raises(ValueError, match="KeyedTable"):
        Table(spark, tmp_path).read()


def test_monthly_load_writes_only_missing_rows_to_affected_partitions(spark, tmp_path):
    monthly_facts = MonthlyFacts(spark, str(tmp_path))
    march = line()
    april = line(order_date=date(2012, 4, 1))
    undated = line(order_date=None, batch_id=None)
    monthly_facts.add_missing(fact_sales(lines(spark, march, april, undated)))
    files_before = data_files(tmp_path)

    second_batch = [
        april,
        april,
        april,
        undated,
        line(order_date=None, batch_id=None, sales=1.0),
    ]
    monthly_facts.add_missing(fact_sales(lines(spark, *second_batch)))
    files_after = data_files(tmp_path)
    monthly_facts.add_missing(fact_sales(lines(spark, *second_batch)))

    assert files_before < files_after == data_files(tmp_path)
    assert f"{PARTITION_COLUMN}=201203" not in {
        path.parent.name for path in files_after - files_before
    }
    assert_same_rows(
        monthly_facts.read().drop(PARTITION_COLUMN),
        fact_sales(lines(spark, march, *second_batch)),
    )


def test_monthly_load_splits_only_skewed_partitions_across_tasks(spark, tmp_path):
    undated_rows = [line(order_date=None, order_id=str(i)) for i in range(300)]
    with as_if_large(spark):
        MonthlyFacts(spark, str(tmp_path)).add_missing(
            fact_sales(lines(spark, *undated_rows, line(), line(sales=1.0)))
        )
    files_per_partition = Counter(path.parent.name for path in data_files(tmp_path))
    assert (
        files_per_partition.pop(f"{PARTITION_COLUMN}=201203") == 1
        and files_per_partition.total() > 3
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert to_normalized_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_get_scratch_dir_requires_checkpoint_dir_on_cluster():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(session)
