"""Tests for publishing to each warehouse type. Spark's ORC source stands in for a vendor connector."""

from uuid import uuid4

import pytest

from starmart.model import FACT_TABLE, WAREHOUSE_FACT, fact_sales
from starmart.operators.columns import ColumnError
from starmart.plans.publish import publish_facts, publish_star, republish_batches
from starmart.plans.star import build_star
from starmart.sources.lake import Lake
from starmart.sources.warehouse import (
    CatalogWarehouse,
    ConnectorWarehouse,
    FolderWarehouse,
)
from tests.support import (
    assert_same_rows,
    with_task_failure,
    line,
    lines,
    to_normalized_rows,
)

LINE_WITHOUT_LINEAGE = line(batch_id=None, arrival_time=None)


@pytest.fixture(params=["folder", "catalog", "connector"])
def target(request, spark, tmp_path):
    if request.param == "folder":
        return FolderWarehouse(spark, tmp_path / "warehouse")
    if request.param == "connector":
        return ConnectorWarehouse(
            spark, "orc", table_option="path", prefix=f"{tmp_path}/warehouse/"
        )
    namespace = f"sales_{uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {namespace}")
    return CatalogWarehouse(spark, namespace)


@pytest.fixture(scope="module")
def built_lake(spark, tmp_path_factory):
    lake = Lake(spark, tmp_path_factory.mktemp("lake"))
    lake.bronze.replace(lines(spark, line(), line(), LINE_WITHOUT_LINEAGE))
    build_star(lake)
    return lake


def facts(spark, *rows):
    return fact_sales(lines(spark, *rows))


def test_fact_publishing_is_idempotent(built_lake, target):
    assert (WAREHOUSE_FACT, 3, 3, 3) in to_normalized_rows(
        publish_star(built_lake, target)
    )
    rerun_counts = to_normalized_rows(publish_star(built_lake, target))
    assert {
        (WAREHOUSE_FACT, 3, 0, 3),
        ("DIM_DATE", 1826, 1826, 1826),
        ("DIM_ORDER", 1, 1, 1),
    } < set(rerun_counts)
    assert_same_rows(target.read(WAREHOUSE_FACT), built_lake.gold[FACT_TABLE].read())


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, target):
    fact_df = facts(spark, line())
    target.append(WAREHOUSE_FACT, fact_df)
    target.append(
        WAREHOUSE_FACT, fact_df.select(*map(str.upper, reversed(fact_df.columns)))
    )
    for mismatched_df in (fact_df.drop("city"), fact_df.selectExpr("*", "1 AS extra")):
        with pytest.raises(ColumnError):
            target.append(WAREHOUSE_FACT, mismatched_df)
    assert_same_rows(target.read(WAREHOUSE_FACT), facts(spark, line(), line()))


def test_partially_loaded_batch_is_completed_on_request(spark, target):
    target.append(WAREHOUSE_FACT, facts(spark, line(), LINE_WITHOUT_LINEAGE))
    source_df = facts(
        spark, line(), line(), line(sales=5.0), line(batch_id=2), LINE_WITHOUT_LINEAGE
    )
    assert publish_facts(source_df, target) == 1
    assert publish_facts(source_df, target, complete_batches=True) == 2
    assert_same_rows(target.read(WAREHOUSE_FACT), source_df)


def test_retrying_failed_republish_preserves_other_batches(
    spark, lake, target, monkeypatch
):
    other_rows = [line(batch_id=7)] * 2
    corrected_rows = [line(), line(), LINE_WITHOUT_LINEAGE]
    target.append(
        WAREHOUSE_FACT,
        facts(
            spark,
            *other_rows,
            line(sales=1.0),
            LINE_WITHOUT_LINEAGE,
            LINE_WITHOUT_LINEAGE,
        ),
    )
    original_replace = target.replace
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="planned failure"
    ):
        patcher.setattr(
            target,
            "replace",
            lambda name, df: original_replace(name, with_task_failure(df)),
        )
        republish_batches(facts(spark, *corrected_rows), target, lake)
    republish_batches(facts(spark, *corrected_rows), target, lake)

    target.append(WAREHOUSE_FACT, facts(spark, line(batch_id=8)))
    republish_batches(facts(spark, *corrected_rows), target, lake)
    assert_same_rows(
        target.read(WAREHOUSE_FACT),
        facts(spark, *other_rows, *corrected_rows, line(batch_id=8)),
    )


def test_failed_initial_write_can_be_retried(spark, target):
    with pytest.raises(Exception, match="planned failure"):
        target.replace("NUMBERS", with_task_failure(spark.range(50)))
    target.replace("NUMBERS", spark.range(1))
    assert to_normalized_rows(target.read("NUMBERS")) == [(0,)]


def test_publishes_nothing_when_star_schema_is_missing(lake, warehouse):
    with pytest.raises(FileNotFoundError):
        publish_star(lake, warehouse)
    assert not warehouse.table("DIM_DATE").exists()


def test_read_options_apply_per_table(spark, tmp_path):
    read_options = {"A": {"inferSchema": "true"}}
    connector = ConnectorWarehouse(
        spark, "csv", {"header": "true"}, "path", f"{tmp_path}/", read_options
    )
    for name in "AB":
        connector.replace(name, spark.range(1))
    assert [connector.read(name).dtypes for name in "AB"] == [
        [("id", "int")],
        [("id", "string")],
    ]


@pytest.mark.parametrize(
    ("database", "quoted"), [("postgresql", '"batch_id"'), ("mysql", "`batch_id`")]
)
def test_jdbc_counts_are_pushed_down(spark, database, quoted):
    # Dummy URL; no connection is opened.
    url = f"jdbc:{database}://warehouse.invalid/sales"
    connector = ConnectorWarehouse(spark, "jdbc", {"url": url}, prefix="mart.")
    assert connector.count_options("T") == {
        "url": url,
        "query": "SELECT COUNT(*) AS row_count FROM mart.T",
    }
    expected_query = (
        f"SELECT {quoted}, COUNT(*) AS row_count FROM mart.T GROUP BY {quoted}"
    )
    assert connector.count_options("T", ["batch_id"])["query"] == expected_query
