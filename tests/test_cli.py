"""End-to-end CLI tests, from a raw export through warehouse data quality checks."""

import json
from pathlib import Path

import pytest

from starmart.catalog import snapshot_queries
from starmart.cli import COMMANDS, build_parser, main
from starmart.model import WAREHOUSE_FACT
from tests.support import make_csv_text, land, to_normalized_rows


def starmart(command: str, **arguments) -> None:
    flags = (
        (f"--{name.replace('_', '-')}", value) for name, value in arguments.items()
    )
    main(
        [
            command,
            *(flag if value is True else f"{flag}={value}" for flag, value in flags),
        ]
    )


def test_stage_commands_run_pipeline_from_export_to_findings(
    spark, landing, lake, warehouse, tmp_path, capsys
):
    export = tmp_path / "export.csv"
    export.write_text(
        make_csv_text(
            {},
            {"customer_id": "c-1 ", "order_date": "soon"},
            {"customer_name": "Renamed"},
        )
    )
    starmart("land", export=export, landing=landing.path, max_records=2)
    starmart("ingest", landing=landing.path, lake=lake.root)
    starmart("build", lake=lake.root, load_date="2016-06-01")
    starmart("publish", lake=lake.root, to_folder=warehouse.root)
    warehouse.append(WAREHOUSE_FACT, warehouse.read(WAREHOUSE_FACT))
    starmart("check", lake=lake.root, landing=landing.path, to_folder=warehouse.root)

    def read_findings(name, *columns):
        return to_normalized_rows(lake.findings(name).read().select(*columns))

    assert read_findings("unequal_batches", "status") == [("surplus",)] * 2
    assert read_findings("spelling_variants", "spelling", "usual_spelling") == [
        ("c-1 ", "C-1")
    ]
    assert (
        read_findings("conflicts", "member")
        == read_findings("drift", "member")
        == [("C-1",)]
    )
    assert read_findings("quarantine", "fault", "raw_value") == [("order_date", "soon")]

    starmart("republish", lake=lake.root, to_folder=warehouse.root)
    assert warehouse.read(WAREHOUSE_FACT).count() == 3

    superseded_paths = lake.bronze.locations()
    lake.bronze.compact()
    capsys.readouterr()
    starmart("superseded", lake=lake.root)
    assert capsys.readouterr().out.split() == superseded_paths


def test_run_loads_archive_into_catalog_with_options_file(
    spark, landing, lake, tmp_path
):
    land(landing, "a.csv", make_csv_text({"order_date": "2016-02-02"}))
    archive = tmp_path / "archive"
    options_file = tmp_path / "options.json"
    options_file.write_text(json.dumps({"compression": "gzip"}))
    spark.sql("CREATE NAMESPACE command_line")
    starmart("pack", landing=landing.path, archive=archive)
    target_args = {"to_catalog": "command_line", "options_file": options_file}
    starmart(
        "run",
        archive=archive,
        lake=lake.root,
        incremental=True,
        widen_calendar=True,
        **target_args,
    )
    fact_df = spark.table("command_line.fact_sales")
    assert fact_df.join(spark.table("command_line.dim_date"), "date_key").count() == 1
    assert all(path.endswith(".gz.parquet") for path in fact_df.inputFiles())


def test_snapshot_query_writes_result(spark, data_dir, tmp_path):
    starmart(
        "query",
        name="star_key_audit",
        snapshot=data_dir / "sf0.001",
        output=tmp_path / "out",
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


@pytest.mark.parametrize("targets", [[], ["--to-folder=a", "--to-catalog=b"]])
def test_publish_requires_exactly_one_target(targets):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["publish", "--lake=lake", *targets])


def test_readme_lists_every_command_and_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    names = [
        *(command.__name__.replace("_", "-") for command in COMMANDS),
        *snapshot_queries(),
    ]
    assert [name for name in names if f"`{name}`" not in readme] == []
