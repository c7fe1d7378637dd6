import os
import time
from pathlib import Path

import pytest

from starmart.session import start_session
from starmart.sources.lake import Lake
from starmart.sources.landing import LandingFolder
from starmart.sources.warehouse import FolderWarehouse

pytest.register_assert_rewrite("tests.expectations", "tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Spark returns timestamps to Python as naive datetimes in the local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs, so compilation dominates the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing a snapshot for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    (tmp_path / "landing").mkdir()
    return LandingFolder(spark, str(tmp_path / "landing"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def warehouse(spark, tmp_path) -> FolderWarehouse:
    return FolderWarehouse(spark, tmp_path / "warehouse")
