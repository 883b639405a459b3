import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pulselake.plans.lake import Lake
from pulselake.session import build_session
from pulselake.sources.catalog import new_database_name
from tests import odd_tables
from tests.rows import INPUT_TABLES, write_part


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # The tests run many small queries, so planning and code generation dominate the runtime.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a time zone with DST to expose wall-clock timestamps that are treated as instants.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "a lake"))


@pytest.fixture
def database() -> str:
    return new_database_name()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    input_dir = tmp_path_factory.mktemp("odd")
    for table, rows in odd_tables.build().items():
        write_part(input_dir, table, rows)
    return str(input_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    input_dir = tmp_path_factory.mktemp("empty")
    for table in INPUT_TABLES:
        write_part(input_dir, table, [])
    return str(input_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty input tables."""
    return request.getfixturevalue(request.param)
