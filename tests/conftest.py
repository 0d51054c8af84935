from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from factorloom.session import open_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import TINY_LIMITS, session_options, slow_param


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = open_session(
        "factorloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # As on a cluster, tasks cannot import the library from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["broadcast", "shuffled"])
def layout(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test with default size thresholds, then with ones low enough to force shuffles."""
    with session_options(spark, TINY_LIMITS if request.param == "shuffled" else {}):
        yield request.param


@pytest.fixture(params=["odd", slow_param("sample"), slow_param("odd-shuffled")])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test on edge-case data, sample data, and edge-case data with forced shuffles."""
    dataset, _, shuffled = request.param.partition("-")
    with session_options(spark, TINY_LIMITS if shuffled else {}):
        yield request.getfixturevalue(f"{dataset}_dir")
