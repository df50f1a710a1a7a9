"""Fixtures for the shared Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from clicktraits.session import build_session, session_options
from tests import odd_tables
from tests.large_tables import LARGE_TABLE_OPTIONS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # On tables this small, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


def given_tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the test tables in {scale_factor}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return given_tables("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return given_tables("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd_tables")
    odd_tables.write(folder)
    return str(folder)


@pytest.fixture
def as_if_large(spark):
    with session_options(spark, LARGE_TABLE_OPTIONS):
        yield


@pytest.fixture(params=["default_plans", "large_table_plans"])
def both_plans(request) -> None:
    if request.param == "large_table_plans":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["given_tables", "odd_tables_as_if_large"])
def data_dir(request) -> str:
    """Provide the smallest test dataset with default query plans, then the edge-case dataset with large-table plans."""
    if request.param == "given_tables":
        return request.getfixturevalue("tiny_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir")
