from __future__ import annotations

import logging
import os
import uuid

import pytest
from pyspark.logger import PySparkLogger

from loadwright.session import ROWS_PER_TASK, build_session, scoped_settings
from loadwright.sources.jdbc import Database
from loadwright.warehouse import Warehouse
from tests.odd_rows import TABLES, write_edge_case_source
from tests.support import get_data_dir, write_source


def pytest_generate_tests(metafunc):
    """Parametrize `any_source` with edge-case data, plus sample and empty tables if TEST_THOROUGH is set."""
    if "any_source" in metafunc.fixturenames:
        source_kinds = (
            ["odd", "sample", "empty"] if os.environ.get("TEST_THOROUGH") else ["odd"]
        )
        metafunc.parametrize("any_source", source_kinds, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "loadwright tests",
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} -XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    for logger_name in ("SQLQueryContextLogger", "DataFrameQueryContextLogger"):
        PySparkLogger.getLogger(logger_name).setLevel(logging.CRITICAL)
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def database() -> Database:
    """Return an empty in-memory Derby database embedded in the test JVM."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def tiny_tasks(spark):
    """Force large-input code paths on small data: auto-broadcast is disabled, and six rows can make a hot key."""
    with scoped_settings(
        spark, {ROWS_PER_TASK: 5, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(scope="session")
def sample_source() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_edge_case_source(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, []))


@pytest.fixture
def any_source(request) -> str:
    if request.param == "odd":
        request.getfixturevalue("tiny_tasks")
    return request.getfixturevalue(f"{request.param}_source")
