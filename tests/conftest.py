"""Shared fixtures: one local Spark session, the feed folders, and a DuckDB comparer."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests import compare


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="eventide-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("eventide-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="eventide-case-")


@pytest.fixture(scope="session")
def duck():
    return compare.DuckTables()
