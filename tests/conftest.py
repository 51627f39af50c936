"""Shared fixtures: a local Spark session, the test tables and DuckDB views."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[8]")
               .appName("latelake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="latelake-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def tables() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables() -> str:
    return f"{data_root()}/odd"


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="latelake-case-")
