"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the
small odd-row copy comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cohortix-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cohortix-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = os.path.join(_data_root(), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(_data_root().rstrip("/")), "odd")
    return odd
