"""Pytest fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.helpers import data_root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("batchlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.maxMetadataStringLength", "10000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="batchlens-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root()


@pytest.fixture(scope="session")
def sf01(root):
    return str(root / "sf0.01")


@pytest.fixture(scope="session")
def odd(root):
    path = root / "odd"
    if not path.exists():
        pytest.skip("no odd data folder")
    return str(path)
