"""Shared fixtures: a local Spark session and the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders is
read from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shoplens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return data_dir("sf0.001")
