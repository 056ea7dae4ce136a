"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets (and ``odd``)
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from tidemark.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    builder = SparkSession.builder.master("local[4]").appName("tidemark-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture()
def store_root(tmp_path) -> str:
    return str(tmp_path / "layers")
