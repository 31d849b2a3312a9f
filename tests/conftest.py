"""Shared pytest fixtures for Spark sessions and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pairloom.plans import limits
from pairloom.session import build_session

TIGHT_LIMITS = {
    limits.TILE_ROWS: 7,
    limits.TASK_ROWS: 9,
    limits.MATRIX_ROWS: 40,
    limits.PACKED_ENTRIES: 5,
    limits.STORED_ROWS: 150,
    limits.BROADCAST_ROWS: 1,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -XX:MetaspaceSize=512m"
        " -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("pairloom tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight(spark: SparkSession) -> SparkSession:
    """Return a session whose low limits make small inputs use the paths for large, skewed data."""
    session = spark.newSession()
    for limit, value in TIGHT_LIMITS.items():
        session.conf.set(limit.setting, str(value))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
