"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from ticketlake.operators.joins import BROADCAST_LIMIT_SETTING
from ticketlake.session import open_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session set to UTC+05:45 to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Tests run many query plans on small inputs, so the JVM's optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    with open_session(os.cpu_count(), spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def split_spark(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs by disabling broadcast joins and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(BROADCAST_LIMIT_SETTING, -1)
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small multi-file tables with nulls, ties, duplicates, hot keys and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
