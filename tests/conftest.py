"""Shared fixtures: session-scoped Spark sessions and paths to the sample datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from safralake.session import build_session

# The tests run many query plans on very few rows, so startup cost matters more than throughput.
TEST_SPARK_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-XX:+UseParallelGC -XX:MetaspaceSize=1g -Xms3g"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    dir_config = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", TEST_SPARK_CONFIG | dir_config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data.", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny(data_dir) -> str:
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def scattered(spark) -> SparkSession:
    """Return a session that mimics large data by disabling partition coalescing and auto-broadcast.

    It uses a non-UTC time zone, since results must not depend on the session time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def small_splits(spark) -> SparkSession:
    """Return a session that splits every file larger than 8 kB across multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session
