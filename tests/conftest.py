"""Shared fixtures: a local Spark session and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tallyhouse.runtime.session import build_session
from tests.support import write_dataset
from tests.tangled import generate_dirty_tables

# On tiny tables, the optimising JIT compiler and the concurrent garbage collector cost more time than they save.
JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -XX:MetaspaceSize=1g -Xms4g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
    }
    session = build_session("tallyhouse-tests", "local[8,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def own_session(spark: SparkSession) -> SparkSession:
    """Return a session whose config and temp views are isolated from other tests."""
    return spark.newSession()


@pytest.fixture(scope="session")
def datasets(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Map dataset names to directories: three scale factors, a dirty dataset and an empty dataset."""
    return {
        **{
            scale: f"{os.environ['TEST_DATA_DIR']}/{scale}"
            for scale in ("sf0.001", "sf0.01", "sf0.1")
        },
        "tangled": write_dataset(
            tmp_path_factory.mktemp("tangled"), generate_dirty_tables(seed=1)
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty"), {}),
    }
