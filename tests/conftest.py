"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hearthline.session import build_session
from tests.rough_data import write_dirty_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with midnight DST transitions to expose time zone bugs."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark configuration for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def delivered_dir() -> str:
    """Return the path to a provided dataset large enough for statistical checks."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dirty copy of the smallest dataset with every edge case its format allows."""
    return write_dirty_copy(small_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session", params=["delivered_dir", "rough_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize tests over the provided and dirty datasets."""
    return request.getfixturevalue(request.param)
