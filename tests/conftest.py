"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from rainspark.plans.training import TrainingResult
from rainspark.queries.models import train_and_save_model
from rainspark.session import WIDE_ROW_SETTINGS, build_session
from tests.rough import write_corrupted_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        **WIDE_ROW_SETTINGS,
        "spark.master": "local[4]",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "2040k",
        "spark.sql.shuffle.partitions": "4",
        # A fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("rainspark tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_fleet(fleet: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = str(tmp_path_factory.mktemp("rough"))
    write_corrupted_copy(fleet, folder)
    return folder


@pytest.fixture(scope="session")
def trained(spark: SparkSession, fleet: str) -> TrainingResult:
    return train_and_save_model(spark, fleet)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(name: str, value: str) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)
