"""Tests for JDBC reads, using an embedded Derby database that opens no network port."""

import os

import pytest

from rainspark.cli import main
from rainspark.operators.layout import nan_to_null
from rainspark.queries.health_sql import DEVICE_HEALTH_REPORT
from rainspark.sources.tables import load_table
from tests.support import assert_same_rows, at, run_sql, table


@pytest.fixture(autouse=True)
def no_database_log(spark):
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)


def test_health_report_from_jdbc_matches_reference_sql(spark, tiny_fleet, tmp_path):
    url = "jdbc:derby:memory:report"
    report_path = str(tmp_path / "report")
    for name in ("device_health", "raw_readings", "hourly_weather", "sites"):
        nan_to_null(load_table(spark, tiny_fleet, name)).write.jdbc(
            f"{url};create=true", name
        )
    health_args = ["--start", "2022-10-01", "--end", "2023-03-01", "--database", url]
    main(["health", tiny_fleet, str(tmp_path / "store"), report_path, *health_args])
    assert_same_rows(
        spark.read.parquet(report_path), run_sql(tiny_fleet, DEVICE_HEALTH_REPORT)
    )
