"""Tests for the health report, its snapshot, and validation against rain gauges."""

import pytest

from rainspark.functions.clock import Period
from rainspark.operators import gauges, health, misses
from rainspark.session import create_local_dataframe
from tests.support import INF, NAN, at, records, table, values

PERIOD = Period(at(), at(days=1))


@pytest.fixture(scope="module")
def tables(spark):
    """Build tables for devices a to d at one site; a, b and d each have one failed pressure reading."""
    base_rows = [
        {"device": device, "time": at(10), "location": "yard"} for device in "abcd"
    ]
    published_precip = {
        "a": (0.0, "v1"),
        "b": (0.0, None),
        "c": (None, "v1"),
        "d": (0.0, "v1"),
    }
    gauge_readings = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 2.0),
        ("b", -1.0),
        ("c", 1.0),
        ("d", 1.0),
    ]
    gauge_readings += [
        ("a", invalid_value) for invalid_value in (1000.0, NAN, -INF, None)
    ]
    rows_by_table = {
        "sites": [{"id": "yard", "name": "Yard"}],
        "device_health": [row | {"reset": 0} for row in base_rows]
        + [base_rows[0] | {"location": "unknown"}],
        "raw_readings": [
            row | {"p": -999.9 if row["device"] == "c" else -1000.0}
            for row in base_rows
        ],
        "hourly_weather": [
            {
                "device": device,
                "time": at(),
                "precip": precip,
                "precip_version": version,
            }
            for device, (precip, version) in published_precip.items()
        ],
        "gauge_hourly": [
            {"device": d, "time": at(), "ref_precip": mm} for d, mm in gauge_readings
        ],
    }
    return {name: table(spark, name, *rows) for name, rows in rows_by_table.items()}


def test_profiles_of_empty_input_include_every_column_and_fault(spark, tables):
    profile = misses.profile_nulls(
        create_local_dataframe(spark, [], "a double, b string")
    )
    assert sorted(map(tuple, profile.collect())) == [("a", 0, 0), ("b", 0, 0)]
    sources = (
        tables["hourly_weather"],
        tables["gauge_hourly"],
        table(spark, "raw_readings"),
    )
    rates = misses.compute_fault_miss_correlation(
        misses.count_fault_patterns(*sources)
    ).collect()
    assert [tuple(row)[1:] for row in rates] == [(0, 0, 0, 0, None, None, None)] * 6


def test_outage_spans_gaps_and_ends_at_next_healthy_timestamp(spark):
    readings = [
        (0, 1.0),
        (1, -1000.0),
        (2, NAN),
        (3, 5.0),
        (3, -1000.0),
        (4, -999.9),
        (9, -1000.0),
    ]
    rows = [
        {"device": "a", "time": at(minute), "temp": value} for minute, value in readings
    ]
    outages = records(
        health.find_sensor_outages(table(spark, "raw_readings", *rows * 2)), "started"
    )
    assert [tuple(row.values()) for row in outages] == [
        ("a", "temp", at(1), at(3), 2, at(4)),
        ("a", "temp", at(9), at(9), 1, None),
    ]


def test_correlation_requires_nonzero_variance_in_both_columns(spark):
    pairs_by_device = {
        "curved": [(1.0, 1.0), (4.0, 2.0), (100.0, 3.0)],
        "deaf": [(0.1, 1.0), (0.1, 2.0)],
        "single": [(1.0, 1.0)],
    }
    rows = [
        (device, *pair) for device, pairs in pairs_by_device.items() for pair in pairs
    ]
    df = create_local_dataframe(
        spark, rows, "device string, precip double, ref_precip double"
    )
    nonlinear, constant, single_point = sorted(
        map(tuple, gauges.compute_gauge_correlation(df).collect())
    )
    assert nonlinear[1:] == pytest.approx((3, 0.879037, 1.0, 49.5, -64.0), abs=1e-6)
    assert constant[1:] == pytest.approx((2, None, None, 0.0, 0.1))
    assert single_point[1:] == (1, None, None, None, None)
