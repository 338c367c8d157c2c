"""Check that approximate (sketch-based) profiles stay within their stated error bounds."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from rainspark.operators import profiles
from rainspark.queries import health, sound, validation
from rainspark.queries.common_sql import KEYS_NOT_NULL, SENSORS, utc_day
from rainspark.queries.sound_sql import SOUND_RECORDS
from rainspark.queries.validation_sql import GAUGE_PAIRS
from tests.support import records, run_sql

FEATURE_VALUES = f"""
select device_type, unnest(['weighted_dsd_sum', 'dsd_max', 'fft_max']) as feature,
    unnest([heard, list_max(dsd), list_max(fft)]) as value
from ({SOUND_RECORDS})
"""
ERROR_VALUES = (
    f"select precip_version, abs(precip - ref_precip) as value from ({GAUGE_PAIRS})"
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(sound.approx_feature_quantiles, FEATURE_VALUES, id="features"),
        pytest.param(validation.approx_error_quantiles, ERROR_VALUES, id="errors"),
    ],
)
def test_approx_quantiles_are_within_rank_error(spark, rough_fleet, query, statement):
    groups = defaultdict(list)
    for row in run_sql(rough_fleet, statement).to_pylist():
        if (value := row.pop("value")) is not None:
            groups[tuple(row.values())].append(value)
    actual = query(spark, rough_fleet).collect()
    assert len(actual) == len(groups) * len(profiles.QUANTILES)
    for *group, quantile, n, value in actual:
        group_values = np.array(groups[tuple(group)])
        assert n == len(group_values)
        assert np.mean(group_values < value - 1e-9) <= quantile + 0.002
        assert np.mean(group_values <= value + 1e-9) >= quantile - 0.002


def test_daily_and_rolling_weekly_device_counts(spark, rough_fleet):
    failing_expr = f"list_contains([{', '.join(SENSORS)}], -1000) as failing"
    statement = f"select {utc_day()} as day, device, {failing_expr} from raw_readings where {KEYS_NOT_NULL}"
    readings = run_sql(rough_fleet, statement).to_pylist()
    actual = records(health.approx_reporting_devices(spark, rough_fleet), "day")
    assert [row["day"] for row in actual] == sorted(
        {reading["day"] for reading in readings}
    )
    for row in actual:
        assert row["readings"] == sum(
            reading["day"] == row["day"] for reading in readings
        )
        for suffix, days in (("", 1), ("_7d", 7)):
            window_readings = [
                r
                for r in readings
                if row["day"] - timedelta(days) < r["day"] <= row["day"]
            ]
            failing_readings = [
                reading for reading in window_readings if reading["failing"]
            ]
            for name, rows in (
                ("devices", window_readings),
                ("failing_devices", failing_readings),
            ):
                exact_count = len({reading["device"] for reading in rows})
                assert row[name + suffix] == pytest.approx(exact_count, rel=0.05)


def test_device_counts_at_high_cardinality(spark):
    readings_df = spark.range(300_000).selectExpr(
        "string(id % 200000) as device",
        "timestamp_seconds(id div 100000 * 86400) as time",
        *(f"0D as {sensor}" for sensor in SENSORS),
    )
    last_day = records(profiles.estimate_reporting_devices(readings_df), "day")[-1]
    assert (last_day["devices"], last_day["devices_7d"]) == pytest.approx(
        (100_000, 200_000), rel=0.05
    )
    assert last_day["failing_devices"] == last_day["failing_devices_7d"] == 0
