"""Small test cases with hand-computed expected results instead of a reference SQL query."""

from datetime import timedelta

import pytest

from rainspark.models import odds
from rainspark.models.drift import compute_input_drift
from rainspark.models.labels import attach_labels
from rainspark.operators import cleaning, drops, feeds, gauges, health, humidity, misses
from rainspark.operators.clocks import compute_clock_offsets
from rainspark.session import create_local_dataframe
from tests.support import INF, NAN, at, records, spread, table, values

# Lower energy bounds of the first two drop bins.
FIRST, SECOND = 0.6, 0.6 + 0.13 / 0.6


def row(minutes, device="a", **fields):
    return {
        "device": device,
        "time": None if minutes is None else at(minutes),
        **fields,
    }


def feed(spark, name, *rows):
    """Build a feed DataFrame in which identical rows share a `msg_id` to simulate resends."""
    return table(
        spark, name, *({"msg_id": rows.index(record), **record} for record in rows)
    )


def assert_rows(df, columns, *expected):
    column_names = columns.split()
    actual = [
        tuple(record.values())
        for record in records(df.select(*column_names), *column_names)
    ]
    assert actual == [pytest.approx(expected_row) for expected_row in expected]


def test_merge_coverage(spark):
    readings_df = feed(
        spark, "calibrated", row(5), row(5), row(10), row(30), row(None), row(5, None)
    )
    sound_df = feed(spark, "dsd_raw", row(0), row(9), row(31))
    coverage_df = feeds.compute_merge_coverage(
        readings_df, sound_df, feed(spark, "internal_rh", row(10))
    )
    assert_rows(coverage_df, " ".join(coverage_df.columns[2:]), (3, 2, 1, 1, 180, 0))


def test_device_with_both_internal_rh_columns_gets_null_features(spark):
    readings_df = feed(
        spark, "calibrated", *(row(1, device, rh=0.8) for device in "abcd")
    )
    internal_rows = [row(0, "a", rh_u21=40.0), row(0, "b", spec_rh_1=0.0, rh_u21=NAN)]
    internal_rows += [row(0, "c", rh_u21=40.0), row(90, "c", spec_rh_1=50.0)]
    assert_rows(
        humidity.compute_mixed_fleet_rh_features(
            readings_df, feed(spark, "internal_rh", *internal_rows)
        ),
        "device internal_column internal_rh_delta internal_rh_ratio",
        ("a", "rh_u21", 40, 2),
        ("b", "spec_rh_1", 80, None),
        ("c", "both", None, None),
        ("d", "none", None, None),
    )


def test_dew_point_ratio(spark):
    readings = [row(0, tair=12.0, tdew=tdew) for tdew in (-4.0, 0.0, INF)]
    features_df = humidity.add_dew_point_features(feed(spark, "calibrated", *readings))
    assert values(features_df, "dew_temp_ratio", "msg_id") == [-3, None, None]


def test_drop_energy_spectrum_deduplicates_resends(spark):
    first = row(0, "RS2A1", dsd0=2.0, dsd1=NAN)
    second = row(1, "RS2A2", dsd0=1.0, dsd1=6.0)
    spectrum_df = drops.compute_drop_energy_spectrum(
        feed(spark, "dsd_raw", first, first, second)
    )
    assert spectrum_df.count() == 32
    expected = [(0, 3, 1.8, 1.8 / 6.7), (1, 6, 4.9, 4.9 / 6.7), (2, 0, 0, 0)]
    assert_rows(
        spectrum_df.where("bin < 3"), "bin drops energy energy_share", *expected
    )


def test_hourly_drop_summary_uses_corrected_record(spark):
    sound_rows = [
        row(0, dsd0=99.0),
        row(0, dsd0=2.0, pft0=3.0),
        row(59, dsd1=6.0, pft0=0.0, pft1=7.0),
    ]
    summary_df = drops.summarize_drops_hourly(
        feed(spark, "dsd_raw", *sound_rows, row(None, dsd0=1.0))
    )
    mean_energy = (2 * FIRST + 6 * SECOND) / 2
    assert_rows(
        summary_df,
        " ".join(summary_df.columns[2:]),
        (2, 8, mean_energy, 6 * SECOND, 2, 7),
    )


def test_spectrum_quality(spark):
    flat = row(0, **spread(fft=[2.0] * 38, dsd=[0.0] * 32, pft=[0.0]))
    corrupt = row(1, **spread(fft=[2.0] * 37 + [-1.0], dsd=[0.0] * 31))
    quality_df = drops.summarize_spectrum_quality(
        feed(spark, "dsd_raw", flat, flat, corrupt, row(2, fft0=1.0))
    )
    assert_rows(quality_df, " ".join(quality_df.columns[1:]), (3, 1, 1, 1, 1, 2, 2, 1))


def test_stuck_readings_require_distinct_timestamps(spark):
    stuck_rows = [
        row(minutes, fft1=1.0, tair=tair)
        for minutes, tair in ((0, NAN), (0, None), (20, None))
    ]
    other_rows = [
        row(5, fft1=2.0),
        row(5, fft1=2.0),
        row(1, tair=3.0),
        row(2, tair=3.0),
    ]
    (actual,) = records(
        cleaning.find_stuck_readings(
            table(spark, "merged_history", *stuck_rows, *other_rows)
        )
    )
    assert tuple(actual.values()) == ("a", at(0), at(20), 3)


def test_reporting_gap_must_exceed_fifteen_minutes(spark):
    readings_df = table(
        spark, "raw_readings", row(0), row(15), row(30.5), row(None), row(90, "b")
    )
    (gap,) = records(health.find_reporting_gaps(readings_df))
    assert tuple(gap.values()) == ("a", at(15), at(30.5), 15.5)


def test_battery_metrics_ignore_non_finite_values(spark):
    messages = [
        row(0, batt_current=-10.0, batt_pct=NAN, batt_volt=3.9, reset=5),
        row(20, batt_current=30.0, batt_pct=80.0, batt_volt=-INF, reset=3),
        row(40, batt_volt=3.7, reset=5),
    ]
    hourly_df = health.summarize_battery_resets_hourly(
        table(spark, "device_health", *messages)
    )
    columns = "avg_batt_current avg_batt_pct min_batt_volt reset_5 reset_0"
    assert_rows(hourly_df, columns, (10, 80, 3.7, 2, 0))


def test_labels_conflict_only_when_finite_values_differ(spark):
    label_rows = ((0, 1.0), (0, 3.0), (1, 2.0), (1, 2.0), (1, NAN), (None, 5.0))
    labels_df = table(
        spark,
        "rain_labels",
        *(row(minutes, label=label) for minutes, label in label_rows)
    )
    labelled_df = attach_labels(
        table(spark, "merged_history", row(0), row(1), row(None)), labels_df
    )
    expected = [(None, 0, False), (2, 2, False), (2, 2, True)]
    assert_rows(labelled_df, "label label_count conflict", *expected)


@pytest.fixture(scope="module")
def hours(spark):
    """Return five hourly weather rows (the last on the next day) and the matching gauge rows."""
    rain = (
        (0, 0.0, 2.0),
        (60, 0.0, 1.0),
        (120, 0.0, 1.0),
        (180, 5.0, 1.0),
        (1440, 2.0, 0.0),
    )
    weather_rows = [
        row(minutes, precip=precip, precip_version="v1") for minutes, precip, _ in rain
    ]
    gauge_rows = [
        row(minutes, ref_precip=ref_precip)
        for minutes, _, ref_precip in (*rain, (0, None, 9999.0))
    ]
    return table(spark, "hourly_weather", *weather_rows), table(
        spark, "gauge_hourly", *gauge_rows
    )


def test_rain_error_by_version(hours):
    errors_df = gauges.compute_error_by_version(gauges.build_gauge_pairs(*hours))
    assert_rows(
        errors_df,
        " ".join(errors_df.columns[2:]),
        (5, 3, 2, 0.4, 2, (26 / 5) ** 0.5, 1, 3, 1),
    )


def test_daily_rain_totals(hours):
    columns = "cum_precip cum_ref_precip hours precip ref_precip"
    assert_rows(
        gauges.compute_daily_rain_totals(*hours),
        columns,
        (5, 5, 4, 5, 5),
        (7, 5, 1, 2, 0),
    )


def test_missed_rain_acoustics(spark, hours):
    history_df = table(
        spark, "merged_history", row(5, dsd3=1.0), row(59), row(60, dsd3=0.0, dsd4=INF)
    )
    assert_rows(
        misses.classify_missed_rain_acoustics(*hours, history_df),
        "observations with_drops verdict",
        (0, 0, "no_data"),
        (1, 0, "silent"),
        (2, 1, "heard"),
    )


def test_fault_miss_correlation(spark, hours):
    readings = [
        row(0, p=-1000.0),
        row(65, p=-1000.0),
        row(120, p=-999.9),
        row(180),
        row(1440),
    ]
    patterns_df = misses.count_fault_patterns(
        *hours, table(spark, "raw_readings", *readings)
    )
    result_df = misses.compute_fault_miss_correlation(patterns_df).where(
        "sensor in ('p', 'rh')"
    )
    expected = [
        ("p", 2, 2, 2, 1, 1, 0.5, 3**-0.5),
        ("rh", 0, 0, 4, 3, None, 0.75, None),
    ]
    assert_rows(result_df, " ".join(result_df.columns), *expected)


def test_gauge_sheet_audit(spark):
    weather_df = table(
        spark, "hourly_weather", row(0, "A", precip=1.0), row(60, "A", precip=NAN)
    )
    cases = {
        "usable": row(0, "A"),
        "no_key": row(None, "A"),
        "no_reading": row(0, "A", ref_precip=1000.0),
        "no_device_rain": row(60, "A"),
        "misspelt_device": row(0, "a "),
        "off_the_hour": row(10, "A"),
        "no_device_hour": row(120, "A"),
    }
    gauge_rows = (
        {"site_id": name, "ref_precip": 0.0, **case} for name, case in cases.items()
    )
    audit_df = gauges.audit_gauge_sheet(
        table(spark, "gauge_hourly", *gauge_rows), weather_df
    )
    assert_rows(
        audit_df,
        "site_id finding entries",
        *((name, name, 1) for name in sorted(cases))
    )


def test_missed_rain_requires_majority_of_wet_neighbours(spark):
    rain = {0: (0.0, 1.0, 3.0), 60: (0.0, 0.0, 3.0)}
    weather_rows = [
        row(m, d, precip=mm)
        for m, amounts in rain.items()
        for d, mm in zip("abc", amounts)
    ]
    location_rows = [
        row(minutes + 5, device, location="x") for minutes in rain for device in "aabc"
    ]
    result_df = misses.find_missed_rain_by_neighbours(
        table(spark, "hourly_weather", *weather_rows),
        table(spark, "device_health", *location_rows),
    )
    assert_rows(
        result_df, "device neighbours wet_neighbours neighbour_precip", ("a", 2, 2, 2)
    )


def test_clock_offsets(spark):
    readings_df = feed(
        spark, "calibrated", row(0), row(0, rh=1.0), row(20), row(40), row(60), row(80)
    )
    other_feeds = {
        "sound": feed(spark, "dsd_raw", row(-1), row(1), row(20.5), row(35), row(62))
    }
    other_feeds["silent"] = feed(spark, "internal_rh")
    offsets_df = compute_clock_offsets(readings_df, other_feeds)
    expected = [("silent", 5, 0, None, None, 0, None), ("sound", 5, 4, -15, 90, 2, 300)]
    assert_rows(offsets_df, " ".join(offsets_df.columns[1:]), *expected)
    assert values(
        compute_clock_offsets(readings_df, other_feeds, timedelta(minutes=1)),
        "paired",
        "feed",
    ) == [0, 2]


def test_input_drift(spark):
    baseline = create_local_dataframe(
        spark, [("any", x) for x in (1.0, 2.0, 3.0, 4.0)], "device string, x double"
    )
    new = [("SAME1", x + 1e-8) for x in (1.0, 2.0, 3.0, 4.0)] + [
        ("HIGH1", 4.0),
        ("HIGH2", 9.0),
    ]
    new = create_local_dataframe(spark, new, "device string, x double")
    columns = "device_type baseline_rows new_rows baseline_median new_median distance outside_rows"
    expected = [("HIGH", 4, 2, 2.5, 6.5, 0.75, 1), ("SAME", 4, 4, 2.5, 2.5, 0, 0)]
    assert_rows(compute_input_drift(baseline, new, ["x"]), columns, *expected)
    no_baseline_df = compute_input_drift(baseline.limit(0), new.where("x > 5"), ["x"])
    assert_rows(no_baseline_df, columns, ("HIGH", 0, 1, None, 9, None, None))


def test_odds_fit_raises_when_not_converged(spark, hours, monkeypatch):
    monkeypatch.setattr(odds, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        odds.fit_missed_rain_odds(
            misses.count_fault_patterns(*hours, table(spark, "raw_readings", row(0)))
        )
