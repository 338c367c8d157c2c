"""DuckDB SQL equivalents of the `health` queries. Messages are joined before aggregation."""

from rainspark.queries.common_sql import (
    KEYS_NOT_NULL,
    SENSORS,
    STUDY_PERIOD_FILTER,
    finite,
    utc_hour,
    nan_to_null,
)

STUDY_FILTER = f"{STUDY_PERIOD_FILTER} and device in (select device from study_devices)"

_STATUS_AGGREGATES = f"""
    avg({finite("batt_current")}) as avg_batt_current, avg({finite("batt_pct")}) as avg_batt_pct,
    min({finite("batt_volt")}) as min_batt_volt, """ + ", ".join(
    f'count(*) filter ("reset" = {code}) as reset_{code}'
    for code in (0, 1, 2, 5, 6, 8, 9, 12, 13, 14)
)


def _sensor_failures_sql(predicate: str) -> str:
    return f"""
    select {utc_hour()} as date, device, location, count(time) as raw_sync,
        count(*) filter (p = -1000) as p_ct,
        count(*) filter (rh = -1000) as rh_ct,
        count(*) filter (temp = -1000) as temp_ct,
        count(*) filter (therm_temp = -1000) as therm_temp_ct,
        count(*) filter (press_3 = -1000) as p3_ct,
        count(*) filter (pres_temp = -1000) as press_temp_ct
    from raw_readings where {predicate} group by all"""


def health_report_sql(predicate: str, match_device: bool) -> str:
    """Build the hourly report query, filtering `device_health` and `raw_readings` by `predicate`."""
    return f"""
    select m.date, m.device, m.location, s.name as location_name, s.country, m.fw,
        {finite("precip")} as precip, {finite("wind_speed_max")} as wind_speed_max,
        precip_version, precip_classifier_version,
        {", ".join(f"{finite(name)} as {name}" for name in ("tair", "rh", "p", "swdw"))},
        f.* exclude (date, device, location), {_STATUS_AGGREGATES}
    from (select *, {utc_hour()} as date from device_health where {predicate}) m
        join sites s on s.id = m.location
        left join hourly_weather w on w.device = m.device and w.time = m.date
        left join ({_sensor_failures_sql(predicate)}) f on f.location = m.location and f.date = m.date
            {"and f.device = m.device" if match_device else ""}
    group by all"""


STUDY_READINGS = f"""
select time, {utc_hour()} as date, device, left(device, 4) as device_type, location,
    {nan_to_null(*SENSORS)}
from raw_readings
where {STUDY_PERIOD_FILTER} and device in (select device from study_devices where not excluded)
"""

SENSOR_FAILURES_HOURLY = _sensor_failures_sql("true")

BATTERY_RESETS_HOURLY = f"""
select {utc_hour()} as date, device, location, fw, {_STATUS_AGGREGATES} from device_health group by all
"""

DEVICE_HEALTH_REPORT = health_report_sql(STUDY_FILTER, match_device=False)

DEVICE_HEALTH_BY_DEVICE = health_report_sql(KEYS_NOT_NULL, match_device=True)

SENSOR_OUTAGES = f"""
with instants as (
    select device, sensor, time, bool_or(reading = -1000) as failed
    from (select device, time, unnest({list(SENSORS)}) as sensor,
        unnest([{", ".join(SENSORS)}]) as reading from raw_readings)
    where {KEYS_NOT_NULL} and isfinite(reading)
    group by all
), runs as (
    select *, count(*) filter (not failed) over in_order as run, lead(time) over in_order as after
    from instants
    window in_order as (partition by device, sensor order by time)
)
select device, sensor, min(time) as started, max(time) as ended, count(*) as failed_times,
    last(after order by time) as recovered
from runs where failed
group by device, sensor, run
"""

REPORTING_GAPS = f"""
select device, lag(time) over (partition by device order by time) as last_seen, time as resumed,
    (epoch_us(time) - epoch_us(last_seen)) / 60e6 as silent_minutes
from raw_readings where {KEYS_NOT_NULL}
qualify silent_minutes > 15
"""
