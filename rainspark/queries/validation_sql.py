"""DuckDB SQL equivalents of the queries in `validation`."""

from rainspark.queries.common_sql import SENSORS, finite, finite_bins, utc_day, utc_hour
from rainspark.queries.health_sql import STUDY_FILTER, health_report_sql

_VALID_GAUGE_FILTER = "isfinite(ref_precip) and ref_precip < 1000"
_RAINY_HOURS = """(
    select device, time, max(ref_precip) as ref_precip from gauge_hourly
    where ref_precip > 0 and ref_precip < 1000 group by all)"""

GAUGE_PAIRS = f"""
select device, time, precip_version, w.precip, ref_precip
from hourly_weather w join gauge_hourly using (device, time)
where isfinite(w.precip) and {_VALID_GAUGE_FILTER}
"""

WET_HOURS = f"""
select any_value(w.precip = 0) as missed,
    {", ".join(f"coalesce(bool_or(r.{name} = -1000), false) as {name}" for name in SENSORS)}
from hourly_weather w join {_RAINY_HOURS} using (device, time)
    join raw_readings r on r.device = w.device and {utc_hour("r.time")} = w.time
where isfinite(w.precip)
group by w.device, w.time
"""

GAUGE_VALIDATION = f"""
select r.*, site_id as location_name_s, ref_precip, {finite("avg_dsd_sum")} as avg_dsd_sum,
    if(r.precip < ref_precip, 1, 0) as under, if(r.precip > ref_precip, 1, 0) as "over",
    left(r.device, 4) as device_type, abs(r.precip - ref_precip) as diff_precip
from ({health_report_sql(STUDY_FILTER, match_device=True)}) r
    join gauge_hourly g on g.device = r.device and g.time = r.date
where {_VALID_GAUGE_FILTER} and r.device not in (select device from study_devices where excluded)
"""

UNDER_REPORTED = f"""
select * exclude (location_name_s, under, "over", diff_precip)
from ({GAUGE_VALIDATION}) where under = 1
"""

MISSED_RAIN = f"select * from ({UNDER_REPORTED}) where precip = 0"

MISSED_RAIN_FAULTS = f"""
select * from (
    select date, device, location, fw, ref_precip, unnest(['p', 'rh', 'therm_temp']) as sensor,
        unnest([p_ct, rh_ct, therm_temp_ct]) as failures, raw_sync
    from ({MISSED_RAIN}))
where failures > 0
"""

MISSED_RAIN_NULL_PROFILE = f"""
select column_name, total_rows - filled as null_count, total_rows
from (
    unpivot (select count(*) as total_rows, count(columns(*)) from ({MISSED_RAIN}))
    on columns(* exclude total_rows) into name column_name value filled)
"""

MISSED_RAIN_VERSIONS = f"""
select *, (row_number() over (order by missed desc, precip_version))::int as position
from (
    select precip_version, count(*) as missed, count(*) / sum(count(*)) over () as share
    from ({MISSED_RAIN}) group by precip_version)
where precip_version is not null
"""

MISSED_HOURS = f"""
select device, time as date, precip_version, ref_precip
from hourly_weather join {_RAINY_HOURS} using (device, time) where precip = 0
"""

MISSED_RAIN_ACOUSTICS = f"""
select m.device, date, ref_precip, count(row_id) as observations,
    count(*) filter (list_max({finite_bins("dsd")}) > 0) as with_drops,
    case when observations = 0 then 'no_data' when with_drops = 0 then 'silent' else 'heard' end
        as verdict
from ({MISSED_HOURS}) m left join merged_history h on h.device = m.device and {utc_hour()} = date
group by m.device, date, ref_precip
"""

FAULT_MISS_CORRELATION = " union all ".join(f"""
    select '{sensor}' as sensor,
        count(*) filter ({sensor}) as faulty_hours,
        count(*) filter ({sensor} and missed) as faulty_missed,
        count(*) filter (not {sensor}) as healthy_hours,
        count(*) filter (not {sensor} and missed) as healthy_missed,
        avg(missed::int) filter ({sensor}) as faulty_miss_rate,
        avg(missed::int) filter (not {sensor}) as healthy_miss_rate,
        {finite(f"corr({sensor}::int, missed::int)")} as correlation
    from ({WET_HOURS})""" for sensor in SENSORS)

RAIN_ERROR_BY_VERSION = f"""
select precip_version, left(device, 4) as device_type, count(*) as pairs,
    count(*) filter (error < 0) as under, count(*) filter (error > 0) as "over",
    avg(error) as bias, avg(abs(error)) as mae, sqrt(avg(error ** 2)) as rmse,
    count(*) filter (precip > 0 and ref_precip > 0) as hits,
    count(*) filter (precip <= 0 and ref_precip > 0) as misses,
    count(*) filter (precip > 0 and ref_precip <= 0) as false_alarms
from (select *, precip - ref_precip as error from ({GAUGE_PAIRS}))
group by all
"""


def _average_rank_sql(column: str) -> str:
    tie_count = f"count(*) over (partition by device, {column})"
    return (
        f"rank() over (partition by device order by {column}) + ({tie_count} - 1) / 2"
    )


_GAUGE_HAS_VARIANCE = "count(distinct ref_precip) > 1"
_BOTH_HAVE_VARIANCE = f"{_GAUGE_HAS_VARIANCE} and count(distinct precip) > 1"

GAUGE_CORRELATION = f"""
select device, count(*) as pairs,
    case when {_BOTH_HAVE_VARIANCE} then corr(precip, ref_precip) end as pearson,
    case when {_BOTH_HAVE_VARIANCE} then corr(device_rank, gauge_rank) end as spearman,
    case when {_GAUGE_HAS_VARIANCE} then regr_slope(precip, ref_precip) end as slope,
    case when {_GAUGE_HAS_VARIANCE} then regr_intercept(precip, ref_precip) end as intercept
from (
    select *, {_average_rank_sql("precip")} as device_rank, {_average_rank_sql("ref_precip")} as gauge_rank
    from ({GAUGE_PAIRS}))
group by device
"""

DAILY_RAIN_TOTALS = f"""
select *, sum(precip) over so_far as cum_precip, sum(ref_precip) over so_far as cum_ref_precip
from (
    select device, {utc_day()} as day, count(*) as hours, sum(precip) as precip,
        sum(gauge) as ref_precip
    from (select device, time, precip, avg(ref_precip) as gauge from ({GAUGE_PAIRS}) group by all)
    group by all)
window so_far as (partition by device order by day)
"""

GAUGE_SHEET_AUDIT = f"""
select site_id,
    case when g.device is null or g.time is null then 'no_key'
        when ({_VALID_GAUGE_FILTER}) is not true then 'no_reading'
        when isfinite(w.precip) then 'usable'
        when w.device is not null then 'no_device_rain'
        when tidy.device is not null then 'misspelt_device'
        when g.time != {utc_hour("g.time")} then 'off_the_hour'
        else 'no_device_hour' end as finding,
    count(*) as entries
from gauge_hourly g
    left join hourly_weather w on w.device = g.device and w.time = g.time
    left join hourly_weather tidy on tidy.device = upper(trim(g.device)) and tidy.time = g.time
group by all
"""

MISSED_RAIN_BY_NEIGHBOURS = f"""
with placed as (
    select distinct w.device, w.time as date, location, precip
    from hourly_weather w
        join device_health h on h.device = w.device and {utc_hour("h.time")} = w.time
    where isfinite(precip)
)
select own.device, date, location, count(*) as neighbours,
    count(*) filter (other.precip > 0) as wet_neighbours, avg(other.precip) as neighbour_precip
from placed own join placed other using (date, location)
where own.precip = 0 and own.device != other.device
group by all
having wet_neighbours > neighbours / 2
"""

_ERROR_COVARIATES = """wind_speed_max, tair, rh, p, swdw, raw_sync, p_ct, rh_ct, temp_ct, therm_temp_ct,
    p3_ct, press_temp_ct, avg_batt_current, avg_batt_pct, min_batt_volt, reset_0, reset_1, reset_2,
    reset_5, reset_6, reset_8, reset_9, reset_12, reset_13, reset_14"""

RAIN_ERROR_CORRELATES = f"""
select measure, outcome, count(xs[i]) as n,
    case when max(xs[i]) - min(xs[i]) > 1e-9 and max(ys[j]) - min(ys[j]) > 1e-9
        then corr(xs[i], ys[j]) end as correlation
from unnest(regexp_extract_all('{_ERROR_COVARIATES}', '\\w+')) with ordinality measures(measure, i)
    cross join unnest(['under', 'over', 'diff_precip']) with ordinality outcomes(outcome, j)
    left join (
        select [{_ERROR_COVARIATES}] as xs, [under, "over", diff_precip] as ys
        from ({GAUGE_VALIDATION}) where precip > 0 or (precip is not null and ref_precip > 0)
    ) on xs[i] is not null
group by all
"""
