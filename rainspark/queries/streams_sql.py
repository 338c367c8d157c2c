"""DuckDB SQL batch equivalents of the final results of the `streams` queries."""

from rainspark.queries.alignment_sql import MERGE_FEEDS
from rainspark.queries.common_sql import KEYS_NOT_NULL, WEATHER_COLUMNS, finite, slopes
from rainspark.queries.health_sql import SENSOR_FAILURES_HOURLY
from rainspark.queries.history_sql import PACKED_HISTORY
from rainspark.queries.sound_sql import RAIN_EVENTS
from rainspark.queries.validation_sql import MISSED_HOURS

STREAM_MERGE_FEEDS = f"select distinct * from ({MERGE_FEEDS}) where {KEYS_NOT_NULL}"

STREAM_READING_UPSERT = f"""
select msg_id, time, device, ref_time, {WEATHER_COLUMNS}
from calibrated where {KEYS_NOT_NULL}
qualify row_number() over (partition by device, time order by msg_id desc) = 1
"""

STREAM_CLEAN_HISTORY = f"""
select first(row_id order by time nulls last, row_id) as row_id, device, min(time) as time,
    count(*) as copies
from ({PACKED_HISTORY})
where list_count(fft[2:4]) > 0
group by device, ref_time, tair, tdew, rh, swdw, slp, dsd, fft, pft, rh_u21
"""

STREAM_ROLLING_SLOPE = f"""
select msg_id, device, time, {slopes("rh", "swdw")}
from (
    select *, row_number() over (partition by device order by time, msg_id) as place
    from (
        select distinct msg_id, device, time, {finite("rh")} as rh, {finite("swdw")} as swdw
        from calibrated where {KEYS_NOT_NULL}))
window recent as (partition by device order by place rows 3 preceding)
"""

STREAM_SENSOR_FAILURES = SENSOR_FAILURES_HOURLY

STREAM_RAIN_EVENTS = RAIN_EVENTS

STREAM_MISSED_RAIN = MISSED_HOURS
