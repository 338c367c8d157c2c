"""DuckDB reference SQL for `alignment`, using brute-force range joins within the tolerance."""

from rainspark.queries.common_sql import (
    KEYS_NOT_NULL,
    PACKED_BINS,
    WEATHER_COLUMNS,
    utc_day,
    nan_to_null,
)


def _asof_join_sql(feed: str, same_device: bool = True) -> str:
    """Build a left as-of join from the calibrated rows `c` to `feed`, aliased as the feed name."""
    return f"""
    left join (
        select l.msg_id as reading, r.*
        from calibrated l join {feed} r
            on r.time between l.time - interval 5 minutes and l.time
            {"and l.device = r.device" if same_device else ""}
        qualify row_number() over (partition by l.msg_id order by r.time desc, r.msg_id desc) = 1
    ) {feed} on {feed}.reading = c.msg_id"""


_ID_COLUMNS = (
    "c.msg_id, dsd_raw.msg_id as dsd_msg_id, internal_rh.msg_id as internal_msg_id"
)
_VALUE_COLUMNS = (
    f"ref_time, {WEATHER_COLUMNS}, {PACKED_BINS}, {nan_to_null('rh_u21', 'spec_rh_1')}"
)

ASOF_JOIN = f"""
select c.msg_id, c.device, c.time, dsd_raw.msg_id as dsd_msg_id, dsd_raw.time as dsd_time,
    (epoch_us(c.time) - epoch_us(dsd_raw.time)) / 1e6 as lag_seconds,
    {nan_to_null("fft1", "fft2", "fft3")}
from calibrated c {_asof_join_sql("dsd_raw")}
"""

MERGE_FEEDS = f"""
select {_ID_COLUMNS}, c.time, c.device, {_VALUE_COLUMNS}
from calibrated c {_asof_join_sql("dsd_raw")} {_asof_join_sql("internal_rh")}
"""

MERGE_FEEDS_UNKEYED = f"""
select {_ID_COLUMNS}, c.device as device_x, dsd_raw.device as device_y, c.time, internal_rh.device,
    {_VALUE_COLUMNS}
from calibrated c {_asof_join_sql("dsd_raw", False)} {_asof_join_sql("internal_rh", False)}
"""

MERGE_COVERAGE = f"""
select c.device, {utc_day("c.time")} as day, count(*) as readings,
    count(dsd_raw.time) as with_dsd, count(internal_rh.time) as with_internal,
    count(dsd_raw.time - internal_rh.time) as with_both,
    avg(epoch_us(c.time) - epoch_us(dsd_raw.time)) / 1e6 as mean_dsd_lag,
    avg(epoch_us(c.time) - epoch_us(internal_rh.time)) / 1e6 as mean_internal_lag
from (select distinct msg_id, device, time from calibrated where {KEYS_NOT_NULL}) c
    {_asof_join_sql("dsd_raw")} {_asof_join_sql("internal_rh")}
group by all
"""

FEED_CLOCK_OFFSETS = f"""
with others as (
    select 'dsd_raw' as feed, device, epoch_us(time) as instant from dsd_raw
    union select 'internal_rh', device, epoch_us(time) from internal_rh
), gaps as (
    select c.device, feeds.feed,
        first(instant - own order by abs(instant - own), instant) as shift,
        min(own - instant) filter (instant <= own) as lag
    from (select distinct device, epoch_us(time) as own from calibrated where {KEYS_NOT_NULL}) c
        cross join unnest(['dsd_raw', 'internal_rh']) feeds(feed)
        left join others o
            on o.feed = feeds.feed and o.device = c.device and abs(instant - own) <= 300e6
    group by c.device, feeds.feed, own
)
select device, feed, count(*) as readings, count(shift) as paired,
    median(shift::double) / 1e6 as offset_seconds, mad(shift::double) / 1e6 as spread_seconds,
    count(lag) as matched,
    list_sort(list(lag))[(95 * count(lag) + 99) // 100] / 1e6 as tolerance_seconds
from gaps
group by device, feed
"""
