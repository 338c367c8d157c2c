"""DuckDB SQL equivalents of the `sound` queries."""

from rainspark.queries.common_sql import (
    FINITE_PACKED_BINS,
    KEYS_NOT_NULL,
    energy,
    utc_hour,
    weighted_sum,
)

SOUND_RECORDS = f"""
select *, left(device, 4) as device_type, {weighted_sum("dsd")} as heard,
    row_number() over (partition by msg_id) = 1 as is_first
from (select msg_id, device, time, {FINITE_PACKED_BINS} from dsd_raw)
"""

DROP_ENERGY_SPECTRUM = f"""
select *, energy / nullif(sum(energy) over (partition by device_type), 0) as energy_share
from (
    select device_type, bin::int as bin, {energy("bin")} as lower_energy,
        {energy("bin + 1")} as upper_energy, coalesce(sum(counted), 0) as drops,
        drops * lower_energy as energy
    from (select device_type, unnest(range(32)) as bin, unnest(dsd) as counted
        from ({SOUND_RECORDS}) where is_first)
    group by device_type, bin)
"""

HOURLY_DROP_SUMMARY = f"""
select device, {utc_hour()} as date, count(*) as records,
    coalesce(sum(list_sum(dsd)), 0) as drops, avg(heard) as avg_energy, max(heard) as max_energy,
    sum(len([x for x in pft if x > 0]))::bigint as active_steps, max(list_max(pft)) as pft_max
from (
    from ({SOUND_RECORDS}) where {KEYS_NOT_NULL}
    qualify row_number() over (partition by device, time order by msg_id desc) = 1)
group by all
"""

SPECTRUM_QUALITY = f"""
select device, count(*) filter (is_first) as records, count(*) filter (not is_first) as resent,
    count(*) filter (is_first and fft[38] < 0) as negative_fft37,
    count(*) filter (is_first and list_count(fft[2:4]) = 0) as no_spectrum,
    count(*) filter (is_first and list_count(fft) < 38) as incomplete_fft,
    count(*) filter (is_first and list_count(dsd) < 32) as incomplete_dsd,
    count(*) filter (is_first and list_count(pft) = 0) as no_pft,
    count(*) filter (is_first and list_count(fft) = 38 and list_unique(fft) = 1) as flat_fft
from ({SOUND_RECORDS})
group by device
"""

RAIN_EVENTS = f"""
select device, min(time) as started, max(time) as ended, count(*) as records,
    sum(heard) as energy, max(heard) as peak_energy
from (
    select *, count(*) filter (opens) over (partition by device order by time) as event
    from (
        select *, time > lag(time) over (partition by device order by time) + interval 30 minutes
            as opens
        from ({SOUND_RECORDS}) where is_first and heard > 0 and {KEYS_NOT_NULL}))
group by device, event
"""
