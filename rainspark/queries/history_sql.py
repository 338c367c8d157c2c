"""DuckDB SQL equivalents of the `history` queries."""

from rainspark.queries.alignment_sql import MERGE_FEEDS
from rainspark.queries.common_sql import (
    KEYS_NOT_NULL,
    PACKED_BINS,
    WEATHER_COLUMNS,
    utc_day,
    nan_to_null,
)

_VALUE_COLUMNS = "device, ref_time, tair, tdew, rh, swdw, slp, dsd, fft, pft, rh_u21"
_ORDER_BY_TIME = "order by time nulls last, row_id"

EXPORT_HISTORY_CSV = f"""
select row_id, time, nullif(device, '') as device, ref_time, {WEATHER_COLUMNS}, {PACKED_BINS},
    {nan_to_null("rh_u21")}
from merged_history
"""

PACKED_HISTORY = f"""
select row_id, time, device, ref_time, {WEATHER_COLUMNS}, {PACKED_BINS}, {nan_to_null("rh_u21")}
from merged_history
"""

EXPORT_HISTORY_PARQUET = f"select *, {utc_day()} as day from ({PACKED_HISTORY})"

APPEND_HISTORY = f"""
select row_id, null::bigint as msg_id, time, {_VALUE_COLUMNS}, null::double as spec_rh_1
from ({PACKED_HISTORY})
union all
select null, msg_id, time, {_VALUE_COLUMNS}, spec_rh_1
from ({MERGE_FEEDS}) b
where not exists (
    from merged_history h
    where h.device is not distinct from b.device and h.time is not distinct from b.time
)
"""

UPSERT_HISTORY = f"""
select row_id, msg_id,
    case when count(msg_id) over same_key = 0 then 'history'
        when count(row_id) over same_key = 0 then 'batch' else 'both' end as origin,
    time, {_VALUE_COLUMNS}, spec_rh_1
from (({PACKED_HISTORY}) union all by name ({MERGE_FEEDS}))
where {KEYS_NOT_NULL}
window same_key as (partition by device, time)
qualify row_number() over (same_key order by msg_id desc nulls last, row_id desc) = 1
"""

CLEAN_HISTORY = f"""
select * from ({PACKED_HISTORY})
where list_count(fft[2:4]) > 0
qualify row_number() over (partition by {_VALUE_COLUMNS} {_ORDER_BY_TIME}) = 1
"""

CLEAN_HISTORY_STRICT = f"""
select min(row_id) as row_id, time, {_VALUE_COLUMNS}, count(*) as copies
from ({PACKED_HISTORY})
where list_count(fft[2:4]) = 3
group by all
"""

EARLIEST_READINGS = f"""
select (row_number() over ({_ORDER_BY_TIME}))::int as position, *
from ({CLEAN_HISTORY})
qualify position <= 5
"""

HUNG_READINGS = f"""
select device, min(time) as first_time, max(time) as last_time, count(*) as readings
from ({PACKED_HISTORY})
where {KEYS_NOT_NULL} and list_count(fft[2:4]) > 0
group by {_VALUE_COLUMNS}
having count(distinct time) > 1
"""

SORT_BY_TIME = f"""
select row_number() over ({_ORDER_BY_TIME}) as position, row_id, device, time from merged_history
"""
