"""DuckDB SQL equivalents of the `models` queries that do not depend on a trained model."""

from rainspark.queries.alignment_sql import MERGE_FEEDS
from rainspark.queries.common_sql import KEYS_NOT_NULL, BIN_COUNTS, finite
from rainspark.queries.features_sql import MODEL_INPUTS

ATTACH_LABELS = f"""
select row_id, h.device, h.time, avg({finite("label")}) as label,
    count({finite("label")}) as label_count, count(distinct {finite("label")}) > 1 as conflict
from merged_history h left join rain_labels l on l.device = h.device and l.time = h.time
group by all
"""


def rewrite_for_merged_feeds(query: str, predicate: str = "true") -> str:
    """Rewrite a query to read the deduplicated merged feeds instead of `merged_history`."""
    bin_exprs = (
        f"{bin_col}[{i + 1}] as {bin_col}{i}"
        for bin_col, size in BIN_COUNTS.items()
        for i in range(size)
    )
    return f"""
    with merged_history as materialized (
        select msg_id as row_id, time, device, tair, tdew, rh, swdw, slp, {", ".join(bin_exprs)},
            coalesce({finite("rh_u21")}, spec_rh_1) as rh_u21
        from (select distinct * from ({MERGE_FEEDS})) where {predicate})
    from ({query})"""


def _rounded_values_sql(inputs_query: str) -> str:
    return f"""
    select left(device, 4) as device_type, feature, round(value, 6) as value
    from (unpivot ({inputs_query}) on columns(* exclude (row_id, device, time))
        into name feature value value)"""


_MERGED_FEED_INPUTS = rewrite_for_merged_feeds(
    MODEL_INPUTS, f"{KEYS_NOT_NULL} and list_count(fft[2:4]) > 0"
)

MODEL_INPUT_DRIFT = f"""
with old as materialized ({_rounded_values_sql(MODEL_INPUTS)}),
fresh as materialized ({_rounded_values_sql(_MERGED_FEED_INPUTS)}),
sides as (
    select device_type, feature, value, true as is_new from fresh
    union all
    select types.device_type, feature, value, false
    from old, (select distinct device_type from fresh) types
), shares as (
    select *,
        sum(is_new::int) over up_to / sum(is_new::int) over whole
            - sum(1 - is_new::int) over up_to / nullif(sum(1 - is_new::int) over whole, 0) as gap,
        value not between min(value) filter (not is_new) over whole
            and max(value) filter (not is_new) over whole as outside
    from sides
    window whole as (partition by device_type, feature), up_to as (whole order by value)
)
select device_type, feature,
    count(*) filter (not is_new) as baseline_rows, count(*) filter (is_new) as new_rows,
    median(value) filter (not is_new) as baseline_median,
    median(value) filter (is_new) as new_median,
    max(abs(gap)) as distance, sum(outside::int)::bigint as outside_rows
from shares
group by all
"""
