"""DuckDB SQL equivalents of the `features` queries. Assumes plausible humidity units."""

from rainspark.queries.common_sql import (
    FINITE_PACKED_BINS,
    PACKED_BINS,
    energy,
    finite,
    slopes,
    weighted_sum,
)

_FINITE_RH = finite("rh")
_OBSERVATIONS = f"""(
    select row_id, device, time, {FINITE_PACKED_BINS},
        {", ".join(f"{finite(c)} as {c}" for c in ("tair", "tdew", "swdw", "slp", "rh_u21"))},
        {_FINITE_RH} * (select if(max({_FINITE_RH}) <= 1, 100, 1) from merged_history) as rh
    from merged_history
)"""


def _band_integral_sql(first_bin: int, last_bin: int) -> str:
    band = f"fft[{first_bin + 1}:{last_bin + 1}]"
    area = f"400 / 19 * (list_sum({band}) - (fft[{first_bin + 1}] + fft[{last_bin + 1}]) / 2)"
    return f"case when list_count({band}) = {last_bin - first_bin + 1} then {area} end"


def _skew_kurtosis_sql(bin_col: str) -> str:
    is_complete = "count(d) = count(*)"
    is_constant = "min(x) = max(x)"
    variance = "avg(d * d)"
    return f"""(
    select row_id,
        case when {is_complete} then if({is_constant}, 0, avg(d ** 3) / {variance} ** 1.5) end as {bin_col}_skew,
        case when {is_complete} then if({is_constant}, 0, avg(d ** 4) / {variance} ** 2) - 3 end
            as {bin_col}_kurtosis
    from (select *, x - mean as d
        from (select row_id, unnest({bin_col}) as x, list_avg({bin_col}) as mean from {_OBSERVATIONS}))
    group by row_id)"""


def _bin_stats_sql(bin_col: str, stddev_func: str) -> str:
    agg_funcs = {"max": "max", "mean": "avg", "min": "min", "std": stddev_func}
    return ", ".join(
        f"list_{func}({bin_col}) as {bin_col}_{stat}"
        for stat, func in agg_funcs.items()
    )


def _peak_count_sql(bin_col: str) -> str:
    return f"""(
    select row_id,
        len([i for i in range(2, len(runs))
            if runs[i] > runs[i - 1] and runs[i] > runs[i + 1]])::int
            as {bin_col}_peak_count
    from (
        select row_id,
            [framed[i] for i in range(1, len(framed) + 1)
                if i = 1 or (framed[i] = framed[i - 1]) is not true] as runs
        from (
            select row_id, [pad] || {bin_col} || [pad] as framed
            from (select *, if({bin_col}[1] is null, null, list_min({bin_col})) as pad
                from {_OBSERVATIONS}))))"""


def _join_on_row_id(*queries: str) -> str:
    return "".join(f" join ({query}) using (row_id)" for query in queries)


def _rolling_slopes_sql(partition_clause: str, predicate: str) -> str:
    return f"""
    select row_id, device, time, slp_roc, swdw_roc, internal_rh_ratio_roc, rh_roc
    from merged_history left join (
        select row_id, {slopes("slp", "swdw", "internal_rh_ratio", "rh")}
        from (
            select *, rh / nullif(rh_u21, 0) as internal_rh_ratio,
                row_number() over ({partition_clause} order by time nulls last, row_id) as place
            from {_OBSERVATIONS} where {predicate})
        window recent as ({partition_clause} order by place rows 3 preceding)
    ) using (row_id)"""


PACK_BINS = f"select row_id, device, time, {PACKED_BINS} from merged_history"

WEIGHTED_DSD = f"""
select row_id,
    {", ".join(f"dsd[{i + 1}] * {energy(str(i))} as dsd{i}_weighted" for i in range(32))},
    {weighted_sum("dsd")} as weighted_dsd_sum
from {_OBSERVATIONS}
"""

ENERGY_TO_BIN = f"""
select row_id, coalesce(list_sum(dsd), 0) as drops,
    case when drops > 0 then {weighted_sum("dsd", 0.5)} / drops end as mean_energy,
    case when 1 + 0.6 * (mean_energy - 0.6) > 0
        then floor(ln(1 + 0.6 * (mean_energy - 0.6)) / ln(1.13))::int end as energy_bin
from {_OBSERVATIONS}
"""

BIN_SHAPE = f"select * from {_skew_kurtosis_sql('dsd')} join {_skew_kurtosis_sql('fft')} using (row_id)"

BIN_STATS = f"""
select row_id, {_bin_stats_sql("dsd", "stddev_pop")}, {_bin_stats_sql("fft", "stddev_pop")}
from {_OBSERVATIONS}
"""

BAND_INTEGRALS = f"""
select row_id, {_band_integral_sql(0, 18)} as fft_integral_low, {_band_integral_sql(19, 37)} as fft_integral_high
from {_OBSERVATIONS}
"""

SPECTRAL_RATIOS = f"""
select row_id,
    case when fft[5] = 0 then 0
        when fft[8] = 0 then if(fft[5] > 0, 10000, null)
        when fft[5] / fft[8] > 10000 then 10000
        else fft[5] / fft[8] end as spectral_sensitivity_ratio_4to7,
    case when rain = 0 then 0
        when rest = 0 then if(rain > 0, 1000000, null)
        else rain / rest end as spectral_sensitivity_ratio_integral_range
from (
    select *, {_band_integral_sql(5, 7)} as rain, {_band_integral_sql(19, 37)} + ({_band_integral_sql(0, 18)} - rain) as rest
    from (select row_id, fft[1:37] || [if(fft[38] < 0, 0, fft[38])] as fft from {_OBSERVATIONS}))
"""

PEAK_COUNT = f"select * from {_peak_count_sql('dsd')} join {_peak_count_sql('fft')} using (row_id)"

PFT_SUMMARY = f"""
select row_id, device, time, {_bin_stats_sql("pft", "stddev_samp")},
    len([x for x in pft if x > 0])::int as pft_count
from {_OBSERVATIONS}
"""

RH_STANDARDIZE = f"select row_id, rh, rh_u21 from {_OBSERVATIONS}"

RH_UNITS_BY_DEVICE = f"""
select device, count(*) as readings, max({_FINITE_RH}) as max_rh, max({finite("rh_u21")}) as max_rh_u21,
    case when max_rh is null then 'missing' when max_rh <= 1 then 'unitless'
        when max_rh > 2 and max_rh <= 100 then 'percent' else 'invalid' end as rh_unit,
    avg({_FINITE_RH}) * case rh_unit when 'unitless' then 100 when 'percent' then 1 end as mean_rh_percent,
    rh_unit != 'invalid' and (max_rh_u21 <= 1) is not true as ok
from merged_history
group by device
"""

DEW_POINT_FEATURES = f"""
select row_id, tair - tdew as dew_temp_difference, tair / nullif(tdew, 0) as dew_temp_ratio
from {_OBSERVATIONS}
"""

INTERNAL_RH_FEATURES = f"""
select row_id, rh - rh_u21 as internal_rh_delta, rh / nullif(rh_u21, 0) as internal_rh_ratio
from {_OBSERVATIONS}
"""

MIXED_FLEET_RH_FEATURES = f"""
with inside as (
    select msg_id, device, time, {finite("rh_u21")} as older, {finite("spec_rh_1")} as newer
    from internal_rh
), hardware as (
    select device,
        case when count(older) > 0 and count(newer) > 0 then 'both'
            when count(older) > 0 then 'rh_u21' when count(newer) > 0 then 'spec_rh_1' end as used
    from inside group by device
), readings as (
    select msg_id, device, time, {_FINITE_RH} * if(max({_FINITE_RH}) over () <= 1, 100, 1) as rh from calibrated
)
select c.msg_id, c.device, coalesce(used, 'none') as internal_column,
    case used when 'rh_u21' then older when 'spec_rh_1' then newer end as internal_value,
    rh - internal_value as internal_rh_delta, rh / nullif(internal_value, 0) as internal_rh_ratio
from readings c
    left join hardware h on h.device = c.device
    left join inside i
        on i.device = c.device and i.time between c.time - interval 5 minutes and c.time
qualify row_number() over (partition by c.msg_id order by i.time desc, i.msg_id desc) = 1
"""

PRECIPITABLE_WATER = f"""
select row_id, case when t > 0 then if(water < 0.1, 0.1, water) end as precipitable_water
from (
    select row_id, tair + 273.15 as t, t / 273.15 as q,
        0.4976 + 1.5265 * q + exp(13.6897 * q - 14.9188 * q ** 3) as height,
        exp(22.330 - 49.140 * (100 / t) - 10.922 * (100 / t) ** 2 - 0.39015 * t / 100) as vapour,
        0.1 * height * 216.7 * (rh / 100) * vapour / t as water
    from {_OBSERVATIONS})
"""

ROLLING_SLOPE = _rolling_slopes_sql("partition by device", "device is not null")

ROLLING_SLOPE_GLOBAL = _rolling_slopes_sql("", "true")

ENGINEERED_FEATURES = "select * from (select row_id, device, time from merged_history)" + (
    _join_on_row_id(
        f"select row_id, rh from {_OBSERVATIONS}",
        WEIGHTED_DSD,
        DEW_POINT_FEATURES,
        INTERNAL_RH_FEATURES,
        f"from {_skew_kurtosis_sql('fft')}",
        f"select row_id, fft_max from ({BIN_STATS})",
        BAND_INTEGRALS,
        SPECTRAL_RATIOS,
        f"from {_skew_kurtosis_sql('dsd')}",
        f"select row_id, dsd_max from ({BIN_STATS})",
        PEAK_COUNT,
        f"select row_id, swdw_roc, internal_rh_ratio_roc, rh_roc from ({ROLLING_SLOPE})",
    )
)

_TRAINING_FEATURES = """dsd_kurtosis, fft_integral_low, fft_integral_high, fft_peak_count,
    spectral_sensitivity_ratio_4to7, rh_roc, internal_rh_ratio_roc, internal_rh_ratio,
    dew_temp_difference, swdw"""
_SCORING_FEATURES = f"weighted_dsd_sum, dsd_max, dsd_peak_count, dsd_skew, {_TRAINING_FEATURES}, pft_count, pft_mean"
_ALL_FEATURES = f"({ENGINEERED_FEATURES})" + _join_on_row_id(
    f"select row_id, swdw from {_OBSERVATIONS}",
    f"select row_id, pft_count, pft_mean from ({PFT_SUMMARY})",
)

MODEL_INPUTS = f"""
select row_id, device, time, {_TRAINING_FEATURES} from {_ALL_FEATURES} where list_count([{_TRAINING_FEATURES}]) = 10
"""

SCORING_INPUTS = f"""
select row_id, device, time, {_SCORING_FEATURES} from {_ALL_FEATURES} where list_count([{_SCORING_FEATURES}]) = 16
"""

FEATURE_GAPS = f"""
select feature, count(features) as total_rows,
    count(features) filter (features[place] is null) as null_rows,
    count(features) filter (features[place] is null and list_count(features) = 15) as only_null_rows
from unnest(regexp_extract_all('{_SCORING_FEATURES}', '\\w+')) with ordinality names(feature, place)
    left join (select [{_SCORING_FEATURES}] as features from {_ALL_FEATURES}) on true
group by feature
"""
