"""Shared SQL fragments for the DuckDB reference queries, deliberately independent of the Spark code."""

BIN_COUNTS = {"dsd": 32, "fft": 38, "pft": 30}


def finite(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(case when isfinite({value}) then {value} end)"


def nan_to_null(*columns: str) -> str:
    """Return a select list of the given columns, with NaN replaced by null."""
    return ", ".join(
        f"case when not isnan({name}) then {name} end as {name}" for name in columns
    )


def bins(family: str) -> str:
    """Return SQL that packs a family's bin columns into a list."""
    return f"[{', '.join(f'{family}{i}' for i in range(BIN_COUNTS[family]))}]"


def finite_bins(family: str) -> str:
    """Return SQL that packs a family's bin columns into a list, with non-finite values as null."""
    return f"[{finite('x')} for x in {bins(family)}]"


def energy(position: str) -> str:
    """Return SQL for the drop energy at a position on the bin scale."""
    return f"((pow(1.13::double, {position}) - 1) / 0.6 + 0.6)"


def weighted_sum(drop_counts: str, offset: float = 0.0) -> str:
    """Return SQL for the energy-weighted sum of a list of drop counts, or 0 if all are null."""
    return f"coalesce(list_sum([{drop_counts}[i + 1] * {energy(f'i + {offset}')} for i in range(32)]), 0)"


def utc_hour(time: str = "time") -> str:
    """Return SQL that truncates a timestamp to the UTC hour."""
    return f"timezone('UTC', date_trunc('hour', timezone('UTC', {time})))"


def utc_day(time: str = "time") -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"timezone('UTC', {time})::date"


def slopes(*columns: str) -> str:
    """Return a select list of regression slopes against the `place` column over the `recent` window."""
    slope_template = "case when count({0}) over recent > 1 then regr_slope({0}, place) over recent end"
    return ", ".join(f"{slope_template.format(name)} as {name}_roc" for name in columns)


PACKED_BINS = ", ".join(
    f"[case when not isnan(x) then x end for x in {bins(f)}] as {f}" for f in BIN_COUNTS
)
FINITE_PACKED_BINS = ", ".join(
    f"{finite_bins(family)} as {family}" for family in BIN_COUNTS
)
WEATHER_COLUMNS = nan_to_null("tair", "tdew", "rh", "swdw", "slp")
KEYS_NOT_NULL = "device is not null and time is not null"
STUDY_PERIOD_FILTER = (
    "time between timestamptz '2022-10-01 00:00:00+00' and '2023-03-01 00:00:00+00'"
)
SENSORS = ("p", "rh", "temp", "therm_temp", "pres_temp", "press_3")
