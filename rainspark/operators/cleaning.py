"""Remove empty and duplicate rows from merged observations.

Duplicates are combined by partial aggregation before the shuffle, so a stuck device that repeats
one row a billion times shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
)

from rainspark.functions.values import quoted
from rainspark.operators.joins import drop_null_keys
from rainspark.operators.layout import bin_sql_expressions, pack_bins
from rainspark.schemas import READING_KEY

# The FFT bins checked to determine whether a row has a spectrum.
SPECTRUM_CHECK_BINS = slice(1, 4)

# Encodes time (nulls last) and row_id as one numeric sort key. A struct would give the same order,
# but would force a sort-based aggregation of the wide rows instead of a hash aggregation.
_TIME_ROW_ID_SORT_KEY = (
    f"coalesce(unix_micros(time), {10**18 - 1})::decimal(18) * {2**64} + row_id"
)


def drop_missing_spectrum(observations: DataFrame, how: str = "all") -> DataFrame:
    """Drop the rows in which `all`, or `any`, of `fft1`, `fft2` and `fft3` are null or NaN."""
    logical_operators = {"all": " or ", "any": " and "}
    if how not in logical_operators:
        raise ValueError(f"how must be 'all' or 'any', not {how!r}")
    bin_exprs = bin_sql_expressions(observations, "fft")[SPECTRUM_CHECK_BINS]
    presence_checks = (
        f"({expr} is not null and not isnan({expr}))" for expr in bin_exprs
    )
    return observations.where(logical_operators[how].join(presence_checks))


def get_value_columns(observations: DataFrame) -> list[str]:
    """Return the names of all columns except `row_id` and `time`."""
    return [name for name in observations.columns if name not in ("row_id", "time")]


def deduplicate_observations(
    observations: DataFrame, across_time: bool = True
) -> DataFrame:
    """Deduplicate rows with identical values and record each group's row count in `copies`.

    With `across_time`, rows that differ only in time, as sent by a stuck device, are also
    duplicates. Keeps the earliest row (null times last), breaking ties by the lowest `row_id`.
    Supports streaming DataFrames.
    """
    dedup_keys = get_value_columns(observations) + ([] if across_time else ["time"])
    aggregations = [F.count("*").alias("copies")]
    if across_time:
        aggregations.append(F.min("time").alias("time"))
    if "row_id" in observations.columns:
        aggregations.append(
            min_by("row_id", F.expr(_TIME_ROW_ID_SORT_KEY)).alias("row_id")
        )
    grouped = observations.groupBy(*map(quoted, dedup_keys))
    return grouped.agg(*aggregations).select(
        *map(quoted, observations.columns), "copies"
    )


def find_stuck_readings(observations: DataFrame) -> DataFrame:
    """Find identical readings, including the spectrum, that a device sent at different times.

    Real rain never produces the same spectrum twice, so these indicate devices that need a
    restart. `clean_observations` deduplicates these rows in addition to exact duplicates.
    """
    valid_df = pack_bins(
        drop_missing_spectrum(drop_null_keys(observations, READING_KEY))
    )
    return (
        valid_df.groupBy(*map(quoted, get_value_columns(valid_df)))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("readings"),
        )
        .where("first_time < last_time")
        .select("device", "first_time", "last_time", "readings")
    )


def clean_observations(observations: DataFrame, strict: bool = False) -> DataFrame:
    """Drop rows without a spectrum and deduplicate; the result has packed bins and `copies`.

    `strict` requires all three `SPECTRUM_CHECK_BINS` and only deduplicates rows with equal times.
    """
    valid_df = drop_missing_spectrum(observations, "any" if strict else "all")
    return deduplicate_observations(pack_bins(valid_df), across_time=not strict)


def get_earliest_clean_observations(
    observations: DataFrame, count: int = 5
) -> DataFrame:
    """Return the earliest `count` rows of `clean_observations`, with a 1-based `position`.

    Rows from different devices are never duplicates, so once `count` devices have reported a
    spectrum, no later row can be in the result. Only rows up to that time are deduplicated.
    """
    valid_df = drop_missing_spectrum(observations)
    device_starts = valid_df.groupBy("device").agg(
        F.min(unix_micros("time")).alias("start")
    )
    earliest_starts = (
        device_starts.where(isnotnull("start")).orderBy("start").take(count)
    )
    if earliest_starts and len(earliest_starts) == count:
        valid_df = valid_df.where(
            col("time") <= timestamp_micros(lit(earliest_starts[-1].start))
        )
    deduplicated_df = deduplicate_observations(pack_bins(valid_df)).drop("copies")
    tiebreakers = (
        ["row_id"]
        if "row_id" in deduplicated_df.columns
        else get_value_columns(deduplicated_df)
    )
    sort_keys = [asc_nulls_last("time"), *map(quoted, tiebreakers)]
    position = row_number().over(Window.orderBy(*sort_keys))
    return (
        deduplicated_df.orderBy(*sort_keys)
        .limit(count)
        .select(position.alias("position"), "*")
    )


def filter_null_key_rows(readings: DataFrame) -> DataFrame:
    """Return the rows with a null device or time, which cannot be stored in a keyed table."""
    return readings.where(" or ".join(f"{name} is null" for name in READING_KEY))


def get_latest_records(
    readings: DataFrame, version_col: str, key_columns: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return the row with the greatest `version_col` for each non-null key. Supports streaming."""
    value_columns = [name for name in readings.columns if name not in key_columns]
    return (
        drop_null_keys(readings, key_columns)
        .groupBy(*key_columns)
        .agg(max_by(struct(*map(quoted, value_columns)), version_col).alias("_latest"))
        .select(
            *(
                name if name in key_columns else f"_latest.{quoted(name)}"
                for name in readings.columns
            )
        )
    )
