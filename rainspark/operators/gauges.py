"""Compare device-reported rainfall with co-located reference gauges."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    isnotnull,
    isnull,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from rainspark.functions.clock import utc_day, utc_hour
from rainspark.functions.values import device_type, finite_or_null
from rainspark.operators.joins import lookup_join
from rainspark.operators.windows import add_running_aggregates
from rainspark.session import stage_as_parquet

HOUR_KEY = ["device", "date"]
# The gauge sheet marks missing readings with sentinel values at or above this threshold (mm).
NO_READING_THRESHOLD = 1000


def filter_valid_gauges(gauge_hourly: DataFrame) -> DataFrame:
    """Return gauge rows with a valid reading, including negatives, and drop the stale `precip` column."""
    ref_precip = col("ref_precip")
    return gauge_hourly.where(
        (ref_precip > -math.inf) & (ref_precip < NO_READING_THRESHOLD)
    ).select(
        "device",
        col("time").alias("date"),
        col("site_id").alias("location_name_s"),
        ref_precip,
        finite_or_null("avg_dsd_sum").alias("avg_dsd_sum"),
    )


def aggregate_gauges_hourly(
    gauge_hourly: DataFrame, agg_func: Callable[[str], Column] = avg
) -> DataFrame:
    """Aggregate valid gauge rows to one `ref_precip` per device and hour."""
    grouped = filter_valid_gauges(gauge_hourly).groupBy(*HOUR_KEY)
    return grouped.agg(agg_func("ref_precip").alias("ref_precip"))


def select_published_rain(hourly_weather: DataFrame) -> DataFrame:
    """Select the backend's `precip` (null if non-finite) and model version per device and hour."""
    return hourly_weather.select(
        "device",
        col("time").alias("date"),
        finite_or_null("precip").alias("precip"),
        "precip_version",
    )


def build_gauge_pairs(hourly_weather: DataFrame, gauge_hourly: DataFrame) -> DataFrame:
    """Join published hours with a non-null `precip` to all of their valid gauge rows."""
    gauges = filter_valid_gauges(gauge_hourly).select(*HOUR_KEY, "ref_precip")
    return (
        select_published_rain(hourly_weather)
        .where(isnotnull("precip"))
        .join(gauges, HOUR_KEY)
    )


def compare_with_gauges(report: DataFrame, gauge_hourly: DataFrame) -> DataFrame:
    """Join a health report to its valid gauge rows and add error columns.

    `under` and `over` are both 0 when the values are equal or `precip` is null.
    """
    reported = col("precip")
    measured = col("ref_precip")
    return lookup_join(
        report, filter_valid_gauges(gauge_hourly), HOUR_KEY, "inner"
    ).select(
        *report.columns,
        "location_name_s",
        "ref_precip",
        "avg_dsd_sum",
        when(reported < measured, 1).otherwise(0).alias("under"),
        when(reported > measured, 1).otherwise(0).alias("over"),
        device_type().alias("device_type"),
        F.abs(reported - measured).alias("diff_precip"),
    )


def compute_error_by_version(pairs: DataFrame) -> DataFrame:
    """Compute error and detection metrics from `build_gauge_pairs` per model version and device type."""
    reported = col("precip")
    measured = col("ref_precip")
    error = reported - measured
    device_has_rain = reported > 0
    gauge_has_rain = measured > 0
    return pairs.groupBy("precip_version", device_type().alias("device_type")).agg(
        count("*").alias("pairs"),
        count_if(reported < measured).alias("under"),
        count_if(reported > measured).alias("over"),
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        count_if(device_has_rain & gauge_has_rain).alias("hits"),
        count_if(~device_has_rain & gauge_has_rain).alias("misses"),
        count_if(device_has_rain & ~gauge_has_rain).alias("false_alarms"),
    )


def _has_variance(col_name: str) -> Column:
    return F.min(col_name) < F.max(col_name)


def correlation(x_col: str, y_col: str) -> Column:
    """Return a Pearson correlation aggregate that yields null, not an error, if a column is constant."""
    stddev_product = stddev_pop(x_col) * stddev_pop(y_col)
    both_vary = _has_variance(x_col) & _has_variance(y_col)
    return when(both_vary, try_divide(covar_pop(x_col, y_col), stddev_product))


def compute_gauge_correlation(pairs: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations and regress `precip` on `ref_precip`, per device.

    Ranks are derived from cumulative counts of each device's distinct values. Ties get the average rank.
    """
    precip_cols = ["precip", "ref_precip"]
    pairs = stage_as_parquet(pairs.select("device", *precip_cols), "pairs")
    unpivoted = pairs.unpivot("device", precip_cols, "side", "value")
    value_counts = unpivoted.groupBy("device", "side", "value").count()
    cumulative_counts = add_running_aggregates(
        stage_as_parquet(value_counts, "values"),
        F.sum,
        {"through": "count"},
        ["device", "side"],
        ["value"],
    )
    for col_name in precip_cols:
        ranks = cumulative_counts.where(col("side") == col_name).selectExpr(
            "device",
            f"value as {col_name}",
            f"through - (count - 1) / 2 as {col_name}_rank",
        )
        pairs = lookup_join(pairs, ranks, ["device", col_name], "inner")
    slope = try_divide(covar_pop(*precip_cols), var_pop("ref_precip"))
    slope = when(_has_variance("ref_precip"), slope)
    return pairs.groupBy("device").agg(
        count("*").alias("pairs"),
        correlation(*precip_cols).alias("pearson"),
        correlation("precip_rank", "ref_precip_rank").alias("spearman"),
        slope.alias("slope"),
        (avg("precip") - slope * avg("ref_precip")).alias("intercept"),
    )


def compute_daily_rain_totals(
    hourly_weather: DataFrame, gauge_hourly: DataFrame
) -> DataFrame:
    """Compute daily and cumulative rainfall for each device and its gauge, over hours present in both.

    The running sums operate on daily rows, so each window partition is bounded by the number of days.
    """
    cumulative_window = Window.partitionBy("device").orderBy("day")
    precip_cols = ("precip", "ref_precip")
    return (
        select_published_rain(hourly_weather)
        .where(isnotnull("precip"))
        .join(aggregate_gauges_hourly(gauge_hourly), HOUR_KEY)
        .groupBy("device", utc_day("date").alias("day"))
        .agg(
            count("*").alias("hours"),
            *(F.sum(name).alias(name) for name in precip_cols),
        )
        .withColumns(
            {f"cum_{name}": F.sum(name).over(cumulative_window) for name in precip_cols}
        )
    )


def audit_gauge_sheet(gauge_hourly: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Count each site's gauge rows by the first reason `build_gauge_pairs` would exclude them.

    The comparisons drop these rows silently. `misspelt_device` means the device ID would match
    after trimming and uppercasing. Rows that pass every check are labelled `usable`.
    """
    hours = select_published_rain(hourly_weather).selectExpr(
        *HOUR_KEY, "precip is not null as published"
    )
    fixable_keys = hours.selectExpr("device as tidy_device", "date", "true as fixable")
    gauges = gauge_hourly.selectExpr(
        "*", "time as date", "upper(trim(device)) as tidy_device"
    )
    finding = (
        when(isnull("device") | isnull("time"), "no_key")
        .when(
            ~(finite_or_null("ref_precip") < NO_READING_THRESHOLD).eqNullSafe(True),
            "no_reading",
        )
        .when(col("published"), "usable")
        .when(~col("published"), "no_device_rain")
        .when(col("fixable"), "misspelt_device")
        .when(col("time") != utc_hour(), "off_the_hour")
        .otherwise("no_device_hour")
    )
    joined = lookup_join(
        lookup_join(gauges, hours, HOUR_KEY), fixable_keys, ["tidy_device", "date"]
    )
    return joined.groupBy("site_id", finding.alias("finding")).agg(
        count("*").alias("entries")
    )
