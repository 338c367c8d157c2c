"""Analyse missed rain: hours in which the gauge measured rain but the device reported none."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from rainspark.functions.bins import finite_term
from rainspark.functions.clock import utc_hour
from rainspark.functions.values import quoted
from rainspark.operators import acoustics
from rainspark.operators.gauges import (
    HOUR_KEY,
    correlation,
    aggregate_gauges_hourly,
    select_published_rain,
)
from rainspark.operators.health import FAILURE_COUNT_COLUMNS, REPORT_COLUMNS, failed
from rainspark.operators.joins import lookup_join
from rainspark.schemas import SENSORS

# Sensors used as inputs to the backend's rain model.
MODEL_SENSORS = ("p", "rh", "therm_temp")
# Report columns that may explain rainfall error, and the error outcomes to correlate them with.
ERROR_COVARIATES = ("wind_speed_max", *REPORT_COLUMNS[REPORT_COLUMNS.index("tair") :])
ERROR_OUTCOMES = ("under", "over", "diff_precip")
# Tolerance for floating-point differences between means caused by summation order.
_VARIATION_EPSILON = 1e-9


def filter_under_reported(comparison: DataFrame) -> DataFrame:
    """Return the `compare_with_gauges` rows where the device reported less rain than its gauge."""
    under_reported = comparison.where("precip < ref_precip")
    return under_reported.select(
        *REPORT_COLUMNS, "ref_precip", "avg_dsd_sum", "device_type"
    )


def missed_rain(comparison: DataFrame) -> DataFrame:
    """Return the under-reported rows where the device reported zero rain."""
    return filter_under_reported(comparison).where("precip = 0")


def find_missed_rain_faults(
    missed: DataFrame, sensors: Sequence[str] = MODEL_SENSORS
) -> DataFrame:
    """Expand each missed-rain row into one row per sensor that failed in that hour."""
    id_cols = ["date", "device", "location", "fw", "ref_precip"]
    return (
        missed.select(
            *id_cols,
            "raw_sync",
            *(col(FAILURE_COUNT_COLUMNS[s]).alias(s) for s in sensors),
        )
        .unpivot([*id_cols, "raw_sync"], list(sensors), "sensor", "failures")
        .where("failures > 0")
        .select(*id_cols, "sensor", "failures", "raw_sync")
    )


def profile_nulls(df: DataFrame) -> DataFrame:
    """Count missing values per column in a single pass. NaN and infinities count as missing."""
    value_exprs = {
        quoted(name): (
            finite_term(quoted(name)) if dtype in ("double", "float") else quoted(name)
        )
        for name, dtype in df.dtypes
    }
    count_exprs = (
        f"struct(count_if({expr} is null) as null_count, count(*) as total_rows) as {name}"
        for name, expr in value_exprs.items()
    )
    column_counts = df.selectExpr(*count_exprs).unpivot(
        [], list(value_exprs), "column_name", "counts"
    )
    return column_counts.select("column_name", "counts.*")


def count_misses_by_version(missed: DataFrame) -> DataFrame:
    """Rank model versions by missed-rain count. Rows with a null version count only towards the total.

    The unpartitioned windows are safe because they process one row per version.
    """
    miss_count = col("missed")
    return (
        missed.groupBy("precip_version")
        .agg(count("*").alias("missed"))
        .withColumn("share", miss_count / F.sum(miss_count).over(Window.partitionBy()))
        .where(isnotnull("precip_version"))
        .withColumn(
            "position",
            row_number().over(Window.orderBy(miss_count.desc(), "precip_version")),
        )
    )


def compute_error_correlations(comparison: DataFrame) -> DataFrame:
    """Correlate each of the `ERROR_COVARIATES` with each outcome, over the compared hours with rain.

    `n` counts the hours with a non-null covariate. The correlation is null if either side is constant.
    """
    col_names = (*ERROR_OUTCOMES, *ERROR_COVARIATES)
    rainy_hours = comparison.where(
        "precip is not null and (precip > 0 or ref_precip > 0)"
    )
    metrics = rainy_hours.select(*(col(name).cast("double") for name in col_names))
    # An all-null row ensures every covariate/outcome pair is returned even with no rainy hours.
    null_row = comparison.sparkSession.range(1).select(*(lit(None) for _ in col_names))
    both_vary = F.expr(
        f"least(max(x) - min(x), max(y) - min(y)) > {_VARIATION_EPSILON}"
    )
    return (
        metrics.union(null_row)
        .unpivot(list(ERROR_OUTCOMES), list(ERROR_COVARIATES), "measure", "x")
        .unpivot(["measure", "x"], list(ERROR_OUTCOMES), "outcome", "y")
        .withColumn("y", when(isnotnull("x"), col("y")))
        .groupBy("measure", "outcome")
        .agg(
            count("x").alias("n"),
            when(both_vary, correlation("x", "y")).alias("correlation"),
        )
    )


def _get_rainy_hours(hourly_weather: DataFrame, gauge_hourly: DataFrame) -> DataFrame:
    """Return each published hour in which a gauge measured rain once, with the maximum `ref_precip`."""
    gauge_rain = aggregate_gauges_hourly(gauge_hourly.where("ref_precip > 0"), F.max)
    return (
        select_published_rain(hourly_weather)
        .where(isnotnull("precip"))
        .join(gauge_rain, HOUR_KEY)
    )


def count_fault_patterns(
    hourly_weather: DataFrame, gauge_hourly: DataFrame, raw_readings: DataFrame
) -> DataFrame:
    """Count rainy `hours` with raw readings, and `missed` hours, per combination of failed sensors.

    There is one boolean column per sensor, so the result has at most 64 rows.
    """
    faults = raw_readings.groupBy("device", utc_hour().alias("date")).agg(
        *(bool_or(failed(sensor)).alias(sensor) for sensor in SENSORS)
    )
    return (
        _get_rainy_hours(hourly_weather, gauge_hourly)
        .join(faults, HOUR_KEY)
        .groupBy(*SENSORS)
        .agg(count("*").alias("hours"), count_if(col("precip") == 0).alias("missed"))
    )


def compute_fault_miss_correlation(patterns: DataFrame) -> DataFrame:
    """Compute each sensor's miss rate with and without failures from `count_fault_patterns` output."""
    # A zero-count row ensures every sensor is returned even with no rainy hours.
    zero_row = patterns.sparkSession.range(1).selectExpr(
        *(f"false as {sensor}" for sensor in SENSORS), "0L as hours", "0L as missed"
    )
    count_exprs = (
        F.expr(f"sum(if({condition}, {count_col}, 0)) as {state}_{count_col}")
        for state, condition in (("faulty", "failing"), ("healthy", "not failing"))
        for count_col in ("hours", "missed")
    )
    faulty = col("faulty_hours").cast("double")
    healthy = col("healthy_hours")
    missed = (col("faulty_missed") + col("healthy_missed")).cast("double")
    faulty_rate = try_divide("faulty_missed", faulty)
    healthy_rate = try_divide("healthy_missed", healthy)
    # The Pearson correlation of two flags (phi coefficient) is the rate difference times the stddev ratio.
    stddev_ratio = sqrt(
        try_divide(faulty * healthy, missed * (faulty + healthy - missed))
    )
    return (
        patterns.unionByName(zero_row)
        .unpivot(["hours", "missed"], list(SENSORS), "sensor", "failing")
        .groupBy("sensor")
        .agg(*count_exprs)
        .withColumns(
            {
                "faulty_miss_rate": faulty_rate,
                "healthy_miss_rate": healthy_rate,
                "correlation": (faulty_rate - healthy_rate) * stddev_ratio,
            }
        )
    )


def classify_missed_rain_acoustics(
    hourly_weather: DataFrame, gauge_hourly: DataFrame, observations: DataFrame
) -> DataFrame:
    """Label each missed hour `no_data` (no observations), `silent` (no drops detected) or `heard`."""
    has_drops = col("dsd_max") > 0
    observation_counts = (
        acoustics.add_bin_features(observations, acoustics.maximum("dsd"))
        .groupBy("device", utc_hour().alias("date"))
        .agg(count("*").alias("observations"), count_if(has_drops).alias("with_drops"))
    )
    label = (
        when(col("observations") == 0, "no_data")
        .when(col("with_drops") == 0, "silent")
        .otherwise("heard")
    )
    return (
        _get_rainy_hours(hourly_weather.where("precip = 0"), gauge_hourly)
        .select(*HOUR_KEY, "ref_precip")
        .join(observation_counts, HOUR_KEY, "left")
        .fillna(0, ["observations", "with_drops"])
        .withColumn("verdict", label)
    )


def find_missed_rain_by_neighbours(
    hourly_weather: DataFrame, device_health: DataFrame
) -> DataFrame:
    """Find hours in which a device reported no rain but most other devices at its site did.

    This detects missed rain at sites without a gauge. Device locations come from that hour's health
    messages. Each hour is compared with site-level aggregates to avoid a pairwise device self-join.
    """
    locations = device_health.select(
        "device", utc_hour().alias("date"), "location"
    ).distinct()
    hours = (
        select_published_rain(hourly_weather)
        .where(isnotnull("precip"))
        .join(locations, HOUR_KEY)
    )
    site_stats = hours.groupBy("location", "date").agg(
        (count("*") - 1).alias("neighbours"),
        count_if(col("precip") > 0).alias("wet_neighbours"),
        try_divide(F.sum("precip"), count("*") - 1).alias("neighbour_precip"),
    )
    dry_hours = hours.where("precip = 0").select(*HOUR_KEY, "location")
    rainy_site_hours = site_stats.where("2 * wet_neighbours > neighbours")
    return lookup_join(dry_hours, rainy_site_hours, ["location", "date"], "inner")
