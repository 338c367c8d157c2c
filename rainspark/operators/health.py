"""Device health metrics: sensor failures, battery state, resets and reporting gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from rainspark.functions.clock import (
    seconds_between,
    shift_time,
    time_bucket_index,
    utc_hour,
)
from rainspark.functions.values import finite_or_null
from rainspark.operators.joins import lookup_join, drop_null_keys
from rainspark.operators.windows import add_running_aggregates
from rainspark.schemas import READING_KEY, SENSORS
from rainspark.session import stage_as_parquet

# Sentinel value that a sensor reports when it fails.
FAILED_READING_SENTINEL = -1000
# Reset cause codes counted in the health report.
RESET_CODES = (0, 1, 2, 5, 6, 8, 9, 12, 13, 14)
# Readings arrive every five minutes, so this tolerates two consecutive missing readings.
REPORTING_GAP_THRESHOLD = timedelta(minutes=15)

FAILURE_COUNT_COLUMNS = {
    "p": "p_ct",
    "rh": "rh_ct",
    "temp": "temp_ct",
    "therm_temp": "therm_temp_ct",
    "press_3": "p3_ct",
    "pres_temp": "press_temp_ct",
}
RESET_COUNT_COLUMNS = {code: f"reset_{code}" for code in RESET_CODES}
PUBLISHED_METRIC_COLUMNS = ("precip", "wind_speed_max", "tair", "rh", "p", "swdw")
PUBLISHED_VERSION_COLUMNS = ("precip_version", "precip_classifier_version")

# Health report columns, in the order that downstream consumers expect.
REPORT_COLUMNS = (
    *("date", "device", "location", "location_name", "country", "fw"),
    *(
        "precip",
        "wind_speed_max",
        *PUBLISHED_VERSION_COLUMNS,
        "tair",
        "rh",
        "p",
        "swdw",
    ),
    *("raw_sync", *FAILURE_COUNT_COLUMNS.values()),
    *(
        "avg_batt_current",
        "avg_batt_pct",
        "min_batt_volt",
        *RESET_COUNT_COLUMNS.values(),
    ),
)


def failed(sensor: str) -> Column:
    """Return whether the sensor's reading equals the failure sentinel. Nulls are not failures."""
    return col(sensor).eqNullSafe(FAILED_READING_SENTINEL)


def count_sensor_failures_hourly(raw_readings: DataFrame) -> DataFrame:
    """Count timestamped readings and sensor failures per hour, device and site. Supports streaming."""
    return raw_readings.groupBy(utc_hour().alias("date"), "device", "location").agg(
        count("time").alias("raw_sync"),
        *(
            count_if(failed(sensor)).alias(name)
            for sensor, name in FAILURE_COUNT_COLUMNS.items()
        ),
    )


def summarize_battery_resets_hourly(device_health: DataFrame) -> DataFrame:
    """Aggregate battery metrics and count resets by cause per hour, device, site and firmware."""
    reset_code = col("reset")
    return device_health.groupBy(
        utc_hour().alias("date"), "device", "location", "fw"
    ).agg(
        avg(finite_or_null("batt_current")).alias("avg_batt_current"),
        avg(finite_or_null("batt_pct")).alias("avg_batt_pct"),
        F.min(finite_or_null("batt_volt")).alias("min_batt_volt"),
        *(
            count_if(reset_code == code).alias(name)
            for code, name in RESET_COUNT_COLUMNS.items()
        ),
    )


def join_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `location_name` and `country`, dropping rows with no matching site."""
    site_lookup = sites.selectExpr("id as location", "name as location_name", "country")
    return df.join(site_lookup, "location")


def build_health_report(
    status: DataFrame,
    failures: DataFrame,
    hourly_weather: DataFrame,
    sites: DataFrame,
    match_device: bool = True,
) -> DataFrame:
    """Join hourly device status and sensor failure counts with weather and sites.

    `status` comes from `summarize_battery_resets_hourly` and `failures` from
    `count_sensor_failures_hourly`.

    With `match_device`, each row gets its own device's failure counts. Otherwise the join is at
    site level: a row appears once per distinct set of failure counts at its site, and its reset
    counts are multiplied by the number of devices sharing that set. Both sides are aggregated
    before the join to avoid a fan-out over individual messages or devices.
    """
    status = drop_null_keys(status, ["date", "device"])
    if match_device:
        report = status.join(failures, ["date", "device", "location"], "left")
    else:
        count_cols = ["raw_sync", *FAILURE_COUNT_COLUMNS.values()]
        site_failures = failures.groupBy("date", "location", *count_cols).agg(
            count("*").alias("devices")
        )
        device_count = coalesce("devices", lit(1))
        report = lookup_join(status, site_failures, ["date", "location"]).withColumns(
            {name: col(name) * device_count for name in RESET_COUNT_COLUMNS.values()}
        )
    weather = hourly_weather.select(
        col("time").alias("date"),
        "device",
        *PUBLISHED_VERSION_COLUMNS,
        *(finite_or_null(name).alias(name) for name in PUBLISHED_METRIC_COLUMNS),
    )
    report = report.join(weather, ["date", "device"], "left")
    return join_sites(report, sites).select(*REPORT_COLUMNS)


def find_sensor_outages(raw_readings: DataFrame) -> DataFrame:
    """Group consecutive failed readings into outages per device and sensor.

    A timestamp counts as failed if any of its rows failed, otherwise as valid if any row has a
    finite value, and is ignored if neither applies. Failures that share the same next valid
    timestamp, `recovered`, form one outage.
    """
    failure_flags = (
        F.max(finite_or_null(sensor) == FAILED_READING_SENTINEL).alias(sensor)
        for sensor in SENSORS
    )
    sensor_status = (
        drop_null_keys(raw_readings, READING_KEY)
        .groupBy(*READING_KEY)
        .agg(*failure_flags)
    )
    valid_times = {
        f"good_{sensor}": when(~col(sensor), col("time")) for sensor in SENSORS
    }
    timeline = add_running_aggregates(
        stage_as_parquet(sensor_status, "instants").withColumns(
            {**valid_times, "age": -unix_micros("time")}
        ),
        F.min,
        {f"next_{name}": name for name in valid_times},
        by=["device"],
        order=["age"],
    )
    sensor_structs = (
        struct(
            lit(sensor).alias("sensor"),
            col(sensor).alias("failed"),
            col(f"next_good_{sensor}").alias("recovered"),
        )
        for sensor in SENSORS
    )
    return (
        timeline.where(" or ".join(SENSORS))
        .select(*READING_KEY, inline(array(*sensor_structs)))
        .where("failed")
        .groupBy("device", "sensor", "recovered")
        .agg(
            F.min("time").alias("started"),
            F.max("time").alias("ended"),
            count("*").alias("failed_times"),
        )
        .select("device", "sensor", "started", "ended", "failed_times", "recovered")
    )


def find_reporting_gaps(
    readings: DataFrame, threshold: timedelta = REPORTING_GAP_THRESHOLD
) -> DataFrame:
    """Find gaps longer than `threshold` between consecutive readings of a device.

    Readings are first aggregated into time buckets of that length. No such gap fits inside a
    bucket, and each window partition is then bounded by the number of buckets.
    """
    last_seen = lag("last").over(Window.partitionBy("device").orderBy("slot"))
    return (
        drop_null_keys(readings, READING_KEY)
        .groupBy("device", time_bucket_index("time", threshold).alias("slot"))
        .agg(F.min("time").alias("resumed"), F.max("time").alias("last"))
        .select("device", last_seen.alias("last_seen"), "resumed")
        .where(col("resumed") > shift_time("last_seen", threshold))
        .withColumn("silent_minutes", seconds_between("last_seen", "resumed") / 60)
    )
