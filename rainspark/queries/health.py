"""Device health queries: sensor failures, battery status and resets."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainspark.functions.clock import Period, utc_hour
from rainspark.functions.values import device_type
from rainspark.operators import health, profiles
from rainspark.operators.layout import nan_to_null
from rainspark.operators.study import Study
from rainspark.plans.validation import health_report, health_snapshot
from rainspark.schemas import SENSORS
from rainspark.session import new_scratch_path
from rainspark.sources.tables import load_table

STUDY_PERIOD = Period.parse("2022-10-01", "2023-03-01")


def load_study(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> Study:
    """Build the gauge study from the `study_devices` table."""
    return Study(load_table(spark, folder, "study_devices"), period)


def study_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw readings within the study period for study devices that are not excluded."""
    study = load_study(spark, folder)
    readings_df = study.compared(
        study.in_period(load_table(spark, folder, "raw_readings"))
    )
    return nan_to_null(readings_df).select(
        "time",
        utc_hour().alias("date"),
        "device",
        device_type().alias("device_type"),
        "location",
        *SENSORS,
    )


def sensor_failures_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Count readings and per-sensor failures by hour, device and site."""
    return health.count_sensor_failures_hourly(
        load_table(spark, folder, "raw_readings")
    )


def battery_resets_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate battery metrics and reset causes by hour, device, site and firmware."""
    return health.summarize_battery_resets_hourly(
        load_table(spark, folder, "device_health")
    )


def device_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the study's hourly health snapshot, joining failure counts by site, not by device."""
    table_loader = partial(load_table, spark, folder)
    return health_snapshot(
        table_loader, load_study(spark, folder), new_scratch_path(spark, "health")
    )


def device_health_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fleet-wide hourly health report with per-device failure counts."""
    return health_report(partial(load_table, spark, folder))


def sensor_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sensor's outages with their start, end and recovery times."""
    return health.find_sensor_outages(load_table(spark, folder, "raw_readings"))


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than 15 minutes between each device's readings."""
    return health.find_reporting_gaps(load_table(spark, folder, "raw_readings"))


def approx_reporting_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of reporting and failing devices per day and trailing week."""
    return profiles.estimate_reporting_devices(
        load_table(spark, folder, "raw_readings")
    )
