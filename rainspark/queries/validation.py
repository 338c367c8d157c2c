"""Queries that validate hourly device rainfall against reference gauges and analyze missed rain."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rainspark.models import calibration, odds
from rainspark.operators import gauges, misses, profiles
from rainspark.plans.validation import (
    compare_study,
    correlate_rain_errors,
    validate_against_gauges,
)
from rainspark.queries.health import load_study
from rainspark.queries.history import load_history
from rainspark.session import new_scratch_path
from rainspark.sources.tables import load_table


def _load_study_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return compare_study(partial(load_table, spark, folder), load_study(spark, folder))


def _load_weather_and_gauges(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "hourly_weather"), load_table(
        spark, folder, "gauge_hourly"
    )


def _load_gauge_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return gauges.build_gauge_pairs(*_load_weather_and_gauges(spark, folder))


def _load_fault_patterns(spark: SparkSession, folder: str) -> DataFrame:
    raw_readings_df = load_table(spark, folder, "raw_readings")
    return misses.count_fault_patterns(
        *_load_weather_and_gauges(spark, folder), raw_readings_df
    )


def gauge_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run the validation job and return study hours joined to gauge readings, with error labels."""
    table_loader = partial(load_table, spark, folder)
    store_path = new_scratch_path(spark, "validation")
    return validate_against_gauges(table_loader, load_study(spark, folder), store_path)[
        "compared"
    ]


def under_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Return study hours where the device reported less rain than the gauge, with health metrics."""
    return misses.filter_under_reported(_load_study_comparison(spark, folder))


def missed_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Return study hours where only the gauge recorded rain, with device health metrics."""
    return misses.missed_rain(_load_study_comparison(spark, folder))


def missed_rain_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return missed-rain hours where the pressure, humidity or thermistor sensor failed."""
    return misses.find_missed_rain_faults(missed_rain(spark, folder))


def missed_rain_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls in each column of the missed-rain hours."""
    return misses.profile_nulls(missed_rain(spark, folder))


def missed_rain_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of missed-rain hours per backend model version."""
    return misses.count_misses_by_version(missed_rain(spark, folder))


def rain_error_correlates(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each weather, battery, restart and failure metric with the study's rain errors."""
    return correlate_rain_errors(
        partial(load_table, spark, folder), load_study(spark, folder)
    )


def missed_rain_acoustics(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each missed-rain hour as having no data, no detected drops or detected drops."""
    observations_df = load_history(spark, folder)
    return misses.classify_missed_rain_acoustics(
        *_load_weather_and_gauges(spark, folder), observations_df
    )


def missed_rain_by_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return hours where a device reported no rain but most other devices at its site did."""
    return misses.find_missed_rain_by_neighbours(
        load_table(spark, folder, "hourly_weather"),
        load_table(spark, folder, "device_health"),
    )


def fault_miss_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between each sensor's faults and missed rain."""
    return misses.compute_fault_miss_correlation(_load_fault_patterns(spark, folder))


def missed_rain_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the missed-rain odds ratio of each sensor fault, controlling for the others."""
    return odds.fit_missed_rain_odds(_load_fault_patterns(spark, folder))


def rain_error_by_version(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error and detection metrics against the gauges by model version and device type."""
    return gauges.compute_error_by_version(_load_gauge_pairs(spark, folder))


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of the hourly error for each model version."""
    return profiles.compute_error_quantiles(_load_gauge_pairs(spark, folder))


def gauge_sheet_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the manual gauge sheet's usable rows, and its unusable rows by reason, per site."""
    weather_df, gauge_df = _load_weather_and_gauges(spark, folder)
    return gauges.audit_gauge_sheet(gauge_df, weather_df)


def gauge_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between each device's rainfall and its gauge's."""
    return gauges.compute_gauge_correlation(_load_gauge_pairs(spark, folder))


def gauge_calibration_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear calibration from device rainfall to gauge rainfall for each model version."""
    return calibration.fit_gauge_calibration(_load_gauge_pairs(spark, folder))


def daily_rain_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and cumulative rainfall for each device and its gauge."""
    return gauges.compute_daily_rain_totals(*_load_weather_and_gauges(spark, folder))
