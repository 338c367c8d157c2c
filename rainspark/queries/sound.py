"""Queries that aggregate the per-minute acoustic records."""

from pyspark.sql import DataFrame, SparkSession

from rainspark.operators import drops, profiles
from rainspark.sources.tables import load_table


def drop_energy_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the drop-size distribution on the energy scale for each device type."""
    return drops.compute_drop_energy_spectrum(load_table(spark, folder, "dsd_raw"))


def hourly_drop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate acoustic records by device and hour for comparison with gauge readings."""
    return drops.summarize_drops_hourly(load_table(spark, folder, "dsd_raw"))


def spectrum_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count resent, corrupt, incomplete and flat-spectrum records per device."""
    return drops.summarize_spectrum_quality(load_table(spark, folder, "dsd_raw"))


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each device's records into rain events with their drop energy, in batch mode."""
    return drops.sessionize_rain_events(load_table(spark, folder, "dsd_raw"))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of drop energy and loudness per device type."""
    return profiles.compute_feature_quantiles(load_table(spark, folder, "dsd_raw"))
