"""Queries that run a streaming job over the table files until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from rainspark.queries.models import train_and_save_model
from rainspark.schemas import TABLE_SCHEMAS
from rainspark.session import new_scratch_path
from rainspark.streaming.aggregates import (
    CleanHistory,
    MissedRainAlerts,
    SensorFailures,
)
from rainspark.streaming.events import RainEvents
from rainspark.streaming.feeds import FeedMerge, ReadingUpsert
from rainspark.streaming.job import read_stream
from rainspark.streaming.trends import RainfallScores, RollingSlopes


def load_table_streams(
    spark: SparkSession, folder: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables as streaming DataFrames with their declared schemas."""
    return [
        read_stream(spark, f"{folder}/{name}.parquet", TABLE_SCHEMAS[name])
        for name in table_names
    ]


def stream_merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Join the three feeds incrementally, updating a reading when a better match arrives late."""
    job = FeedMerge(spark, new_scratch_path(spark, "merge-stream"))
    return job.catch_up(
        *load_table_streams(spark, folder, "calibrated", "dsd_raw", "internal_rh")
    )


def stream_reading_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest weather reading per device and time, handling resends and corrections."""
    job = ReadingUpsert(spark, new_scratch_path(spark, "reading-stream"))
    return job.catch_up(*load_table_streams(spark, folder, "calibrated"))


def stream_clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean merged observations incrementally and return each row's keys and occurrence count."""
    job = CleanHistory(spark, new_scratch_path(spark, "clean-stream"))
    cleaned_df = job.catch_up(*load_table_streams(spark, folder, "merged_history"))
    return cleaned_df.select("row_id", "device", "time", "copies")


def stream_rolling_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update each device's rolling slopes of humidity and irradiance."""
    job = RollingSlopes(spark, new_scratch_path(spark, "slope-stream"))
    return job.catch_up(*load_table_streams(spark, folder, "calibrated"))


def stream_sensor_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the hourly sensor failure counts."""
    job = SensorFailures(spark, new_scratch_path(spark, "failure-stream"))
    return job.catch_up(*load_table_streams(spark, folder, "raw_readings"))


def stream_rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize incoming acoustic records into rain events."""
    job = RainEvents(spark, new_scratch_path(spark, "event-stream"))
    return job.catch_up(*load_table_streams(spark, folder, "dsd_raw"))


def stream_missed_rain(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert for each hour in which the gauge recorded rain but the device did not."""
    job = MissedRainAlerts(spark, new_scratch_path(spark, "alert-stream"))
    return job.catch_up(
        *load_table_streams(spark, folder, "hourly_weather", "gauge_hourly")
    )


def stream_score_rainfall(spark: SparkSession, folder: str) -> DataFrame:
    """Score incoming merged observations with a saved model. Assumes humidity is in percent."""
    model_path = train_and_save_model(spark, folder).path
    job = RainfallScores(spark, new_scratch_path(spark, "score-stream"), model_path)
    return job.catch_up(*load_table_streams(spark, folder, "merged_history")).select(
        "row_id",
        "device",
        "time",
        "weighted_dsd_sum",
        "rh_roc",
        "internal_rh_ratio_roc",
        "precip",
    )
