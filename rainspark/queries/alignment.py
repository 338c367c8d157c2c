"""Queries that align the three telemetry feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainspark.functions.clock import seconds_between
from rainspark.operators import feeds
from rainspark.operators.asof import add_asof_matches
from rainspark.operators.clocks import compute_clock_offsets
from rainspark.operators.layout import nan_to_null
from rainspark.sources.tables import load_table


def load_feeds(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Load the weather, acoustic and internal humidity feeds."""
    return [
        load_table(spark, folder, name)
        for name in ("calibrated", "dsd_raw", "internal_rh")
    ]


def asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each weather reading to its device's latest acoustic record in the preceding five minutes."""
    key_cols = ["msg_id", "device", "time"]
    spectrum_cols = ["fft1", "fft2", "fft3"]
    weather_df = load_table(spark, folder, "calibrated").select(*key_cols)
    acoustic_df = nan_to_null(
        load_table(spark, folder, "dsd_raw").select(*key_cols, *spectrum_cols)
    )
    return add_asof_matches(weather_df, {"sound": acoustic_df}).select(
        *key_cols,
        col("sound.msg_id").alias("dsd_msg_id"),
        col("sound.time").alias("dsd_time"),
        seconds_between("sound.time", "time").alias("lag_seconds"),
        *(f"sound.{name}" for name in spectrum_cols),
    )


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Align the feeds by device and time into one wide observation per weather reading."""
    return feeds.merge_feeds(*load_feeds(spark, folder))


def merge_feeds_unkeyed(spark: SparkSession, folder: str) -> DataFrame:
    """Align the feeds by time only, for exports that contain a single series."""
    return feeds.merge_feeds(*load_feeds(spark, folder), by=())


def merge_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the weather readings with a match in the other two feeds, per device and day."""
    return feeds.compute_merge_coverage(*load_feeds(spark, folder))


def feed_clock_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each device's acoustic and internal humidity clock offsets from its weather clock."""
    calibrated, dsd_raw, internal_rh = load_feeds(spark, folder)
    return compute_clock_offsets(
        calibrated, {"dsd_raw": dsd_raw, "internal_rh": internal_rh}
    )
