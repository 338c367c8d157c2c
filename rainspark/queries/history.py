"""Queries that update, clean and export the stored history."""

from pyspark.sql import DataFrame, SparkSession

from rainspark.operators import cleaning
from rainspark.plans.history import (
    UpsertHistoryStore,
    HistoryStore,
    export_history,
    export_sorted_by_time,
)
from rainspark.queries.alignment import merge_feeds
from rainspark.session import new_scratch_path, stage_as_parquet
from rainspark.sources.tables import load_table


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the merged observations from previous exports."""
    return load_table(spark, folder, "merged_history")


def _stage_merged_batch(spark: SparkSession, folder: str) -> DataFrame:
    return stage_as_parquet(
        merge_feeds(spark, folder).drop("dsd_msg_id", "internal_msg_id"), "batch"
    )


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append the merged feeds to a history store, skipping keys that already exist."""
    batch_df = _stage_merged_batch(spark, folder)
    store = HistoryStore(spark, new_scratch_path(spark, "history"))
    store.start_from(load_history(spark, folder))
    store.append(batch_df)
    return store.read().select("row_id", *batch_df.columns)


def upsert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the merged feeds into a history store, keeping one row per device and time."""
    batch_df = _stage_merged_batch(spark, folder)
    store = UpsertHistoryStore(spark, new_scratch_path(spark, "current-history"))
    store.start_from(load_history(spark, folder))
    store.upsert(batch_df)
    return store.read().select(
        "row_id", "msg_id", "origin", *batch_df.drop("msg_id").columns
    )


def clean_history(spark: SparkSession, folder: str) -> DataFrame:
    """Drop observations without a spectrum and deduplicate on all value columns."""
    return cleaning.clean_observations(load_history(spark, folder)).drop("copies")


def clean_history_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Require all three spectrum indicator bins and deduplicate only within the same timestamp."""
    return cleaning.clean_observations(load_history(spark, folder), strict=True)


def earliest_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the five earliest observations of the cleaned history."""
    return cleaning.get_earliest_clean_observations(load_history(spark, folder))


def hung_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find stuck readings: identical weather and acoustic values at different timestamps."""
    return cleaning.find_stuck_readings(load_history(spark, folder))


def sort_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full history sorted by time and return each row's position."""
    sorted_df = export_sorted_by_time(
        load_history(spark, folder), new_scratch_path(spark, "in-order")
    )
    return sorted_df.select("position", "row_id", "device", "time")


def export_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history as CSV and read it back."""
    return export_history(
        load_history(spark, folder), new_scratch_path(spark, "export"), "csv"
    )


def export_history_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history as Parquet partitioned by day and read it back."""
    return export_history(
        load_history(spark, folder), new_scratch_path(spark, "export"), "parquet"
    )
