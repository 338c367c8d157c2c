"""The ingest job: merge a delivery folder into a batch, append it to the history and clean it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rainspark.operators.cleaning import (
    clean_observations,
    get_earliest_clean_observations,
)
from rainspark.operators.feeds import merge_feeds
from rainspark.operators.layout import pack_bins
from rainspark.plans.history import HistoryStore
from rainspark.sources.delivery import Delivery
from rainspark.sources.storage import StoragePath
from rainspark.sources.tables import write_table


@dataclass(frozen=True)
class MergedDelivery:
    """The stored batch (one row per timestamped weather record) and records with no valid timestamp."""

    batch: DataFrame
    quarantine: DataFrame


@dataclass(frozen=True)
class IngestResult(MergedDelivery):
    """A merged delivery, the updated history, the cleaned rows and a preview of the earliest five."""

    history: DataFrame
    clean: DataFrame
    preview: DataFrame


def merge_delivery(
    spark: SparkSession,
    folder: str,
    target: str,
    extra_columns: Sequence[str] = (),
    by: Sequence[str] = ("device",),
) -> MergedDelivery:
    """Merge a folder's chunks into `<target>/batch` as CSV, overwriting any previous batch.

    Records without a parseable timestamp go to `<target>/quarantine`. `extra_columns` are passed
    through as strings. If `by` is empty, the feeds are joined on time only; see `merge_feeds` for
    the resulting column names.
    """
    feeds, invalid_time_df = Delivery(spark, folder).sorted_out(extra_columns)
    quarantine = write_table(invalid_time_df, f"{target}/quarantine")
    calibrated, dsd_raw, internal = (df.drop("feed", "path") for df in feeds.values())
    batch = write_table(
        merge_feeds(calibrated, dsd_raw, internal, by), f"{target}/batch", "csv"
    )
    return MergedDelivery(pack_bins(batch), quarantine)


def open_history(spark: SparkSession, store: str) -> HistoryStore:
    """Open the history that `ingest_delivery` maintains under `store`."""
    return HistoryStore(spark, f"{store}/history")


def ingest_delivery(
    spark: SparkSession,
    folder: str,
    store: str,
    extra_columns: Sequence[str] = (),
    by: Sequence[str] = ("device",),
) -> IngestResult:
    """Merge a delivery, append it to the store's history, and clean the result.

    The batch and its quarantine are written under `<store>/deliveries/<folder name>`. The job is
    idempotent: rerunning it, even after a failure at any point, produces the same history. If `by`
    is empty, the feeds are joined on time only and each history row is keyed by the device of its
    weather reading.
    """
    target = f"{store}/deliveries/{StoragePath(spark, folder).name}"
    merged = merge_delivery(spark, folder, target, extra_columns, by)
    observations = merged.batch
    if "device" not in by:
        weather_device_df = observations.drop("device", "device_y")
        observations = weather_device_df.withColumnRenamed("device_x", "device")
    history = open_history(spark, store)
    history.append(observations)
    history_df = history.read()
    clean_df = clean_observations(history_df).drop("copies")
    return IngestResult(
        merged.batch,
        merged.quarantine,
        history_df,
        clean_df,
        get_earliest_clean_observations(history_df),
    )
