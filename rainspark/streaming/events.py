"""Incrementally sessionize each device's acoustic records into rain events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from rainspark.functions.clock import shift_time
from rainspark.operators.drops import (
    EVENT_GAP,
    merge_rain_intervals,
    aggregate_rain_intervals,
    filter_wet_records,
)
from rainspark.sources.store import TOMBSTONE_COLUMN, PartitionRange, KeyedTable
from rainspark.streaming.job import MessageLog, StreamJob


class RainEvents(StreamJob):
    """Incrementally computes `sessionize_rain_events`, including events that are still open.

    A late record can merge two events. Events are partitioned by end time, so a micro-batch can
    prune those that ended well before its records.
    """

    def __init__(self, spark: SparkSession, store: str, gap: timedelta = EVENT_GAP):
        super().__init__(spark, store)
        self._gap = gap
        self.log = self.keeps(MessageLog, "records", key=["msg_id"])
        self.table = self.keeps(
            KeyedTable,
            "events",
            key=["device", "started", "ended"],
            day_of="ended",
            by_device=True,
        )

    def prepare(self, dsd_raw: DataFrame) -> DataFrame:
        """Compute each record's energy and keep the records that detected drops."""
        return filter_wet_records(dsd_raw)

    def write(self, batch: DataFrame, number: int) -> None:
        """Merge new rain intervals into each device's events and write upserts and tombstones."""
        intervals_df = aggregate_rain_intervals(self.log.add(batch, number), self._gap)
        if not self.table.exists():
            self.table.append(merge_rain_intervals(intervals_df, self._gap), number)
            return
        candidates_df = self.table.read(
            PartitionRange(intervals_df, shift_time("started", -self._gap), end=None)
        )
        existing_df = candidates_df.join(
            intervals_df.select("device").distinct(), "device", "left_semi"
        )
        merged_df = merge_rain_intervals(
            existing_df.unionByName(intervals_df), self._gap
        )
        previous_counts_df = existing_df.selectExpr(
            *self.table.key, "records as records_before"
        )
        changes_df = (
            merged_df.join(previous_counts_df, self.table.key, "full")
            .where("records is distinct from records_before")
            .withColumn(TOMBSTONE_COLUMN, isnull("records"))
            .drop("records_before")
        )
        self.table.append(changes_df, number)

    def result(self) -> DataFrame:
        """Return the current rain events."""
        return self.table.read()
