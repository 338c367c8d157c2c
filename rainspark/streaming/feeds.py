"""Streaming jobs that merge the device feeds and upsert weather readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from rainspark.functions.clock import shift_time, time_bucket_index
from rainspark.operators.asof import DEFAULT_TOLERANCE
from rainspark.operators.cleaning import get_latest_records, filter_null_key_rows
from rainspark.operators.feeds import merge_feeds
from rainspark.operators.joins import lookup_join, drop_null_keys
from rainspark.operators.layout import nan_to_null, pack_bins, union_by_name
from rainspark.schemas import READING_KEY
from rainspark.session import stage_as_parquet
from rainspark.sources.store import BatchTable, PartitionRange, KeyedTable
from rainspark.streaming.job import MessageLog, StreamJob


class FeedMerge(StreamJob):
    """Incrementally computes `merge_feeds`: one row per distinct reading with a non-null key.

    Each weather reading is written immediately with the best available matches, then merged again
    whenever a potentially matching record arrives.
    """

    def __init__(
        self, spark: SparkSession, store: str, tolerance: timedelta = DEFAULT_TOLERANCE
    ):
        super().__init__(spark, store)
        self._tolerance = tolerance
        self._columns: dict[str, list[str]] = {}
        self.log = self.keeps(MessageLog, "messages", key=["feed", "msg_id"])
        self.table = self.keeps(KeyedTable, "merged", key=["msg_id"])

    def prepare(
        self, calibrated: DataFrame, dsd_raw: DataFrame, internal: DataFrame
    ) -> DataFrame:
        """Union the feeds into one stream, tagged by feed name, and drop rows with null keys."""
        feeds = {
            "calibrated": calibrated,
            "dsd_raw": pack_bins(dsd_raw),
            "internal": internal,
        }
        self._columns = {name: feed.columns for name, feed in feeds.items()}
        tagged_dfs = (
            feed.withColumn("feed", lit(name)) for name, feed in feeds.items()
        )
        return drop_null_keys(union_by_name(tagged_dfs), READING_KEY)

    def _around(self, new_df: DataFrame) -> DataFrame:
        """Return the readings that new messages may affect, plus all of their candidate matches.

        Time buckets are at least as wide as the tolerance, so a record can only match readings in
        its own bucket or the next.
        """
        bucket_width = max(self._tolerance, timedelta(seconds=1))
        bucket = time_bucket_index("time", bucket_width)
        is_reading = col("feed") == "calibrated"
        bucket_offsets = sequence(lit(-1), when(is_reading, 0).otherwise(1))
        buckets_df = (
            new_df.withColumn("offset", explode(bucket_offsets))
            .groupBy("device", (bucket + col("offset")).alias("slot"))
            .agg((F.max("offset") >= 0).alias("revised"))
        )
        scan_range = PartitionRange(
            new_df,
            shift_time("time", -2 * bucket_width),
            shift_time("time", 2 * bucket_width),
        )
        candidates_df = self.log.read(scan_range).withColumn("slot", bucket)
        is_needed = col("revised") | ~is_reading
        return lookup_join(
            candidates_df, buckets_df, ["device", "slot"], "inner"
        ).where(is_needed)

    def write(self, batch: DataFrame, number: int) -> None:
        """Log the new messages and recompute the merge for the affected readings."""
        messages_df = stage_as_parquet(
            self._around(self.log.add(batch, number)), "surroundings"
        )
        feeds = (
            messages_df.where(col("feed") == feed).select(*columns)
            for feed, columns in self._columns.items()
        )
        self.table.append(merge_feeds(*feeds, tolerance=self._tolerance), number)

    def result(self) -> DataFrame:
        """Return the merged observations."""
        return self.table.read()


class ReadingUpsert(StreamJob):
    """Upserts readings by device and time, keeping the highest `msg_id`.

    The target table is the only state. Rows with a null device or time go to `quarantine`.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.table = self.keeps(
            KeyedTable, "readings", key=READING_KEY, day_of="time", by_device=True
        )
        self.quarantine = self.keeps(BatchTable, "quarantine")

    def prepare(self, calibrated: DataFrame) -> DataFrame:
        """Convert NaN to null so that missing values have a single representation."""
        return nan_to_null(calibrated)

    def write(self, batch: DataFrame, number: int) -> None:
        """Quarantine null-key rows and upsert readings that are new or supersede a stored one."""
        self.quarantine.append(filter_null_key_rows(batch), number)
        latest_df = get_latest_records(batch, "msg_id")
        if self.table.exists():
            existing_df = self.table.read(PartitionRange(batch))
            stored_ids_df = existing_df.selectExpr(*READING_KEY, "msg_id as stored_id")
            is_newer = "stored_id is null or msg_id > stored_id"
            latest_df = (
                lookup_join(latest_df, stored_ids_df, READING_KEY)
                .where(is_newer)
                .drop("stored_id")
            )
        self.table.append(latest_df, number)

    def result(self) -> DataFrame:
        """Return the latest reading for each device and time."""
        return self.table.read()
