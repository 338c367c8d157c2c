"""Poll a delivery folder and ingest each new chunk file into its feed's table exactly once."""

from pyspark.sql import DataFrame, SparkSession

from rainspark.operators.layout import fill_missing_bins, union_by_name
from rainspark.schemas import FEED_SCHEMAS
from rainspark.session import stage_as_parquet
from rainspark.sources.delivery import Delivery, find_chunks
from rainspark.sources.listing import list_folder
from rainspark.sources.storage import require_folder
from rainspark.sources.store import BatchTable
from rainspark.streaming.job import ArrivalLog, StreamJob


class FolderPollingJob(StreamJob):
    """Base class for jobs that poll a delivery folder on every trigger and process each chunk once.

    Spark's file source skips names that start with `_` or `.` and keeps every seen path in memory.
    Instead, this job lists the folder on the executors and tracks seen files in a persistent log.
    """

    def __init__(self, spark: SparkSession, store: str, folder: str):
        super().__init__(spark, store)
        self.folder = folder
        self.folder_name = require_folder(spark, folder).name
        self.chunks = self.keeps(ArrivalLog, "chunks", key=["path"])

    def arrivals(self) -> DataFrame:
        """Return a stream of folder listings to pass to `start` or `catch_up`."""
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        return list_folder(
            rate_reader.options(rowsPerBatch=1, numPartitions=1).load(), self.folder
        )

    def new_chunks(
        self, listing: DataFrame, number: int, even_if_none: bool = False
    ) -> Delivery | None:
        """Return this micro-batch's new chunks, or None if there are none.

        The job's first micro-batch always gets a `Delivery`, as does a call with `even_if_none`.
        Chunks are logged before processing, so a retry gets the same ones even if more have landed.
        """
        if not self.chunks.holds(number):
            new_chunks_df = stage_as_parquet(
                find_chunks(self.chunks.unseen(listing), self.folder), "new-chunks"
            )
            if self.chunks.exists() and not even_if_none and new_chunks_df.isEmpty():
                return None
            self.chunks.record(new_chunks_df, number)
        return Delivery(self.spark, self.folder, self.chunks.arrivals(number))


class DeliveryIngest(FolderPollingJob):
    """Ingests chunks into one table per feed, quarantining lines without a valid timestamp."""

    def __init__(self, spark: SparkSession, store: str, folder: str):
        super().__init__(spark, store, folder)
        self.feeds = {
            feed: self.keeps(BatchTable, feed, day_of="time") for feed in FEED_SCHEMAS
        }
        self.quarantine = self.keeps(BatchTable, "quarantine")

    def prepare(self, files: DataFrame) -> DataFrame:
        """Stream only the file listing, so large chunks are read in splits, not as one value."""
        return files

    def write(self, batch: DataFrame, number: int) -> None:
        """Parse each new chunk using its own header and append its rows."""
        if delivery := self.new_chunks(batch, number):
            valid_by_feed, invalid_df = delivery.sorted_out()
            for feed, feed_df in valid_by_feed.items():
                self.feeds[feed].append(feed_df, number)
            self.quarantine.append(invalid_df, number)

    def result(self) -> DataFrame:
        """Return the union of all three feed tables."""
        return fill_missing_bins(
            union_by_name(table.read() for table in self.feeds.values())
        )
