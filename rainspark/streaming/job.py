"""Shared streaming components: a file source, the job base class and deduplication logs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rainspark.operators.joins import lookup_join
from rainspark.session import scratch_scope, temporary_settings
from rainspark.sources.storage import literal_path
from rainspark.sources.store import BatchTable, PartitionRange

FILES_PER_BATCH = 1_000
# Tiered compaction fan-in: this many batches at one level are compacted into one at the next.
BATCHES_PER_FOLD = 32
ARRIVED_IN = "arrived_in"
# By default the file source skips files over a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Without a watermark, state grows unbounded, so keep it on disk rather than on the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream."""
    parent, separator, name = literal_path(path.rstrip("/")).rpartition("/")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    # The file source only accepts a single file as a glob, so wrap the name in braces.
    return reader.schema(schema).parquet(f"{parent}{separator}{{{name}}}")


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables in one `store` folder.

    After a restart, Spark retries the unfinished micro-batch with the same batch ID (`number`).
    Table writes are idempotent per batch ID, so no rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store
        self._tables: list[BatchTable] = []

    def keeps[Table: BatchTable](
        self, table_cls: type[Table], name: str, **table_options: object
    ) -> Table:
        """Open a table in the job's store and register it for compaction."""
        table = table_cls(self.spark, f"{self.store}/{name}", **table_options)
        self._tables.append(table)
        return table

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose new and updated rows form each micro-batch."""

    @abstractmethod
    def write(self, batch: DataFrame, number: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def _write_and_tidy(self, batch: DataFrame, number: int) -> None:
        with scratch_scope(self.spark):
            self.write(batch, number)
        completed_batches, compaction_span = number + 1, 1
        while completed_batches % (compaction_span * BATCHES_PER_FOLD) == 0:
            compaction_span *= BATCHES_PER_FOLD
        if compaction_span > 1:
            self.compact(since=completed_batches - compaction_span)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `"5 minutes"`, else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        missing_settings = {
            k: v
            for k, v in _ROCKSDB_STATE_CONFIG.items()
            if self.spark.conf.get(k, None) is None
        }
        with temporary_settings(self.spark, missing_settings):
            return (
                self.prepare(*streams)
                .writeStream.outputMode("update")
                .foreachBatch(self._write_and_tidy)
                .option("checkpointLocation", f"{self.store}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def compact(self, since: int = 0) -> None:
        """Compact each table's batches from batch ID `since` onward. Call this between runs."""
        for table in self._tables:
            table.compact(since)


class ArrivalLog(BatchTable):
    """A deduplication log with one row per `key` and its first batch ID in `ARRIVED_IN`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        **table_options: object,
    ):
        super().__init__(spark, path, **table_options)
        self._key = list(key)

    def _possible_copies(self, batch: DataFrame) -> DataFrame:
        return self.read()

    def unseen(self, batch: DataFrame) -> DataFrame:
        """Deduplicate the batch by key and drop keys that are already in the log."""
        deduplicated_df = batch.dropDuplicates(self._key)
        if not self.exists():
            return deduplicated_df
        seen_keys_df = self._possible_copies(batch).select(*self._key)
        return lookup_join(deduplicated_df, seen_keys_df, self._key, "left_anti")

    def record(self, df: DataFrame, number: int) -> None:
        """Append rows returned by `unseen`, tagged with the batch ID."""
        self.append(df.withColumn(ARRIVED_IN, lit(number).cast("long")), number)

    def arrivals(self, number: int) -> DataFrame:
        """Return the rows logged by micro-batch `number`, which must be the latest one."""
        return self.read_newest().where(col(ARRIVED_IN) == number)

    def add(self, batch: DataFrame, number: int) -> DataFrame:
        """Log and return the rows that have not been seen before."""
        if not self.holds(number):
            self.record(self.unseen(batch), number)
        return self.arrivals(number)


class MessageLog(ArrivalLog):
    """A log of device messages, partitioned by day and device bucket.

    Jobs look up the rows adjacent to a late row here, reading a few hours of one bucket at a time.
    Per-device streaming state would put a busy device's entire history in a single task.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path, key, day_of="time", by_device=True)

    def _possible_copies(self, batch: DataFrame) -> DataFrame:
        return self.read(PartitionRange(batch))
