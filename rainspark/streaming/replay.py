"""Poll a delivery folder and replay manual repairs of quarantined lines into their feed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, when

from rainspark.operators.cleaning import get_latest_records
from rainspark.operators.joins import lookup_join, drop_null_keys
from rainspark.operators.layout import fill_missing_bins, union_by_name
from rainspark.schemas import FEED_SCHEMAS
from rainspark.session import stage_as_parquet
from rainspark.sources.delimited import CsvReader, Extent, parse_times
from rainspark.sources.store import TOMBSTONE_COLUMN, BatchTable, KeyedTable
from rainspark.streaming.delivery import FolderPollingJob
from rainspark.streaming.job import ArrivalLog

LINE_KEY = ["path", "line_no"]
INGESTED = "ingested"
REPLAYED = "replayed"
QUARANTINED = "quarantined"


class QuarantineReplay(FolderPollingJob):
    """Maintains one table per feed and a `quarantine` of lines that still lack a valid timestamp.

    A repair is keyed by `path` and `line_no` and contains the full replacement `line`. Among the
    repairs that yield a valid timestamp when parsed with the file's header, the highest `repair_id`
    is applied. Repairs may arrive before their file or long after, and never modify valid lines.
    """

    def __init__(self, spark: SparkSession, store: str, folder: str):
        super().__init__(spark, store, folder)
        self.feeds = {
            feed: self.keeps(KeyedTable, feed, key=LINE_KEY) for feed in FEED_SCHEMAS
        }
        self.quarantine = self.keeps(KeyedTable, "quarantine", key=LINE_KEY)
        self._broken = self.keeps(BatchTable, "broken-lines")
        self._repairs = self.keeps(ArrivalLog, "repairs", key=["repair_id"])

    def prepare(self, files: DataFrame, repairs: DataFrame) -> DataFrame:
        """Union the file listings from `arrivals` with repairs that contain exactly one line."""
        keyed_repairs_df = drop_null_keys(repairs, ["repair_id", *LINE_KEY])
        single_line_df = keyed_repairs_df.where(col("line").rlike(r"\A[^\r\n]+\z"))
        return union_by_name(
            [files, single_line_df.select("repair_id", *LINE_KEY, "line")]
        )

    def write(self, batch: DataFrame, number: int) -> None:
        """Ingest new lines and reprocess each invalid line that is new or has a new repair."""
        is_file = isnull("repair_id")
        repairs_df = self._repairs.add(batch.where(~is_file).drop("size_bytes"), number)
        listing = batch.where(is_file).select("path", "size_bytes")
        delivery = self.new_chunks(
            listing, number, even_if_none=not repairs_df.isEmpty()
        )
        if delivery is None:
            return
        valid_by_feed, invalid_df = delivery.sorted_out(numbered=True)
        self._broken.append(invalid_df.select("feed", *LINE_KEY, "line"), number)

        affected_keys_df = (
            invalid_df.select(*LINE_KEY).union(repairs_df.select(*LINE_KEY)).distinct()
        )
        pending_df = stage_as_parquet(
            self._broken.read().join(affected_keys_df, LINE_KEY, "left_semi"),
            "open-lines",
        )
        repaired_df = stage_as_parquet(self._best_repairs(pending_df), "repaired")
        for feed, feed_df in valid_by_feed.items():
            replayed_df = repaired_df.where(col("feed") == feed).select(
                *feed_df.columns, "repair_id"
            )
            self.feeds[feed].append(union_by_name([feed_df, replayed_df]), number)
        changes_df = pending_df.join(
            repaired_df.select(*LINE_KEY, "repair_id"), LINE_KEY, "left"
        )
        changes_df = changes_df.withColumn(TOMBSTONE_COLUMN, isnotnull("repair_id"))
        self.quarantine.append(changes_df.drop("repair_id"), number)

    def _best_repairs(self, lines_df: DataFrame) -> DataFrame:
        """Return the latest valid repair for each line as a parsed row."""
        path = concat(lit(f"{self.folder_name}/"), "path")
        headers_df = lines_df.select(*LINE_KEY).join(
            self.chunks.read().withColumn("path", path), "path"
        )
        repairs_df = self._repairs.read().selectExpr(
            *LINE_KEY, "repair_id", "array(line) as lines"
        )
        candidates_df = stage_as_parquet(
            lookup_join(repairs_df, headers_df, LINE_KEY, "inner"), "offers"
        )
        reader = CsvReader()
        width = Extent(*candidates_df.agg(*reader.extent()).first()).width
        passthrough_columns = ["feed", *LINE_KEY, "repair_id"]
        parsed_df = union_by_name(
            reader.parse(
                candidates_df.where(col("feed") == feed),
                schema,
                width,
                passthrough_columns,
            )
            for feed, schema in FEED_SCHEMAS.items()
        )
        valid_df = parse_times(parsed_df).where(isnotnull("time"))
        return get_latest_records(valid_df, "repair_id", LINE_KEY)

    def result(self) -> DataFrame:
        """Return every stored line with its `status`. Quarantined lines have null value columns."""
        status = when(isnull("repair_id"), INGESTED).otherwise(REPLAYED)
        ingested_df = fill_missing_bins(
            union_by_name(table.read() for table in self.feeds.values())
        )
        quarantined_df = (
            self.quarantine.read().drop("line").withColumn("status", lit(QUARANTINED))
        )
        lines_df = union_by_name(
            [ingested_df.withColumn("status", status), quarantined_df]
        )
        leading_columns = ["feed", *LINE_KEY, "status", "repair_id"]
        return lines_df.select(*dict.fromkeys([*leading_columns, *lines_df.columns]))
