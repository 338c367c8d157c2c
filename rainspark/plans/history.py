"""Append to, upsert into and export the stored history of merged observations."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct

from rainspark.functions.clock import utc_day
from rainspark.operators.cleaning import get_latest_records, filter_null_key_rows
from rainspark.operators.joins import lookup_join
from rainspark.operators.layout import nan_to_null, pack_bins
from rainspark.schemas import READING_KEY, require_columns
from rainspark.session import create_local_dataframe
from rainspark.sources.store import BatchTable, KeyedTable, get_distinct_days
from rainspark.sources.tables import write_table


class HistoryStore:
    """Append-only store of raw observations, partitioned by day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, day_of="time")

    def read(self) -> DataFrame:
        """Return all stored rows, with packed bins."""
        return self.table.read()

    def start_from(self, observations: DataFrame) -> None:
        """Seed the store with an existing table as its first batch, unless already initialized."""
        self.table.append(pack_bins(observations), number=0)

    def append(self, batch: DataFrame) -> None:
        """Append the rows whose device and time are not stored yet, using null-safe equality.

        Idempotent. Only the stored keys for the batch's days are read. The batch is evaluated
        twice, so materialize it first if it is expensive to compute.
        """
        batch = pack_bins(batch)
        if self.table.exists():
            existing_keys = (
                self.table.read(get_distinct_days(batch))
                .select(*READING_KEY)
                .distinct()
            )
            batch = lookup_join(
                batch, existing_keys, READING_KEY, "left_anti", match_nulls=True
            )
        self.table.append(batch)


class UpsertHistoryStore:
    """Store that keeps the most recently delivered observation for each device and time.

    `origin` records whether a key came from the initial `history`, from a `batch`, or from
    `both`. Rows with a null device or time are written to `quarantine`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/current", READING_KEY, day_of="time")
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", ["source", "source_id"]
        )

    def read(self) -> DataFrame:
        """Return the current rows, with packed bins."""
        return self.table.read()

    def _quarantine_unkeyed(self, df: DataFrame, source: str, id_column: str) -> None:
        lineage_cols = {"source": lit(source), "source_id": col(id_column)}
        null_key_df = filter_null_key_rows(df).withColumns(lineage_cols)
        self.quarantine.append(null_key_df.dropDuplicates(self.quarantine.key))

    def start_from(self, observations: DataFrame) -> None:
        """Seed the store with each key's highest-`row_id` row, unless already initialized."""
        if not self.table.exists():
            packed_df = pack_bins(observations)
            self._quarantine_unkeyed(packed_df, "history", "row_id")
            latest_df = get_latest_records(packed_df, "row_id")
            self.table.append(latest_df.withColumn("origin", lit("history")))

    def upsert(self, batch: DataFrame) -> None:
        """Upsert the row with the highest `msg_id` for each key, unless the stored row is newer.

        Idempotent. Only the batch's rows are written. The batch is evaluated three times, so
        materialize it first if it is expensive to compute.
        """
        require_columns(batch, ["msg_id", *READING_KEY], "correcting the history")
        batch = pack_bins(batch)
        self._quarantine_unkeyed(batch, "batch", "msg_id")
        latest_df = get_latest_records(batch, "msg_id").withColumn(
            "origin", lit("batch")
        )
        if self.table.exists():
            stored_df = self.table.read(get_distinct_days(batch))
            msg_id_sql = "msg_id" if "msg_id" in stored_df.columns else "bigint(null)"
            existing_keys = stored_df.selectExpr(
                *READING_KEY, "origin as _origin", f"{msg_id_sql} as _msg_id"
            )
            latest_df = (
                lookup_join(latest_df, existing_keys, READING_KEY)
                .where("_msg_id is null or msg_id >= _msg_id")
                .withColumn(
                    "origin", expr("if(_origin in ('history', 'both'), 'both', origin)")
                )
                .drop("_origin", "_msg_id")
            )
        self.table.append(latest_df)


def export_history(observations: DataFrame, target: str, format: str) -> DataFrame:
    """Export observations for external tools, as flat CSV or as Parquet partitioned by UTC `day`.

    Returns the rows as read back from the files, with packed bins.
    """
    df, partition_cols = nan_to_null(observations), []
    if format == "parquet":
        df = df.withColumn("day", utc_day()).hint("rebalance", "day")
        partition_cols = ["day"]
    return pack_bins(write_table(df, target, format, partition_cols))


def export_sorted_by_time(observations: DataFrame, target: str) -> DataFrame:
    """Write full rows sorted by time (nulls last) and `row_id`, and return them with `position`.

    Spark's range partitioning spreads even a heavily skewed timestamp over many files. A row's
    position is its index in its file plus the row count of all earlier files, so numbering needs
    one count per file and no further shuffle.
    """
    order = [isnull("time"), col("time"), col("row_id")]
    stored_df = write_table(observations.orderBy(*order), target).select(
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
        "*",
    )
    file_counts = (
        stored_df.groupBy("_file")
        .agg(count("*").alias("rows"), F.min(struct(*order)).alias("first"))
        .orderBy("first")
        .drop("first")
        .collect()
    )
    start_positions = accumulate((row_count for _, row_count in file_counts), initial=1)
    offsets_df = create_local_dataframe(
        observations.sparkSession,
        [
            (name, start)
            for (name, _), start in zip(file_counts, start_positions, strict=False)
        ],
        "_file string, _start bigint",
    )
    position = (col("_start") + col("_row")).alias("position")
    return (
        stored_df.join(offsets_df, "_file")
        .select(position, "*")
        .drop("_file", "_row", "_start")
    )
