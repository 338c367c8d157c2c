"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Each write goes to a new folder and becomes visible only once it is in the table's commit log::

    history/batch=00000000-00000000-<id>/day=2023-01-05/part-...parquet
    history/batch=00000001-00000001-<id>/...
    history/_journal/0000000002.json

The two numbers are the first and last batch that a folder covers. The latest commit lists the
active folders, so a replacement or compaction supersedes older ones by omitting them. Files are
never overwritten or deleted, so readers of an older snapshot can finish. Concurrent writers are
not supported.
"""

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, pmod, row_number
from pyspark.sql.types import StringType, StructField, StructType

from rainspark.functions.clock import (
    HOUR,
    to_micros,
    time_ranges_predicate,
    time_bucket_index,
    utc_day,
)
from rainspark.functions.values import ColumnOrName, quoted
from rainspark.operators.joins import lookup_join
from rainspark.operators.layout import union_by_name
from rainspark.sources.storage import CommitLog, StoragePath, literal_path

TOMBSTONE_COLUMN = "_deleted"
NUM_DEVICE_BUCKETS = 16
_NULL_DAY_PARTITION = "day=__HIVE_DEFAULT_PARTITION__"
_MAX_EPOCH_HOUR = 2**63 // to_micros(HOUR) - 1

Days = Collection[date | None]


class _Batch(NamedTuple):
    first: int
    last: int
    token: str

    @property
    def name(self) -> str:
        return f"batch={self.first:08d}-{self.last:08d}-{self.token}"


def get_distinct_days(df: DataFrame) -> set[date | None]:
    """Collect the distinct UTC days of `time`. Size is bounded by the date range, not row count."""
    return {row[0] for row in df.select(utc_day()).distinct().collect()}


def device_bucket() -> Column:
    """Return the row's hash bucket in a table partitioned by device."""
    return pmod(F.hash("device"), lit(NUM_DEVICE_BUCKETS))


class PartitionRange:
    """The device buckets and hour ranges covered by a set of rows, used for partition pruning.

    Each row spans `start` to `end`; an `end` of None makes it open-ended. The collected size is
    bounded by the date range, not the row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        start: ColumnOrName = "time",
        end: ColumnOrName | None = "time",
    ):
        end_hour = lit(_MAX_EPOCH_HOUR) if end is None else time_bucket_index(end, HOUR)
        ranges_df = rows.groupBy(device_bucket(), time_bucket_index(start, HOUR)).agg(
            F.max(end_hour)
        )
        self.buckets: set[int] = set()
        self._untimed: set[int] = set()
        self._hours: set[tuple[int, int]] = set()
        self._days: defaultdict[tuple[int, int], set[int]] = defaultdict(set)
        for bucket, first_hour, last_hour in ranges_df.collect():
            self.buckets.add(bucket)
            if first_hour is None:
                self._untimed.add(bucket)
            else:
                self._hours.add((first_hour, last_hour))
                self._days[first_hour // 24, last_hour // 24].add(bucket)

    def buckets_in(self, day_partition: str) -> set[int]:
        """Return the buckets to read within the given `day=...` partition."""
        if day_partition == _NULL_DAY_PARTITION:
            return self._untimed
        day = np.datetime64(day_partition.removeprefix("day="), "D").astype(np.int64)
        bucket_sets = (
            buckets
            for (first, last), buckets in self._days.items()
            if first <= day <= last
        )
        return set().union(*bucket_sets)

    def covers(self, time_column: str) -> Column:
        """Build a pushdown predicate that lets scans skip most hours outside the range."""
        hour_micros = to_micros(HOUR)
        ranges = (
            (first * hour_micros, (last + 1) * hour_micros - 1)
            for first, last in self._hours
        )
        in_range = time_ranges_predicate(time_column, ranges)
        return in_range | isnull(time_column) if self._untimed else in_range


class BatchTable:
    """A table that is written in atomic batches.

    It is partitioned by the UTC day of `day_of`, if given, and by device bucket if `by_device` is
    set. Files in day partitions are sorted by time, so time-range scans can skip other hours.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_of: str | None = None,
        by_device: bool = False,
    ):
        self.path = path.rstrip("/")
        self._spark = spark
        self._day_of = day_of
        self._by_device = by_device
        self._root = StoragePath(spark, self.path)
        self._journal = CommitLog(spark, f"{self.path}/_journal")

    def _live(self) -> list[_Batch]:
        """Return the active batches, oldest first."""
        commit = self._journal.latest()
        return [_Batch(*batch) for batch in commit["batches"]] if commit else []

    def _schema(self) -> StructType:
        commit = self._journal.latest()
        return StructType.fromJson(commit["schema"]) if commit else StructType()

    def _folders(
        self, batch: _Batch, partitions: Days | PartitionRange | None
    ) -> Iterator[str]:
        """Yield the batch's folders that match `partitions`, without listing any others."""

        def find_subfolders(folder: str, names: set[str]) -> Iterator[str]:
            existing_names = (
                names.intersection(self._root.names(folder)) if names else ()
            )
            return (f"{folder}/{name}" for name in sorted(existing_names))

        if partitions is None:
            yield batch.name
        elif not isinstance(partitions, PartitionRange):
            if not self._day_of:
                raise ValueError(f"{self.path} is not divided by day")
            yield from find_subfolders(
                batch.name,
                {f"day={day}" if day else _NULL_DAY_PARTITION for day in partitions},
            )
        elif not self._by_device:
            raise ValueError(f"{self.path} is not divided by device")
        elif not self._day_of:
            yield from find_subfolders(
                batch.name, {f"bucket={bucket}" for bucket in partitions.buckets}
            )
        else:
            for day in (
                name for name in self._root.names(batch.name) if name.startswith("day=")
            ):
                buckets = {f"bucket={bucket}" for bucket in partitions.buckets_in(day)}
                yield from find_subfolders(f"{batch.name}/{day}", buckets)

    def _scan(
        self, batches: Sequence[_Batch], partitions: Days | PartitionRange | None = None
    ) -> DataFrame:
        """Read the given batches, identifying each row's source in the `batch` column."""
        if not batches:
            raise FileNotFoundError(f"there is no stored table at {self.path}")
        schema = self._schema().add("batch", StringType())
        folders = (
            folder for batch in batches for folder in self._folders(batch, partitions)
        )
        paths = [f"{self.path}/{folder}" for folder in folders]
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(literal_path, paths)).select(
            *map(quoted, schema.names)
        )
        filter_by_hour = self._day_of and isinstance(partitions, PartitionRange)
        return df.where(partitions.covers(self._day_of)) if filter_by_hour else df

    def _commit(self, rows: DataFrame, first: int, last: int) -> None:
        """Write and commit a new batch folder, superseding the batches from `first` onward."""
        partition_columns = {"day": utc_day(self._day_of)} if self._day_of else {}
        partition_columns |= {"bucket": device_bucket()} if self._by_device else {}
        for name in ("batch", *partition_columns):
            if name in rows.columns:
                raise ValueError(
                    f"{self.path} uses the column name {name!r} for its folders"
                )
        retained_batches = [batch for batch in self._live() if batch.last < first]
        column_types = (
            {field.name: field.dataType for field in self._schema()}
            if retained_batches
            else {}
        )
        for new_field in rows.schema:
            expected_type = column_types.setdefault(new_field.name, new_field.dataType)
            if expected_type.simpleString() != new_field.dataType.simpleString():
                raise TypeError(
                    f"{self.path} stores {new_field.name} as {expected_type.simpleString()}"
                )
        schema = StructType(
            [StructField(name, dtype) for name, dtype in column_types.items()]
        )

        batch = _Batch(first, last, uuid.uuid4().hex)
        writer = rows.write
        if partition_columns:
            # Rebalancing writes one file per small partition and splits skewed ones across tasks.
            rebalanced_df = rows.withColumns(partition_columns).hint(
                "rebalance", *partition_columns
            )
            sort_columns = (
                [*partition_columns, self._day_of]
                if self._day_of
                else list(partition_columns)
            )
            writer = rebalanced_df.sortWithinPartitions(
                *sort_columns
            ).write.partitionBy(*partition_columns)
        writer.parquet(f"{self.path}/{batch.name}")
        self._journal.publish(
            {"batches": [*retained_batches, batch], "schema": schema.jsonValue()}
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._live())

    def holds(self, number: int) -> bool:
        """Return whether this batch number, or a later one, has been committed."""
        return any(batch.last >= number for batch in self._live())

    def read(self, partitions: Days | PartitionRange | None = None) -> DataFrame:
        """Read the table, optionally pruned to a set of days or a `PartitionRange`.

        Pruning by range may return extra rows. Columns added later are null in older rows.
        """
        return self._scan(self._live(), partitions).drop("batch")

    def read_newest(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._scan(self._live()[-1:]).drop("batch")

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append rows as the next batch. Idempotent: an already committed `number` is skipped."""
        active_batches = self._live()
        next_number = active_batches[-1].last + 1 if active_batches else 0
        number = next_number if number is None else number
        if number >= next_number:
            self._commit(rows, number, number)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        active_batches = self._live()
        self._commit(rows, 0, active_batches[-1].last + 1 if active_batches else 0)

    def _folded(self, batches: Sequence[_Batch]) -> DataFrame:
        """Merge the given batches into the rows of a single equivalent batch."""
        return self._scan(batches).drop("batch")

    def compact(self, since: int = 0) -> None:
        """Compact the batches from number `since` onward into one to speed up reads."""
        batches = [batch for batch in self._live() if batch.first >= since]
        if len(batches) > 1:
            compacted_df = self._folded(batches) if since else self.read()
            self._commit(compacted_df, batches[0].first, batches[-1].last)

    def unused_paths(self) -> list[str]:
        """List superseded and uncommitted batch folders, which no later run will read."""
        unused_names = set(self._root.names()) - {batch.name for batch in self._live()}
        return [
            f"{self.path}/{name}"
            for name in sorted(unused_names)
            if name.startswith("batch=")
        ]


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the `BatchTable` at `path` with `rows` and return the stored data."""
    table = BatchTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, where each batch is applied as an upsert.

    Keys must be unique within a batch; null keys compare equal. A row whose `TOMBSTONE_COLUMN` is
    true deletes its key. An upsert writes only its own rows, and versions are resolved on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        day_of: str | None = None,
        by_device: bool = False,
    ):
        super().__init__(spark, path, day_of, by_device)
        self.key = list(key)

    def _folded(
        self, batches: Sequence[_Batch], partitions: Days | PartitionRange | None = None
    ) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("batch"))
        )
        ranked_df = self._scan(batches, partitions).withColumn("_age", version_rank)
        return ranked_df.where(col("_age") == 1).drop("_age", "batch")

    def read(self, partitions: Days | PartitionRange | None = None) -> DataFrame:
        """Read the latest row for each key, optionally pruned to `partitions`.

        Pruning is only valid if a row's key determines its partition.
        """
        active_batches = self._live()
        df = self._scan(active_batches[:1], partitions).drop("batch")
        delta_batches = active_batches[1:]
        if delta_batches:
            # The base batch holds most of a compacted table, so keep it out of the window function.
            changed_keys_df = self._scan(delta_batches, partitions).select(*self.key)
            unchanged_df = lookup_join(
                df, changed_keys_df, self.key, "left_anti", match_nulls=True
            )
            df = union_by_name([unchanged_df, self._folded(delta_batches, partitions)])
        if TOMBSTONE_COLUMN in df.columns:
            df = df.where(~col(TOMBSTONE_COLUMN).eqNullSafe(True))
        return df.drop(TOMBSTONE_COLUMN)
