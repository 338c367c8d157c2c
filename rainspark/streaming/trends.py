"""Incrementally update rolling slopes and the predictions that depend on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    desc_nulls_first,
    isnotnull,
    isnull,
    least,
    lit,
    timestamp_micros,
    unix_date,
    when,
)

from rainspark.functions.clock import DAY, to_micros, utc_day
from rainspark.models.boosted import RainModel
from rainspark.operators import humidity
from rainspark.operators.joins import lookup_join, drop_null_keys
from rainspark.operators.trends import SLOPE_WINDOW_ROWS, add_rolling_slopes
from rainspark.plans.features import (
    add_row_features,
    get_row_feature_columns,
    get_slope_source_columns,
)
from rainspark.schemas import READING_KEY
from rainspark.session import stage_as_parquet
from rainspark.sources.store import TOMBSTONE_COLUMN, PartitionRange, KeyedTable
from rainspark.streaming.job import ARRIVED_IN, MessageLog, StreamJob


class _SlopeStream(StreamJob):
    """Base class that logs rows and recomputes the slopes affected by each micro-batch.

    The slope window is row-based, so a reading's preceding rows may be weeks older. A small
    `calendar` table of row counts per device and day identifies which days to read. Counts are
    capped at the window size, so each device-day is written at most a few times.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        id_column: str,
        slope_columns: Sequence[str],
    ):
        super().__init__(spark, store)
        self._id = id_column
        self._trended = list(slope_columns)
        self.log = self.keeps(MessageLog, "rows", key=[id_column])
        self.calendar = self.keeps(
            KeyedTable, "calendar", key=["device", "day"], by_device=True
        )

    def _count_days(
        self, new_counts_df: DataFrame, scan_range: PartitionRange, number: int
    ) -> None:
        """Add the new row counts per device and day to the calendar, capped at the window size."""
        key, previous_count = self.calendar.key, lit(0)
        if self.calendar.exists():
            new_counts_df = lookup_join(
                new_counts_df, self.calendar.read(scan_range), key, match_nulls=True
            )
            previous_count = coalesce("rows", previous_count)
        capped_count = least(
            previous_count + col("count"), lit(SLOPE_WINDOW_ROWS)
        ).alias("rows")
        self.calendar.append(
            new_counts_df.where(previous_count < SLOPE_WINDOW_ROWS).select(
                *key, capped_count
            ),
            number,
        )

    def _days_in_reach(
        self, new_counts_df: DataFrame, scan_range: PartitionRange
    ) -> DataFrame:
        """Return the device-days with new rows, plus those within one slope window of them."""
        stored_counts_df = self.calendar.read(scan_range).join(
            new_counts_df, "device", "left_semi"
        )
        asc_window = Window.partitionBy("device").orderBy(asc_nulls_last("day"))
        desc_window = Window.partitionBy("device").orderBy(desc_nulls_first("day"))
        end = col("end")
        start = col("end") - col("rows")
        has_new_rows = isnotnull("count")
        rows_between = least(
            start - F.max(when(has_new_rows, end)).over(asc_window),
            F.min(when(has_new_rows, start)).over(desc_window) - end,
        )
        return (
            lookup_join(
                stored_counts_df, new_counts_df, self.calendar.key, match_nulls=True
            )
            .withColumn("end", F.sum("rows").over(asc_window))
            .withColumn("rows_between", rows_between)
            .where(col("rows_between") < SLOPE_WINDOW_ROWS - 1)
            .select("device", "day")
        )

    def revised_rows(self, batch: DataFrame, number: int) -> DataFrame:
        """Log the batch and return every row whose window contains a new row, with its slopes."""
        new_df = self.log.add(batch, number)
        new_counts_df = new_df.groupBy("device", utc_day().alias("day")).count()
        scan_range = PartitionRange(new_df)
        self._count_days(new_counts_df, scan_range, number)
        days_df = stage_as_parquet(
            self._days_in_reach(new_counts_df, scan_range), "days"
        )
        day_start_micros = unix_date("day").cast("long") * to_micros(DAY)
        day_bounds = (
            timestamp_micros(day_start_micros + offset)
            for offset in (0, to_micros(DAY) - 1)
        )
        candidates_df = self.log.read(PartitionRange(days_df, *day_bounds)).withColumn(
            "day", utc_day()
        )
        history_df = lookup_join(
            candidates_df, days_df, ["device", "day"], "left_semi", match_nulls=True
        )
        slopes_df = add_rolling_slopes(
            stage_as_parquet(history_df.drop("day"), "surroundings"),
            self._trended,
            order=["time", self._id],
            also_recent={"arrivals": ARRIVED_IN},
        )
        return slopes_df.where(array_max("arrivals") == number).drop(
            "arrivals", ARRIVED_IN
        )


class RollingSlopes(_SlopeStream):
    """Maintains slopes for each distinct reading with a non-null key. Units are not converted."""

    def __init__(
        self, spark: SparkSession, store: str, columns: Sequence[str] = ("rh", "swdw")
    ):
        super().__init__(spark, store, "msg_id", columns)
        self.table = self.keeps(KeyedTable, "slopes", key=["msg_id"])

    def prepare(self, calibrated: DataFrame) -> DataFrame:
        """Drop rows with null keys and select the key and slope input columns."""
        keyed_df = drop_null_keys(calibrated, READING_KEY)
        return keyed_df.select(self._id, *READING_KEY, *self._trended)

    def write(self, batch: DataFrame, number: int) -> None:
        """Upsert new and recomputed slopes."""
        self.table.append(self.revised_rows(batch, number).drop(*self._trended), number)

    def result(self) -> DataFrame:
        """Return the current slopes."""
        return self.table.read()


class RainfallScores(_SlopeStream):
    """Incrementally scores merged observations with a saved model.

    The humidity unit cannot be inferred from the maximum of an unbounded stream, so `rh_unit`
    specifies it.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        model_path: str,
        rh_unit: str = humidity.PERCENT,
    ):
        self._rh = humidity.column_to_percent("rh", rh_unit)
        self._model = RainModel.load(spark, model_path)
        super().__init__(
            spark, store, "row_id", get_slope_source_columns(self._model.features)
        )
        self.table = self.keeps(KeyedTable, "predictions", key=["row_id"])

    def prepare(self, observations: DataFrame) -> DataFrame:
        """Compute row-level features up front so that the log does not need to store bins."""
        features = self._model.features
        normalized_df = drop_null_keys(observations, ["device"]).withColumn(
            "rh", self._rh
        )
        features_df = add_row_features(normalized_df, features, self._model.curve)
        return features_df.select(
            self._id, *READING_KEY, *get_row_feature_columns(features)
        )

    def write(self, batch: DataFrame, number: int) -> None:
        """Upsert recomputed predictions and tombstone those whose slope a late row invalidated."""
        predictions_df = self._model.predict(self.revised_rows(batch, number))
        output_df = predictions_df.select(
            self._id, *READING_KEY, *self._model.features, "precip"
        )
        self.table.append(
            output_df.withColumn(TOMBSTONE_COLUMN, isnull("precip")), number
        )

    def result(self) -> DataFrame:
        """Return the keys, features and predicted `precip` of every complete observation."""
        return self.table.read()
