"""Stateful streaming aggregations: Spark manages the state, and updated groups are persisted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    isnotnull,
    isnull,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)

from rainspark.functions.clock import PRECISE_TIMESTAMP_OPTIONS
from rainspark.functions.values import quoted
from rainspark.operators.cleaning import (
    deduplicate_observations,
    drop_missing_spectrum,
    get_value_columns,
)
from rainspark.operators.gauges import (
    HOUR_KEY,
    select_published_rain,
    filter_valid_gauges,
)
from rainspark.operators.health import count_sensor_failures_hourly
from rainspark.operators.layout import pack_bins, union_by_name
from rainspark.session import stage_as_parquet
from rainspark.sources.store import BatchTable, KeyedTable
from rainspark.streaming.job import StreamJob


class _StoredAggregate(StreamJob):
    table_name: str
    key: list[str]

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.table = self.keeps(KeyedTable, self.table_name, key=self.key)

    def write(self, batch: DataFrame, number: int) -> None:
        """Upsert the groups updated in this micro-batch."""
        if self.table.holds(number):
            # Spark only rebuilds the state of a retried micro-batch if its rows are consumed.
            batch.write.format("noop").mode("append").save()
        else:
            self.table.append(batch, number)

    def result(self) -> DataFrame:
        """Return the latest aggregate for each group."""
        return self.table.read()


class SensorFailures(_StoredAggregate):
    """Incrementally computes `count_sensor_failures_hourly` over a stream of raw readings."""

    table_name = "failures"
    key = ["date", "device", "location"]

    def prepare(self, raw_readings: DataFrame) -> DataFrame:
        """Count sensor failures by hour, device and location."""
        return count_sensor_failures_hourly(raw_readings)


class CleanHistory(StreamJob):
    """Incrementally computes `clean_observations`, however late duplicates arrive.

    The state store identifies each duplicate group by its fingerprint alone. The hundred or so
    value columns bypass the aggregation and are written once, when the group first appears.
    """

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.values = self.keeps(BatchTable, "values")
        self.groups = self.keeps(KeyedTable, "groups", key=["fingerprint"])

    def prepare(self, observations: DataFrame) -> DataFrame:
        """Union the updated duplicate groups with the `values` struct of every input row."""
        packed_df = pack_bins(drop_missing_spectrum(observations))
        values = struct(*map(quoted, get_value_columns(packed_df))).alias("values")
        hashed_df = packed_df.select(
            _fingerprint(packed_df).alias("fingerprint"), "row_id", "time", values
        )
        return union_by_name(
            [
                deduplicate_observations(hashed_df.drop("values")),
                hashed_df.select("fingerprint", "values"),
            ]
        )

    def write(self, batch: DataFrame, number: int) -> None:
        """Upsert updated groups and append the values of new ones.

        A group is new if all of its rows are in this micro-batch.
        """
        batch = stage_as_parquet(batch, "changes")
        groups_df = batch.where(isnotnull("copies")).drop("values")
        batch_counts_df = (
            batch.where(isnull("copies"))
            .groupBy("fingerprint")
            .agg(count("*").alias("copies"), first("values").alias("values"))
        )
        new_groups_df = batch_counts_df.join(
            groups_df, ["fingerprint", "copies"], "left_semi"
        )
        self.values.append(new_groups_df.select("fingerprint", "values.*"), number)
        self.groups.append(groups_df, number)

    def result(self) -> DataFrame:
        """Return the deduplicated observations with all value columns and a `copies` count."""
        return (
            self.groups.read()
            .join(self.values.read(), "fingerprint")
            .drop("fingerprint")
        )


def _fingerprint(observations: DataFrame) -> Column:
    """Return a SHA-256 hash of the value columns. Adding zero normalizes -0.0 to 0.0."""
    dtypes = dict(observations.dtypes)

    def normalize_column(name: str) -> Column:
        value = col(quoted(name))
        if dtypes[name] == "array<double>":
            return transform(value, lambda element: element + 0.0)
        return value + 0.0 if dtypes[name] == "double" else value

    values = struct(
        *(
            normalize_column(name).alias(name)
            for name in get_value_columns(observations)
        )
    )
    return unhex(sha2(to_json(values, PRECISE_TIMESTAMP_OPTIONS), 256))


class MissedRainAlerts(_StoredAggregate):
    """Maintains one alert per hour in which a gauge recorded rain but the device reported zero.

    Uses a union and an aggregation instead of a stream-stream join, so duplicate gauge rows add
    no state or alerts, and either input can arrive arbitrarily late.
    """

    table_name = "alerts"
    key = HOUR_KEY

    def prepare(self, hourly_weather: DataFrame, gauge_hourly: DataFrame) -> DataFrame:
        """Match hours with zero published rain to gauge rows with positive rain."""
        zero_rain_df = select_published_rain(hourly_weather).where("precip = 0")
        gauge_rain_df = filter_valid_gauges(gauge_hourly).where("ref_precip > 0")
        return (
            union_by_name([zero_rain_df, gauge_rain_df])
            .groupBy(*HOUR_KEY)
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("precip", "precip_version", "ref_precip")
                )
            )
            .where("precip is not null and ref_precip is not null")
            .drop("precip")
        )
