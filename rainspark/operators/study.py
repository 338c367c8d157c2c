"""Device and time period filters that define the scope of a gauge study."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainspark.functions.clock import Period
from rainspark.session import create_local_dataframe


@dataclass(frozen=True)
class Study:
    """The devices and time period covered by a gauge study.

    `devices` lists each `device` to load and whether it is `excluded` from the gauge comparison.
    It grows with the fleet, so whether to broadcast it is left to Spark's broadcast threshold.
    """

    devices: DataFrame
    period: Period

    @classmethod
    def from_lists(
        cls,
        spark: SparkSession,
        device_ids: Iterable[str],
        excluded_ids: Iterable[str],
        period: Period,
    ) -> "Study":
        """Create a small study from in-memory lists of device IDs."""
        rows = [(device, False) for device in dict.fromkeys(device_ids)]
        devices = create_local_dataframe(spark, rows, "device string, excluded boolean")
        return cls(devices, period).excluding(excluded_ids)

    def excluding(self, device_ids: Iterable[str]) -> "Study":
        """Return a copy of the study that also excludes these devices from the gauge comparison."""
        is_excluded = col("excluded") | col("device").isin(list(device_ids))
        return Study(self.devices.withColumn("excluded", is_excluded), self.period)

    def in_period(self, readings: DataFrame) -> DataFrame:
        """Filter to rows whose `time` falls within the study period."""
        return readings.where(self.period.contains("time"))

    def pulled(self, df: DataFrame) -> DataFrame:
        """Filter to rows from the study's devices, including excluded ones."""
        return df.join(self.devices, "device", "left_semi").select(*df.columns)

    def compared(self, df: DataFrame) -> DataFrame:
        """Filter to rows from the study's devices that are not excluded."""
        included_devices = self.devices.where(~col("excluded"))
        return df.join(included_devices, "device", "left_semi").select(*df.columns)
