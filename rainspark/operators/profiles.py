"""Fleet-wide approximate statistics using mergeable sketches whose size is independent of group size."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from rainspark.functions.clock import utc_day
from rainspark.functions.values import device_type
from rainspark.operators import acoustics
from rainspark.operators.health import failed
from rainspark.operators.joins import drop_null_keys
from rainspark.schemas import READING_KEY, SENSORS

QUANTILES = (0.5, 0.9, 0.99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8 percent.
SKETCH_BITS = 14
DAYS_PER_WEEK = 7


def approx_quantiles(
    df: DataFrame, by: Sequence[str], quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Approximate quantiles of `value`: one row per group and `quantile`, with exact non-null count `n`."""
    quantile_values = percentile_approx("value", list(quantiles), QUANTILE_ACCURACY)
    return (
        df.groupBy(*by)
        .agg(count("value").alias("n"), quantile_values.alias("values"))
        .select(*by, "n", posexplode("values").alias("position", "value"))
        .select(
            *by, get(lit(list(quantiles)), "position").alias("quantile"), "n", "value"
        )
    )


def compute_feature_quantiles(
    records: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Compute approximate quantiles of drop energy and maximum bin values per device type."""
    feature_groups = (
        acoustics.drop_energy("weighted_dsd_sum"),
        *map(acoustics.maximum, ("dsd", "fft")),
    )
    feature_cols = [name for group in feature_groups for name in group.names]
    feature_values = (
        acoustics.add_bin_features(records, *feature_groups)
        .select(device_type().alias("device_type"), *feature_cols)
        .unpivot("device_type", feature_cols, "feature", "value")
    )
    return approx_quantiles(feature_values, ["device_type", "feature"], quantiles)


def compute_error_quantiles(
    pairs: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Compute approximate absolute error quantiles per model version from `build_gauge_pairs` output."""
    errors = pairs.selectExpr("precip_version", "abs(precip - ref_precip) as value")
    return approx_quantiles(errors, ["precip_version"], quantiles)


def estimate_reporting_devices(raw_readings: DataFrame) -> DataFrame:
    """Estimate distinct reporting and failing devices per day and over a trailing 7-day window.

    HyperLogLog sketches are built once per day and then merged for each window.
    """
    device_hash = xxhash64("device")
    sketch_inputs = {
        "devices": device_hash,
        "failing_devices": when(reduce(or_, map(failed, SENSORS)), device_hash),
    }
    daily_sketches = (
        drop_null_keys(raw_readings, READING_KEY)
        .groupBy(utc_day().alias("seen"))
        .agg(
            count("*").alias("readings"),
            *(
                hll_sketch_agg(ids, SKETCH_BITS).alias(name)
                for name, ids in sketch_inputs.items()
            ),
        )
    )
    same_day = col("seen") == col("day")
    return (
        daily_sketches.withColumn(
            "day", explode(sequence("seen", date_add("seen", DAYS_PER_WEEK - 1)))
        )
        .groupBy("day")
        .agg(
            F.max(when(same_day, col("readings"))).alias("readings"),
            *(
                F.max(when(same_day, hll_sketch_estimate(name))).alias(name)
                for name in sketch_inputs
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
                for name in sketch_inputs
            ),
        )
        .where(isnotnull("readings"))
    )
