"""Aggregate per-minute acoustic records by device type, hour, device and rain event."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    max_by,
    posexplode,
    try_divide,
)

from rainspark.functions import bins
from rainspark.functions.clock import shift_time, time_bucket_index, utc_hour
from rainspark.functions.energy import bin_to_energy
from rainspark.functions.values import device_type
from rainspark.operators import acoustics
from rainspark.operators.acoustics import BinFeatures, add_bin_features, finite_bins
from rainspark.operators.cleaning import SPECTRUM_CHECK_BINS
from rainspark.operators.joins import drop_null_keys
from rainspark.operators.layout import bin_sql_expressions
from rainspark.schemas import BIN_COLUMNS, READING_KEY

EVENT_GAP = timedelta(minutes=30)


def compute_drop_energy_spectrum(records: DataFrame) -> DataFrame:
    """Return the drop count and energy per device type and bin, deduplicating resent messages."""
    bin_exprs = map(
        "{} as {}".format,
        map(bins.finite_term, bin_sql_expressions(records, "dsd")),
        BIN_COLUMNS["dsd"],
    )
    totals_expr = f"array({', '.join(f'coalesce(sum({name}), 0D)' for name in BIN_COLUMNS['dsd'])})"
    bin_index = col("bin")
    return (
        records.withColumn("device_type", device_type())
        .selectExpr("msg_id", "device_type", *bin_exprs)
        .distinct()
        .groupBy("device_type")
        .agg(expr(totals_expr).alias("totals"))
        .select("device_type", posexplode("totals").alias("bin", "drops"))
        .select(
            "device_type",
            "bin",
            bin_to_energy(bin_index).alias("lower_energy"),
            bin_to_energy(bin_index + 1).alias("upper_energy"),
            "drops",
        )
        .withColumn("energy", col("drops") * col("lower_energy"))
        .withColumn(
            "energy_share",
            try_divide(
                "energy", F.sum("energy").over(Window.partitionBy("device_type"))
            ),
        )
    )


def summarize_drops_hourly(records: DataFrame) -> DataFrame:
    """Aggregate acoustic records by device and hour, using each reading's greatest `msg_id`."""
    features_df = add_bin_features(
        drop_null_keys(records, READING_KEY),
        acoustics.drop_count(),
        acoustics.drop_energy("energy"),
        acoustics.active_steps(),
        acoustics.maximum("pft"),
    )
    metric_columns = ("drops", "energy", "pft_count", "pft_max")
    return (
        features_df.groupBy(*READING_KEY)
        .agg(*(max_by(name, "msg_id").alias(name) for name in metric_columns))
        .groupBy("device", utc_hour().alias("date"))
        .agg(
            count("*").alias("records"),
            F.sum("drops").alias("drops"),
            avg("energy").alias("avg_energy"),
            F.max("energy").alias("max_energy"),
            F.sum("pft_count").alias("active_steps"),
            F.max("pft_max").alias("pft_max"),
        )
    )


def summarize_spectrum_quality(records: DataFrame) -> DataFrame:
    """Count distinct records, resent messages and failures of each quality check per device."""
    dsd, fft, pft = map(finite_bins, BIN_COLUMNS)
    is_fft_complete = f"{bins.non_null_count(fft)} = {len(fft)}"
    quality_checks = [
        BinFeatures("fft", {"negative_fft37": f"{fft[-1]} < 0D"}),
        BinFeatures(
            "fft",
            {"no_spectrum": f"{bins.non_null_count(fft[SPECTRUM_CHECK_BINS])} = 0"},
        ),
        BinFeatures("fft", {"incomplete_fft": f"not {is_fft_complete}"}),
        BinFeatures(
            "dsd", {"incomplete_dsd": f"{bins.non_null_count(dsd)} < {len(dsd)}"}
        ),
        BinFeatures("pft", {"no_pft": f"{bins.non_null_count(pft)} = 0"}),
        BinFeatures(
            "fft",
            {
                "flat_fft": f"{is_fft_complete} and {bins.bin_min(fft)} = {bins.bin_max(fft)}"
            },
        ),
    ]
    flags = [name for check in quality_checks for name in check.names]
    return (
        add_bin_features(records, *quality_checks)
        .groupBy("msg_id", "device", *flags)
        .agg(count("*").alias("copies"))
        .groupBy("device")
        .agg(
            count("*").alias("records"),
            F.sum(col("copies") - 1).alias("resent"),
            *(count_if(flag).alias(flag) for flag in flags),
        )
    )


def filter_wet_records(records: DataFrame) -> DataFrame:
    """Select `msg_id`, key and `energy` for non-null keys with energy > 0. Supports streaming."""
    valid_df = drop_null_keys(records, READING_KEY)
    energy_df = add_bin_features(valid_df, acoustics.drop_energy("energy"))
    return energy_df.select("msg_id", *READING_KEY, "energy").where("energy > 0")


def aggregate_rain_intervals(
    wet_records: DataFrame, gap: timedelta = EVENT_GAP
) -> DataFrame:
    """Pre-aggregate deduplicated `filter_wet_records` output into one interval per device and bucket.

    Time buckets are `gap` long, so a device's records in one bucket always belong to the same event.
    """
    return (
        wet_records.groupBy("device", time_bucket_index("time", gap).alias("slot"))
        .agg(
            F.min("time").alias("started"),
            F.max("time").alias("ended"),
            count("*").alias("records"),
            F.sum("energy").alias("energy"),
            F.max("energy").alias("peak_energy"),
        )
        .drop("slot")
    )


def merge_rain_intervals(intervals: DataFrame, gap: timedelta = EVENT_GAP) -> DataFrame:
    """Merge rain intervals or existing events that overlap or are at most `gap` apart.

    A device has at most one interval per time bucket, so the time span bounds its partition size.
    """
    window = Window.partitionBy("device").orderBy("started", "ended")
    previous_max_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", col("started") > shift_time(previous_max_end, gap)
        )
        .withColumn("event", count_if("opens").over(window))
        .groupBy("device", "event")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("records").alias("records"),
            F.sum("energy").alias("energy"),
            F.max("peak_energy").alias("peak_energy"),
        )
        .drop("event")
    )


def sessionize_rain_events(records: DataFrame, gap: timedelta = EVENT_GAP) -> DataFrame:
    """Sessionize each device's wet records into events separated by more than `gap` of inactivity."""
    return merge_rain_intervals(
        aggregate_rain_intervals(filter_wet_records(records).distinct(), gap), gap
    )
