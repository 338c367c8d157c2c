"""Align the three telemetry feeds, whose clocks and sampling rates differ, into observations."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, isnotnull

from rainspark.functions.clock import Period, seconds_between, utc_day
from rainspark.operators.asof import DEFAULT_TOLERANCE, asof_join, add_asof_matches
from rainspark.operators.joins import drop_null_keys
from rainspark.operators.layout import fill_missing_bins, nan_to_null, pack_bins
from rainspark.schemas import READING_KEY

_LEADING_COLUMNS = (
    "msg_id",
    "dsd_msg_id",
    "internal_msg_id",
    "device_x",
    "device_y",
    "time",
    "device",
)


def merge_feeds(
    calibrated: DataFrame,
    dsd_raw: DataFrame,
    internal: DataFrame,
    by: Sequence[str] = ("device",),
    tolerance: timedelta = DEFAULT_TOLERANCE,
    devices: Sequence[str] | None = None,
    period: Period | None = None,
) -> DataFrame:
    """As-of join each weather reading to the latest acoustic record and internal humidity.

    Returns one row per calibrated row, with packed bins and NaN replaced by null. Timestamp ties
    are broken by the greatest `msg_id`, or by the greatest values if the feed has no IDs. If `by`
    is empty, each feed is treated as a single series. A non-key column present in all three feeds
    appears three times in the output, e.g. `device_x`, `device_y` and `device`.

    `devices` and `period` filter the inputs and are pushed down to the scans. Records up to
    `tolerance` before the period can still match its first readings.
    """
    if devices is not None:
        device_filter = col("device").isin(list(devices))
        calibrated, dsd_raw, internal = (
            f.where(device_filter) for f in (calibrated, dsd_raw, internal)
        )
    if period is not None:
        lookback_filter = Period(period.start - tolerance, period.end).contains()
        calibrated = calibrated.where(period.contains())
        dsd_raw, internal = dsd_raw.where(lookback_filter), internal.where(
            lookback_filter
        )

    def move_msg_id_first(feed: DataFrame, alias: str) -> DataFrame:
        if "msg_id" not in feed.columns:
            return feed
        return feed.selectExpr(f"msg_id as {alias}", "* except (msg_id)")

    merged_df = asof_join(
        nan_to_null(calibrated),
        move_msg_id_first(pack_bins(dsd_raw), "dsd_msg_id"),
        move_msg_id_first(nan_to_null(internal), "internal_msg_id"),
        by=by,
        tolerance=tolerance,
    )
    leading_columns = [name for name in _LEADING_COLUMNS if name in merged_df.columns]
    return fill_missing_bins(merged_df).select(
        *dict.fromkeys([*leading_columns, *merged_df.columns])
    )


def compute_merge_coverage(
    calibrated: DataFrame,
    dsd_raw: DataFrame,
    internal: DataFrame,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return each feed's match count and mean lag over distinct readings, per device and day."""
    readings = drop_null_keys(calibrated, READING_KEY).select("msg_id", *READING_KEY)
    feeds = {
        "dsd": dsd_raw.select(*READING_KEY),
        "internal": internal.select(*READING_KEY),
    }
    return (
        add_asof_matches(readings, feeds, tolerance=tolerance)
        .distinct()
        .groupBy("device", utc_day().alias("day"))
        .agg(
            count("*").alias("readings"),
            *(count(feed).alias(f"with_{feed}") for feed in feeds),
            count_if(isnotnull("dsd") & isnotnull("internal")).alias("with_both"),
            *(
                avg(seconds_between(f"{f}.time", "time")).alias(f"mean_{f}_lag")
                for f in feeds
            ),
        )
    )
