"""Estimate the clock offsets between a device's feeds and suggest an as-of join tolerance."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    timestamp_micros,
    unix_micros,
)

from rainspark.operators.asof import DEFAULT_TOLERANCE, add_asof_matches
from rainspark.operators.joins import lookup_join, drop_null_keys
from rainspark.operators.quantiles import distribution, median, quantile
from rainspark.schemas import READING_KEY
from rainspark.session import stage_as_parquet

# Percentage of matched readings that would still match under the suggested tolerance.
COVERAGE_PERCENTILE = 95
_GROUP_KEY = ["device", "feed"]


def compute_clock_offsets(
    calibrated: DataFrame,
    feeds: Mapping[str, DataFrame],
    max_offset: timedelta = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compute offset statistics per device and feed, relative to the distinct reading times.

    A reading is `paired` with the nearest feed timestamp within `max_offset`, preferring the
    earlier on a tie. Returns the median and the median absolute deviation of these offsets.
    A reading is `matched` if a feed timestamp is at most `max_offset` before it;
    `tolerance_seconds` is the `COVERAGE_PERCENTILE` percentile of those lags.
    """
    reading_offsets = stage_as_parquet(
        _compute_reading_offsets(calibrated, feeds, max_offset), "clock-gaps"
    )
    counts = reading_offsets.groupBy(*_GROUP_KEY).agg(
        count("*").alias("readings"),
        count("offset").alias("paired"),
        count("lag").alias("matched"),
    )
    histograms = distribution(
        reading_offsets.unpivot(_GROUP_KEY, ["offset", "lag"], "kind", "value"),
        [*_GROUP_KEY, "kind"],
    )
    offsets, lags = (
        histograms.where(col("kind") == kind) for kind in ("offset", "lag")
    )
    medians = offsets.groupBy(*_GROUP_KEY).agg(median().alias("centre"))
    deviations = lookup_join(offsets, medians, _GROUP_KEY).withColumn(
        "value", expr("abs(value - centre)")
    )
    grouped_deviations = distribution(
        deviations, _GROUP_KEY, weight=col("count")
    ).groupBy(*_GROUP_KEY)
    return (
        counts.join(medians, _GROUP_KEY, "left")
        .join(grouped_deviations.agg(median().alias("spread")), _GROUP_KEY, "left")
        .join(
            lags.groupBy(*_GROUP_KEY).agg(
                quantile(COVERAGE_PERCENTILE).alias("tolerance")
            ),
            _GROUP_KEY,
            "left",
        )
        .selectExpr(
            *_GROUP_KEY,
            "readings",
            "paired",
            "centre / 1e6 as offset_seconds",
            "spread / 1e6 as spread_seconds",
            "matched",
            "tolerance / 1e6 as tolerance_seconds",
        )
    )


def _compute_reading_offsets(
    calibrated: DataFrame, feeds: Mapping[str, DataFrame], max_offset: timedelta
) -> DataFrame:
    """Return each distinct reading's `lag` and `offset` to each feed, in microseconds."""

    def add_lags(readings: DataFrame, right_dfs: Mapping[str, DataFrame]) -> DataFrame:
        lag_exprs = {
            name: unix_micros("time") - unix_micros(f"{name}.time")
            for name in right_dfs
        }
        return add_asof_matches(readings, right_dfs, tolerance=max_offset).withColumns(
            lag_exprs
        )

    def negate_timestamps(df: DataFrame) -> DataFrame:
        return df.withColumn("time", timestamp_micros(-unix_micros("time")))

    feed_keys = {name: feed.select(*READING_KEY) for name, feed in feeds.items()}
    readings = drop_null_keys(calibrated, READING_KEY).select(*READING_KEY)
    lags_df = add_lags(
        readings, {f"lag_{name}": feed for name, feed in feed_keys.items()}
    )
    # A backward as-of join on negated timestamps is equivalent to a forward as-of join.
    negated_feeds = {
        f"lead_{name}": negate_timestamps(feed) for name, feed in feed_keys.items()
    }
    lag_lead_df = add_lags(
        negate_timestamps(stage_as_parquet(lags_df.distinct(), "lags")), negated_feeds
    )
    feed_structs = (
        expr(f"struct('{n}' as feed, lag_{n} as lag, lead_{n} as lead)") for n in feeds
    )
    return lag_lead_df.select("device", inline(array(*feed_structs))).selectExpr(
        *_GROUP_KEY, "lag", "if(lead < lag or lag is null, lead, -lag) as offset"
    )
