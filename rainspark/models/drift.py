"""Measure feature drift between new model inputs and the training baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest

from rainspark.functions.values import device_type
from rainspark.operators.joins import lookup_join
from rainspark.operators.quantiles import distribution, median

# Round so that values differing only by floating-point summation order compare equal.
_DECIMALS = 6


def compute_input_drift(
    baseline_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compare each feature in `new_df`, per device type, with the entire baseline.

    Returns row counts and medians for both datasets, the exact Kolmogorov-Smirnov `distance`, and
    the number of new values outside the baseline range. Comparisons are null without a baseline.
    """

    def unpivot_features(df: DataFrame) -> DataFrame:
        rounded = (
            F.round(col(name).cast("double"), _DECIMALS).alias(name)
            for name in features
        )
        features_df = df.select(device_type().alias("device_type"), *rounded)
        return features_df.unpivot("device_type", list(features), "feature", "value")

    new_dist_df = distribution(unpivot_features(new_df), ["device_type", "feature"])
    # Union in the new values with zero weight to get the baseline's cumulative count at each one.
    weighted_df = unpivot_features(baseline_df).selectExpr(
        "feature", "value", "1L as weight"
    )
    combined_df = weighted_df.union(new_dist_df.selectExpr("feature", "value", "0L"))
    baseline_dist_df = distribution(combined_df, ["feature"], weight=col("weight"))
    count_exprs = (
        "through - count as old_below",
        "through as old_through",
        "total as rows",
    )
    baseline_counts_df = baseline_dist_df.selectExpr("feature", "value", *count_exprs)

    # The new data's CDF is constant between its values, so the gap peaks at or just below a value.
    gap_at = expr("abs(through / total - try_divide(old_through, rows))")
    gap_below = expr("abs((through - count) / total - try_divide(old_below, rows))")
    out_of_range = expr(
        "if(rows = 0, null, if(old_through = 0 or old_below = rows, count, 0))"
    )
    drift_df = (
        lookup_join(new_dist_df, baseline_counts_df, ["feature", "value"], "inner")
        .groupBy("device_type", "feature")
        .agg(
            F.max("rows").alias("baseline_rows"),
            F.max("total").alias("new_rows"),
            median().alias("new_median"),
            F.max(greatest(gap_at, gap_below)).alias("distance"),
            F.sum(out_of_range).alias("outside_rows"),
        )
    )
    medians_df = baseline_dist_df.groupBy("feature").agg(
        median().alias("baseline_median")
    )
    leading_cols = [
        "device_type",
        "feature",
        "baseline_rows",
        "new_rows",
        "baseline_median",
    ]
    return drift_df.join(medians_df, "feature").select(
        *leading_cols, *drift_df.columns[4:]
    )
