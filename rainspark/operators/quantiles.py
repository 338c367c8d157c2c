"""Exact quantiles per group, computed from cumulative counts of distinct values.

Spark's `percentile` collects all of a group's values in one task. Here, values are counted first
and large groups are then range-partitioned like any other long series.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from rainspark.operators.joins import lookup_join
from rainspark.operators.windows import add_running_aggregates
from rainspark.session import stage_as_parquet


def distribution(
    df: DataFrame, by: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Build a frequency table with one row per group and distinct non-null `value`, staged as Parquet.

    `count` is the number of rows with that value, `through` the inclusive cumulative count, and
    `total` the group's row count. If `weight` is given, each row counts as `weight` rows.
    """
    count_expr = count("*") if weight is None else F.sum(weight)
    counts = (
        df.where(isnotnull("value"))
        .groupBy(*by, "value")
        .agg(count_expr.alias("count"))
    )
    counts = stage_as_parquet(counts, "value-counts")
    totals = counts.groupBy(*by).agg(F.sum("count").alias("total"))
    cumulative = add_running_aggregates(
        counts, F.sum, {"through": "count"}, by, ["value"]
    )
    return stage_as_parquet(
        lookup_join(cumulative, totals, by, "inner", match_nulls=True), "distribution"
    )


def quantile(percent: int) -> Column:
    """Aggregate a `distribution` to the smallest value whose cumulative percentage reaches `percent`."""
    return F.min(when(100 * col("through") >= percent * col("total"), col("value")))


def median() -> Column:
    """Aggregate a `distribution` to its median, averaging the two middle values for even counts."""
    upper_median = F.min(when(2 * col("through") > col("total"), col("value")))
    return quantile(50) / 2 + upper_median / 2
