"""Ordered window operators that stay parallel when the data is skewed towards one series.

Both operators run a regular window over each range of a series (see `ranges`). State from earlier
ranges is carried over in a few overlap rows, which are dropped afterwards. If `by` is empty, the
whole table is one series. `order` sorts ascending with nulls last, and should be unique within a
series.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    explode,
    lit,
    row_number,
    sequence,
)

from rainspark.operators.layout import union_by_name
from rainspark.operators.ranges import RANGE_ID_COLUMN, compute_range_boundaries

_OVERLAP_COLUMN = "_borrowed"


def _add_overlap_rows(df: DataFrame, overlap_df: DataFrame) -> DataFrame:
    return union_by_name([df, overlap_df.withColumn(_OVERLAP_COLUMN, lit(True))])


def _drop_overlap_rows(df: DataFrame) -> DataFrame:
    return df.where(~col(_OVERLAP_COLUMN)).drop(RANGE_ID_COLUMN, _OVERLAP_COLUMN)


def add_trailing_values(
    df: DataFrame,
    outputs: Mapping[str, str],
    window_size: int,
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add arrays of a column's last `window_size` values, ending with the current row.

    `outputs` maps each output column to its source column. Positions before the start of the
    series are null.
    """
    ranges = compute_range_boundaries(df, by, order)
    ranged_df = df.withColumns(
        {RANGE_ID_COLUMN: ranges.index(*order), _OVERLAP_COLUMN: lit(False)}
    )
    range_window = Window.partitionBy(*by, RANGE_ID_COLUMN)
    if ranges.cut_count and window_size > 1:
        # Ranges are never empty, so a row affects at most the next `window_size - 1` ranges.
        next_range_ids = explode(
            sequence(col(RANGE_ID_COLUMN) + 1, col(RANGE_ID_COLUMN) + (window_size - 1))
        )
        reverse_row_number = row_number().over(
            range_window.orderBy(*map(desc_nulls_first, order))
        )
        tail_df = (
            ranged_df.where(ranges.series_continues_after(col(RANGE_ID_COLUMN)))
            .select(*dict.fromkeys([*by, *order, *outputs.values()]), RANGE_ID_COLUMN)
            .withColumn("_from_end", reverse_row_number)
            .where(col("_from_end") < window_size)
            .drop("_from_end")
        )
        ranged_df = _add_overlap_rows(
            ranged_df, tail_df.withColumn(RANGE_ID_COLUMN, next_range_ids)
        )

    window = range_window.orderBy(*map(asc_nulls_last, order))
    trailing_arrays = {
        name: array(
            *(F.lag(source, lag).over(window) for lag in range(window_size - 1, 0, -1)),
            source
        )
        for name, source in outputs.items()
    }
    return _drop_overlap_rows(ranged_df.withColumns(trailing_arrays))


def add_running_aggregates(
    df: DataFrame,
    aggregate: Callable[[str], Column],
    outputs: Mapping[str, str],
    by: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add running aggregates from the start of the series through the current row.

    `outputs` maps each output column to its source column, which must not be in `by` or `order`.
    `aggregate` must be able to merge its own partial results, like `F.sum`, `F.min` and `F.max`.
    """
    ranges = compute_range_boundaries(df, by, order)
    ranged_df = df.withColumns(
        {RANGE_ID_COLUMN: ranges.index(*order), _OVERLAP_COLUMN: lit(False)}
    )
    if ranges.cut_count:
        sources = list(dict.fromkeys(outputs.values()))
        series_window = Window.partitionBy(*by).orderBy(RANGE_ID_COLUMN)
        totals_df = (
            ranged_df.where(ranges.series_continues_after(col(RANGE_ID_COLUMN)))
            .groupBy(*by, RANGE_ID_COLUMN)
            .agg(*(aggregate(source).alias(source) for source in sources))
            .withColumns(
                {source: aggregate(source).over(series_window) for source in sources}
            )
        )
        ranged_df = _add_overlap_rows(
            ranged_df, totals_df.withColumn(RANGE_ID_COLUMN, col(RANGE_ID_COLUMN) + 1)
        )

    running_window = (
        Window.partitionBy(*by, RANGE_ID_COLUMN)
        .orderBy(desc(_OVERLAP_COLUMN), *map(asc_nulls_last, order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_aggs = {
        name: aggregate(source).over(running_window) for name, source in outputs.items()
    }
    return _drop_overlap_rows(ranged_df.withColumns(running_aggs))
