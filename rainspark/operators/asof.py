"""Backward as-of joins: match each row to the latest row of another table at or before its time."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from rainspark.functions.clock import to_micros, time_ranges_predicate, shift_time
from rainspark.functions.values import quoted
from rainspark.operators.joins import drop_null_keys
from rainspark.operators.layout import union_by_name
from rainspark.operators.ranges import (
    RANGE_ID_COLUMN,
    RangeBoundaries,
    compute_range_boundaries,
)
from rainspark.schemas import require_columns

DEFAULT_TOLERANCE = timedelta(minutes=5)

_IS_LEFT_COLUMN = "_is_left"
_SALT_COLUMN = "_salt"


def add_asof_matches(
    left: DataFrame,
    right_dfs: Mapping[str, DataFrame],
    by: Sequence[str] = ("device",),
    on: str = "time",
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Add one struct column per right table, holding the left row's as-of match or null.

    The match is the right row with the same `by` keys and the latest `on` value in the inclusive
    interval `[on - tolerance, on]` of the left row. Ties are broken by the greatest values,
    compared in column order with nulls lowest. A null in `by` or `on` never matches.

    All tables are unioned into one timeline, then scanned and shuffled once, so the cost is linear
    regardless of feed density. The sort key is salted with the input partition ID, which splits
    even a single hot timestamp. The salt blocks predicate pushdown, so filter the inputs rather
    than the result.
    """
    if tolerance < timedelta(0):
        raise ValueError("the tolerance of an as-of join cannot be negative")
    for df in (left, *right_dfs.values()):
        require_columns(df, [*by, on], "an as-of join")
    candidates = union_by_name(
        _to_candidate_structs(right, name, by, on) for name, right in right_dfs.items()
    )
    timeline = union_by_name([left.withColumn(_IS_LEFT_COLUMN, lit(True)), candidates])
    timeline = timeline.withColumn(_SALT_COLUMN, spark_partition_id())

    ranges = compute_range_boundaries(timeline, by, [on, _IS_LEFT_COLUMN, _SALT_COLUMN])
    timeline = timeline.withColumn(
        RANGE_ID_COLUMN, ranges.index(on, _IS_LEFT_COLUMN, _SALT_COLUMN)
    )
    if ranges.cut_count:
        # Replicate a candidate into the next range if its tolerance spans exactly one boundary.
        first_range, last_range = _candidate_range_bounds(ranges, on, tolerance)
        timeline = timeline.withColumn("_last", when(~col(_IS_LEFT_COLUMN), last_range))
        spans_one_boundary = (col(RANGE_ID_COLUMN) < col("_last")) & (
            first_range + 1 == col("_last")
        )
        range_ids = when(spans_one_boundary, array(RANGE_ID_COLUMN, "_last")).otherwise(
            array(RANGE_ID_COLUMN)
        )
        timeline = timeline.withColumn(RANGE_ID_COLUMN, explode(range_ids)).drop(
            "_last"
        )
    if (
        dense_predicate := _dense_boundary_predicate(ranges, on, tolerance)
    ) is not None:
        carried_df = _carry_forward_candidates(
            candidates.where(dense_predicate), list(right_dfs), ranges, on, tolerance
        )
        timeline = union_by_name([timeline, carried_df])

    running_window = (
        Window.partitionBy(*by, RANGE_ID_COLUMN)
        .orderBy(on, _IS_LEFT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    min_match_time = shift_time(on, -tolerance)
    return (
        timeline.withColumns(
            {name: F.max(name).over(running_window) for name in right_dfs}
        )
        .where(_IS_LEFT_COLUMN)
        .select(
            *map(quoted, left.columns),
            *(
                when(col(name)[on] >= min_match_time, col(name)).alias(name)
                for name in right_dfs
            ),
        )
    )


def _to_candidate_structs(
    right: DataFrame, name: str, by: Sequence[str], on: str
) -> DataFrame:
    """Wrap each row in a struct whose ordering makes the best match the maximum."""
    value_columns = [
        quoted(column) for column in right.columns if column not in (*by, on)
    ]
    return drop_null_keys(right, [*by, on]).select(
        *by,
        on,
        lit(False).alias(_IS_LEFT_COLUMN),
        struct(on, *value_columns).alias(name),
    )


def _candidate_range_bounds(
    ranges: RangeBoundaries, on: str, tolerance: timedelta
) -> tuple[Column, Column]:
    """Return the first and last range IDs of the time interval in which a candidate can match."""
    lowest_salt = lit(-1)
    highest_salt = lit(None).cast("int")
    first_range = ranges.index(on, lit(False), lowest_salt)
    return first_range, ranges.index(shift_time(on, tolerance), lit(True), highest_salt)


def _dense_boundary_predicate(
    ranges: RangeBoundaries, on: str, tolerance: timedelta
) -> Column | None:
    """Return a pushdown predicate covering all candidates that span multiple boundaries, or None."""
    boundaries = [
        (
            series_key,
            np.datetime64(time.removesuffix("Z"), "us").astype(np.int64).item(),
        )
        for series_key, (time, *_) in ranges.cut_keys
        if time is not None and None not in series_key
    ]
    tolerance_micros = to_micros(tolerance)
    dense_boundaries = {
        (series_key, micros)
        for (series_key, micros), (next_series_key, next_micros) in pairwise(boundaries)
        if series_key == next_series_key and next_micros - micros <= tolerance_micros
    }
    if not dense_boundaries:
        return None
    condition = time_ranges_predicate(
        on, ((micros - tolerance_micros, micros) for _, micros in dense_boundaries)
    )
    for i, name in enumerate(ranges.by):
        condition &= col(name).isin(
            {series_key[i] for series_key, _ in dense_boundaries}
        )
    return condition


def _carry_forward_candidates(
    candidates: DataFrame,
    match_columns: Sequence[str],
    ranges: RangeBoundaries,
    on: str,
    tolerance: timedelta,
) -> DataFrame:
    """Carry only the best candidates into each range, to avoid row explosion on dense data.

    Only candidates within the tolerance of a boundary are considered. Each source range's best
    candidates are forwarded to the later ranges within their tolerance, until the next source
    range supersedes them. The output rows have no `on` column, so they sort first in the timeline.
    """
    first_range, last_range = _candidate_range_bounds(ranges, on, tolerance)
    window = Window.partitionBy(*ranges.by).orderBy("_first")
    target_range_id = explode(sequence(col("_first") + 1, col("_last"))).alias(
        RANGE_ID_COLUMN
    )
    return (
        candidates.withColumns({"_first": first_range, "_last": last_range})
        .where("_first < _last")
        .groupBy(*ranges.by, "_first")
        .agg(*(F.max(name).alias(name) for name in (*match_columns, "_last")))
        .withColumns({name: F.max(name).over(window) for name in match_columns})
        .withColumn("_last", least("_last", lead("_first").over(window)))
        .select(
            *ranges.by,
            *match_columns,
            lit(False).alias(_IS_LEFT_COLUMN),
            target_range_id,
        )
    )


def asof_join(
    left: DataFrame,
    *right_dfs: DataFrame,
    by: Sequence[str] = ("device",),
    on: str = "time",
    tolerance: timedelta = DEFAULT_TOLERANCE,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Append the columns of each left row's match in every right table, or nulls if unmatched.

    Matches are chosen as in `add_asof_matches`, always relative to the left row's time. Tables
    are appended in order; on a column name collision, both columns get their suffix.
    """
    right_by_alias = {f"_match_{i}": right for i, right in enumerate(right_dfs)}
    outputs = [(name, col(quoted(name))) for name in left.columns]
    for alias, right in right_by_alias.items():
        value_columns = [name for name in right.columns if name not in (*by, on)]
        collisions = {name for name, _ in outputs}.intersection(value_columns)
        outputs = [
            (name + suffixes[0] if name in collisions else name, v)
            for name, v in outputs
        ]
        outputs += [
            (n + suffixes[1] if n in collisions else n, col(alias)[n])
            for n in value_columns
        ]
    matched_df = add_asof_matches(left, right_by_alias, by, on, tolerance)
    return matched_df.select(*(value.alias(name) for name, value in outputs))
