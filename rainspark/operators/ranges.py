"""Range-partition long ordered series into ranges of similar size.

A window partitioned by `device` sends all of a device's rows to one task, and fixed time buckets
only move the skew to the largest bucket. Instead, series are split at quantiles of a small sample
and windows are partitioned by `(device, range)`. Sampling affects only partitioning, never results.
"""

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    isnull,
    lit,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from rainspark.functions.clock import PRECISE_TIMESTAMP_OPTIONS
from rainspark.functions.values import ColumnOrName, column

RANGE_ID_COLUMN = "_range"

MAX_RANGES = 32_768
TARGET_ROWS_PER_RANGE = 1_000_000
RANGES_PER_CORE = 4
SAMPLES_PER_RANGE = 16


def _sort_key(by: Sequence[str], order: Sequence[ColumnOrName]) -> Column:
    """Build a struct that sorts by the series columns, then by `order` with nulls last.

    The struct is flat because Spark compares nested structs far more slowly.
    """
    parts = [
        *by,
        *(part for order_col in order for part in (isnull(order_col), order_col)),
    ]
    return struct(*(column(part).alias(f"_{i}") for i, part in enumerate(parts)))


def _extract_series_columns(key: Column, by: Sequence[str]) -> list[Column]:
    return [key[f"_{i}"] for i in range(len(by))]


def _parse_key_values(
    key_json: str, num_series_cols: int, num_order_cols: int
) -> tuple[tuple, tuple]:
    fields = json.loads(key_json)
    parts = tuple(
        fields.get(f"_{i}") for i in range(num_series_cols + 2 * num_order_cols)
    )
    return parts[:num_series_cols], parts[num_series_cols + 1 :: 2]


def _series_hash(series_cols: Sequence[ColumnOrName]) -> Column:
    return xxhash64(lit(0), *series_cols)


@dataclass(frozen=True)
class RangeBoundaries:
    """Boundaries of consecutive sort-key ranges. `cuts[i]` is the exclusive upper bound of range `i`.

    Ranges are zero-indexed. Every boundary is the key of an existing row, so a range that starts
    at a boundary is never empty. `cut_keys` holds each boundary's series and order values as
    parsed from JSON, so timestamps are ISO 8601 strings.
    """

    by: Sequence[str]
    cuts: Column
    cut_keys: Sequence[tuple[tuple, tuple]]
    is_split: Column
    key_type: str

    @property
    def cut_count(self) -> int:
        """The number of range boundaries."""
        return len(self.cut_keys)

    def index(self, *order: ColumnOrName) -> Column:
        """Find the range index for the given order values by binary search. Unsplit series get 0."""
        if not self.cut_count:
            return lit(0)
        strides = [2**bit for bit in reversed(range(self.cut_count.bit_length()))]

        def binary_search(key: Column) -> Column:
            def advance(position: Column, stride: Column) -> Column:
                can_advance = try_element_at(self.cuts, position + stride) <= key
                return when(can_advance, position + stride).otherwise(position)

            return aggregate(lit(strides), lit(0), advance)

        key = _sort_key(self.by, order).cast(self.key_type)
        return when(self.is_split, transform(array(key), binary_search)[0]).otherwise(0)

    def series_continues_after(self, range_index: Column) -> Column:
        """Return whether the row's series continues past the given range."""
        continues = self.is_split & (range_index < self.cut_count)
        for name, boundary_value in zip(
            self.by,
            _extract_series_columns(get(self.cuts, range_index), self.by),
            strict=True,
        ):
            continues &= boundary_value.eqNullSafe(col(name))
        return continues


def compute_range_boundaries(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> RangeBoundaries:
    """Compute range boundaries for the series keyed by `by`, in ascending `order` with nulls last.

    Runs two jobs that read only these columns, and collects about `SAMPLES_PER_RANGE` keys for
    each of at most `MAX_RANGES` ranges. Series too short to cause skew are not split.
    """
    keys = df.select(_sort_key(by, order).alias("key"))
    row_count = keys.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    target_ranges = min(
        MAX_RANGES, max(RANGES_PER_CORE * num_cores, row_count // TARGET_ROWS_PER_RANGE)
    )
    sample = (
        keys.sample(
            fraction=min(1.0, target_ranges * SAMPLES_PER_RANGE / max(row_count, 1)),
            seed=0,
        )
        .repartition(1)
        .sortWithinPartitions("key")
        .select(
            to_json("key", PRECISE_TIMESTAMP_OPTIONS),
            _series_hash(_extract_series_columns(col("key"), by)),
        )
        .collect()
    )
    quantiles = sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    split_hashes = {
        series_hash
        for series_hash, count in Counter(row[1] for row in quantiles).items()
        if count > 1
    }
    boundaries = dict.fromkeys(
        key for key, series_hash in quantiles if series_hash in split_hashes
    )
    key_type = keys.schema["key"].dataType.simpleString()
    return RangeBoundaries(
        by=by,
        cuts=from_json(
            lit(f"[{','.join(boundaries)}]"),
            f"array<{key_type}>",
            PRECISE_TIMESTAMP_OPTIONS,
        ),
        cut_keys=[_parse_key_values(key, len(by), len(order)) for key in boundaries],
        is_split=_series_hash(by).isin(split_hashes),
        key_type=key_type,
    )
