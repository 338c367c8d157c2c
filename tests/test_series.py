"""Test range-partitioned time series operators against Python references on small, skewed data."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rainspark.operators import ranges
from rainspark.operators.asof import asof_join
from rainspark.operators.trends import add_rolling_slopes
from rainspark.operators.windows import add_running_aggregates
from rainspark.session import create_local_dataframe
from tests.support import INF, NAN, at, records, values

SERIES_SCHEMA = "id bigint, device string, time timestamp, value double"
DEVICES = ("hot", "hot", "hot", "hot", "Hot", "calm", "", None)


@pytest.fixture(
    scope="module", params=[1, 16], ids=["one row per range", "usual ranges"]
)
def range_size(request):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ranges, "SAMPLES_PER_RANGE", request.param)
        patch.setattr(ranges, "RANGES_PER_CORE", 1000)
        yield


def generate_skewed_rows(seed, count=400):
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(DEVICES),
            rng.choice(
                (None, at(20), at(20), at(rng.randrange(90)), at(days=rng.randrange(9)))
            ),
            rng.choice((None, NAN, INF, *(float(rng.randrange(50)) for _ in range(6)))),
        )
        for row_id in rng.sample(range(count), count)
    ]


def group_into_series(rows, keyed):
    ordered = sorted(rows, key=lambda row: (row[2] is None, row[2] or at(), row[0]))
    devices = {row[1] for row in rows}
    return (
        [[row for row in ordered if row[1] == d] for d in devices]
        if keyed
        else [ordered]
    )


def find_asof_match(row, candidates, keyed, tolerance):
    _, device, time, _ = row
    if time is None or (keyed and device is None):
        return None
    matches = [
        (right_time, right_id)
        for right_id, right_device, right_time, _ in candidates
        if right_time and time - tolerance <= right_time <= time
        if not keyed or right_device == device
    ]
    return max(matches)[1] if matches else None


def check_asof_join(spark, left, right, keyed, tolerance):
    dfs = (
        create_local_dataframe(spark, rows, SERIES_SCHEMA).repartition(3, "value")
        for rows in (left, right)
    )
    joined = asof_join(*dfs, by=["device"] if keyed else [], tolerance=tolerance)
    assert Counter((row["id_x"], row["id_y"]) for row in records(joined)) == Counter(
        (row[0], find_asof_match(row, right, keyed, tolerance)) for row in left
    )


@pytest.mark.parametrize("keyed", [True, False])
def test_asof_join_matches_brute_force_reference(spark, range_size, keyed):
    left = generate_skewed_rows(1)
    right = generate_skewed_rows(2, count=120)
    check_asof_join(
        spark, left + left[:40], right + right[:40], keyed, timedelta(minutes=5)
    )


small_feeds = st.lists(
    st.tuples(
        st.integers(0, 30),
        st.sampled_from(DEVICES),
        st.none() | st.integers(0, 12).map(at),
        st.sampled_from([0.0, 1.0, 2.0]),
    ),
    max_size=30,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(small_feeds, small_feeds, st.booleans(), st.integers(0, 6))
def test_asof_join_on_arbitrary_small_feeds(
    spark, range_size, left, right, keyed, minutes
):
    check_asof_join(spark, left, right, keyed, timedelta(minutes=minutes))


def test_asof_join_has_inclusive_bounds_and_keeps_nulls_from_matched_row(spark):
    times = (at(0), at(3), at(5), at(10), at(10, seconds=0.000001))
    left = create_local_dataframe(
        spark, [(i, "a", time, 0.0) for i, time in enumerate(times)], SERIES_SCHEMA
    )
    right = create_local_dataframe(
        spark, [(1, "a", at(2), 7.0), (2, "a", at(5), None)], SERIES_SCHEMA
    )
    matches = [
        (row["id_y"], row["value_y"]) for row in records(asof_join(left, right), "id_x")
    ]
    assert matches == [(None, None), (1, 7.0), (2, None), (2, None), (None, None)]
    with pytest.raises(ValueError, match="lacks: time"):
        asof_join(left, right.drop("time"))


def fit_slope(window_values):
    points = [
        (x, y) for x, y in enumerate(window_values) if y is not None and np.isfinite(y)
    ]
    return np.polyfit(*zip(*points, strict=True), 1)[0] if len(points) > 1 else None


@pytest.mark.parametrize(("keyed", "span"), [(True, 4), (False, 4), (True, 7)])
def test_rolling_slopes_match_least_squares_fit(spark, range_size, keyed, span):
    rows = generate_skewed_rows(3)
    expected = {
        row[0]: fit_slope([r[3] for r in series[max(0, i + 1 - span) : i + 1]])
        for series in group_into_series(rows, keyed)
        for i, row in enumerate(series)
    } | {row[0]: None for row in rows if keyed and row[1] is None}
    partition_cols = ["device"] if keyed else []
    df = create_local_dataframe(spark, rows, SERIES_SCHEMA)
    slopes_df = add_rolling_slopes(df, ["value"], partition_cols, ["time", "id"], span)
    actual = records(slopes_df)
    assert len(actual) == len(rows)
    assert {row["id"]: row["value_roc"] for row in actual} == pytest.approx(
        expected, abs=1e-9
    )


def test_nulls_occupy_window_positions_and_constant_series_has_zero_slope(spark):
    def compute_slopes(*series):
        df = create_local_dataframe(
            spark, [(i, "a", at(i * i), y) for i, y in enumerate(series)], SERIES_SCHEMA
        )
        return values(add_rolling_slopes(df, ["value"]), "value_roc", "id")

    assert compute_slopes(1.0, 3.0, None, 10.0, None, None, None, 4.0) == pytest.approx(
        [None, 2, 2, 3.071429, 3.5, None, None, None]
    )
    assert compute_slopes(*[1013.27] * 5) == [None, 0, 0, 0, 0]


@pytest.mark.parametrize("keyed", [True, False])
def test_running_sums_accumulate_across_range_partitions(spark, range_size, keyed):
    rows = generate_skewed_rows(4)
    df = create_local_dataframe(spark, rows, SERIES_SCHEMA).withColumn(
        "amount", col("id") % 7
    )
    partition_cols = ["device"] if keyed else []
    totals_df = add_running_aggregates(
        df, F.sum, {"total": "amount"}, partition_cols, ["time", "id"]
    )
    assert sorted((row["id"], row["total"]) for row in records(totals_df)) == sorted(
        (row[0], total)
        for series in group_into_series(rows, keyed)
        for row, total in zip(
            series, accumulate(row[0] % 7 for row in series), strict=True
        )
    )


def test_range_size_is_bounded_when_half_the_rows_share_a_timestamp(spark):
    num_rows = 200_000
    df = spark.range(num_rows).selectExpr(
        "id",
        "if(id % 2 = 0, 'hot', string(id % 1001)) as device",
        "timestamp_seconds(if(id % 2 = 0, 0, id)) as time",
    )
    range_index = ranges.compute_range_boundaries(df, ["device"], ["time", "id"]).index(
        "time", "id"
    )
    max_range_size = (
        df.groupBy("device", range_index).count().agg(F.max("count")).first()[0]
    )
    assert max_range_size < num_rows / 8
