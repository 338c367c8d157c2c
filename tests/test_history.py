"""Tests for observation cleaning and the append and upsert history stores."""

import pytest

from rainspark.operators.cleaning import clean_observations, drop_missing_spectrum
from rainspark.plans.history import UpsertHistoryStore, HistoryStore
from tests.support import INF, NAN, assert_same_rows, at, records, table, values


def history(spark, *rows):
    return table(
        spark, "merged_history", *({"row_id": i, **row} for i, row in enumerate(rows))
    )


def batch(spark, *rows):
    """Build a merged batch DataFrame from `(msg_id, device, time, tair)` tuples."""
    row_dicts = (
        dict(zip(("row_id", "device", "time", "tair"), row, strict=True))
        for row in rows
    )
    return table(spark, "merged_history", *row_dicts).withColumnRenamed(
        "row_id", "msg_id"
    )


def test_drop_missing_spectrum_all_and_any_modes(spark):
    complete_row = {"fft1": 1.0, "fft2": 2.0, "fft3": INF}
    df = history(spark, {"fft0": 1.0, "fft1": NAN}, {"fft2": 1.0}, complete_row)
    assert values(drop_missing_spectrum(df), "row_id") == [1, 2]
    assert values(drop_missing_spectrum(df, "any"), "row_id") == [2]
    with pytest.raises(ValueError, match="'all' or 'any'"):
        drop_missing_spectrum(df, "most")


def test_deduplication_keeps_earliest_row_and_is_idempotent(spark):
    base_row = {"fft1": 1.0, "fft2": 0.0, "fft3": 3.0}
    times = (None, at(9), at(2), at(2))
    equivalent_row = base_row | {"tair": NAN, "fft2": -0.0}
    df = history(spark, *(base_row | {"time": time} for time in times), equivalent_row)
    clean_df = clean_observations(df)
    (deduped_row,) = records(clean_df)
    assert (deduped_row["row_id"], deduped_row["time"], deduped_row["copies"]) == (
        2,
        at(2),
        5,
    )
    assert_same_rows(
        clean_observations(clean_df.drop("copies")).drop("copies"),
        clean_df.drop("copies"),
    )
    strict_rows = records(clean_observations(df, strict=True), "row_id")
    assert [(row["row_id"], row["copies"]) for row in strict_rows] == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]


def test_append_is_idempotent_with_null_safe_keys(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path))
    initial_df = history(spark, {"device": "a", "time": at()}, {"device": "a"})
    new_df = batch(
        spark, (1, "a", at(), 1.0), (2, "a", None, 2.0), *[(3, None, None, 3.0)] * 2
    )
    for _ in range(2):
        store.start_from(initial_df)
        store.append(new_df)
    stored_rows = records(store.read(), "row_id")
    ids = [(row["row_id"], row["msg_id"]) for row in stored_rows]
    assert ids == [(None, 3), (None, 3), (0, None), (1, None)]


def test_upsert_replaces_entire_row_with_latest_message(spark, tmp_path):
    store = UpsertHistoryStore(spark, str(tmp_path))
    keys = [("a", at()), ("b", at()), ("b", at()), (None, at())]
    store.start_from(
        history(spark, *({"device": d, "time": t, "tair": 9.0} for d, t in keys))
    )
    corrections = ((5, "a", at(), 1.0), (6, "a", at(), None))
    new_df = batch(spark, *corrections, (7, "c", at(), 3.0), (8, "c", None, 4.0))
    stale_and_redelivered_df = batch(spark, (4, "a", at(), 0.0), (7, "c", at(), 5.0))
    for batch_df in (new_df, new_df, stale_and_redelivered_df):
        store.upsert(batch_df)
    current_df = store.read().select("device", "row_id", "msg_id", "origin", "tair")
    assert sorted(map(tuple, current_df.collect())) == [
        ("a", None, 6, "both", None),
        ("b", 2, None, "history", 9.0),
        ("c", None, 7, "batch", 5.0),
    ]
    assert values(store.quarantine.read(), "source_id", "source_id") == [3, 8]
