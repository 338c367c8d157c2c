from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException

from rainspark.functions.clock import (
    Period,
    parse_timestamp,
    utc_day,
    utc_hour,
    utc_hour_of_day,
)
from rainspark.session import create_local_dataframe
from tests.support import at, records, values

EIGHT_AM_UTC = datetime(2023, 7, 28, 8, tzinfo=UTC)
# The unparseable strings are synthetic test data.
TIME_TEXTS = {
    "2023-07-28 08:00:00": EIGHT_AM_UTC,
    "2023-07-28T08:00:00Z": EIGHT_AM_UTC,
    "2023-07-28 01:00:00-07:00": EIGHT_AM_UTC,
    "2023-07-28T13:30:00+05:30": EIGHT_AM_UTC,
    "2023-07-28T13:30:00+0530": EIGHT_AM_UTC,
    "2023-07-28 08:00": EIGHT_AM_UTC,
    "2023-07-28 10:00+02": EIGHT_AM_UTC,
    "2023-07-28 08:00:00.25": EIGHT_AM_UTC.replace(microsecond=250_000),
    "2023-07-28T08:00:00.000001Z": EIGHT_AM_UTC.replace(microsecond=1),
    "2023-02-30 08:00:00": None,
    "2023-07-28 25:61:00": None,
    "0000-00-00 00:00:00": None,
    "2023-07-28 08:00:00 PST": None,
    "2023": None,
    "08:00:00": None,
    "now": None,
    "": None,
    None: None,
}


def test_parses_only_iso_timestamps(spark):
    df = create_local_dataframe(spark, [(text,) for text in TIME_TEXTS], "text string")
    parsed = records(df.withColumn("time", parse_timestamp("text")))
    assert {row["text"]: row["time"] for row in parsed} == TIME_TEXTS


def test_strict_parsing_rejects_malformed_but_allows_missing_values(spark):
    def parse_strict(*texts):
        df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
        return df.select(parse_timestamp("text", strict=True).alias("time"))

    assert values(parse_strict("2023-07-28 08:00:00", "", None), "time") == [
        EIGHT_AM_UTC,
        None,
        None,
    ]
    with pytest.raises(PySparkException, match="unreadable time: junk"):
        parse_strict("junk").collect()


def test_hour_and_day_use_utc_including_pre_epoch_timestamps(spark):
    timestamps = [(at(-0.001),), (datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),)]
    df = create_local_dataframe(spark, timestamps, "time timestamp")
    parts_df = df.select(
        utc_hour().alias("a"), utc_day().alias("b"), utc_hour_of_day().alias("c")
    )
    assert [tuple(row.values()) for row in records(parts_df)] == [
        (at(-60), date(2023, 1, 4), 23),
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31), 23),
    ]


def test_period_bounds_are_inclusive_and_end_at_midnight(spark):
    times = [at(seconds=-1), at(), at(days=1), at(days=1, seconds=1), None]
    df = create_local_dataframe(spark, [(time,) for time in times], "time timestamp")
    period = Period.parse("2023-01-05", "2023-01-06")
    assert values(df.where(period.contains()), "time") == [at(), at(days=1)]
    with pytest.raises(ValueError, match="before it starts"):
        Period.parse("2023-01-06", "2023-01-05")
