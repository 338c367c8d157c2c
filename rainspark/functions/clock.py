"""Time arithmetic in UTC, independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    raise_error,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
)

from rainspark.functions.values import ColumnOrName, column

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Reader and writer options that preserve microseconds when timestamps are stored as text.
PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Capture groups: date and time to the minute, optional seconds, optional UTC offset.
_ISO_DATETIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_bucket_index(time: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket, counting from the Unix epoch."""
    epoch_micros = unix_micros(time)
    bucket_micros = lit(to_micros(bucket_size))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_micros), bucket_micros
    )


def shift_time(time: ColumnOrName, offset: timedelta) -> Column:
    """Add `offset` to a timestamp."""
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def utc_hour(time: ColumnOrName = "time") -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(time_bucket_index(time, HOUR) * to_micros(HOUR))


def utc_hour_of_day(time: ColumnOrName = "time") -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(time_bucket_index(time, HOUR), lit(24))


def utc_day(time: ColumnOrName = "time") -> Column:
    """Return the UTC date."""
    return date_from_unix_date(time_bucket_index(time, DAY).cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def time_ranges_predicate(
    time: ColumnOrName, ranges: Iterable[tuple[int, int]], max_ranges: int = 32
) -> Column:
    """Build a pushdown predicate covering inclusive (start, end) ranges in epoch microseconds.

    Scans evaluate only short predicates, so ranges beyond `max_ranges` are merged across the
    smallest gaps. The result may match extra rows: use it for data skipping, then filter exactly.
    """
    sorted_ranges = sorted(ranges)
    max_ends = list(accumulate((range_end for _, range_end in sorted_ranges), max))
    gaps = [
        (sorted_ranges[i][0] - max_ends[i - 1], i) for i in range(1, len(sorted_ranges))
    ]
    splits = sorted(
        i for width, i in sorted(gaps, reverse=True)[: max_ranges - 1] if width > 1
    )
    predicate = lit(False)
    for start, stop in (
        zip([0, *splits], [*splits, len(sorted_ranges)], strict=True)
        if sorted_ranges
        else ()
    ):
        bounds = (
            timestamp_micros(lit(bound))
            for bound in (sorted_ranges[start][0], max_ends[stop - 1])
        )
        predicate |= column(time).between(*bounds)
    return predicate


def parse_timestamp(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC unless it has an offset.

    Malformed strings and invalid dates become null, or fail the job if `strict`. Null stays null.
    """
    text = column(text)

    def extract_group(group: int, default: str | None = None) -> Column:
        extracted = regexp_extract(text, _ISO_DATETIME_PATTERN, group)
        return coalesce(nullif(extracted, lit("")), lit(default))

    parsed = concat(
        extract_group(1), extract_group(2, ":00"), extract_group(3, "Z")
    ).try_cast("timestamp")
    if not strict:
        return parsed
    parse_error = raise_error(concat(lit("unreadable time: "), text))
    return coalesce(parsed, when(text != "", parse_error))


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds. Naive datetimes are interpreted as UTC."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        for name in ("start", "end"):
            value = getattr(self, name)
            utc_value = (
                value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
            )
            object.__setattr__(self, name, utc_value)
        if self.end < self.start:
            raise ValueError(
                f"the period ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> "Period":
        """Parse ISO 8601 bounds. A date-only `end` means midnight, excluding the rest of that day."""
        return cls(datetime.fromisoformat(start), datetime.fromisoformat(end))

    def contains(self, time: ColumnOrName = "time") -> Column:
        """Return a range predicate that can be pushed down to file scans and databases."""
        return column(time).between(self.start, self.end)
