"""Date and time helpers that are independent of the session time zone.

``to_date``, ``hour`` and ``date_trunc`` all depend on the session time zone. These expressions use
epoch seconds instead, so a job never has to reconfigure the caller's session.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.numbers import as_column

EXCHANGE_TIMEZONE = "America/New_York"
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Years 1 to 9999, in epoch milliseconds.
_VALID_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

TimestampLike = str | date | datetime


def timestamp_from_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return F.when(
        as_column(millis).between(*_VALID_MILLIS_RANGE), F.timestamp_millis(millis)
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_month_start(timestamp: Column | str) -> Column:
    return F.trunc(utc_date(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds(timestamp), HOUR_SECONDS)
    )


def exchange_date(timestamp: Column | str) -> Column:
    """Return the date in the exchange time zone, accounting for daylight saving time."""
    return utc_date(F.from_utc_timestamp(timestamp, EXCHANGE_TIMEZONE))


def exchange_hour(timestamp: Column | str) -> Column:
    seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, EXCHANGE_TIMEZONE))
    return F.floor(F.pmod(seconds, DAY_SECONDS) / HOUR_SECONDS).cast("int")


def quarter_index(day: Column | str) -> Column:
    """Return an integer index that increases by one each calendar quarter."""
    return F.year(day) * 4 + F.quarter(day) - 1


def time_sort_key(timestamp: Column | str, tie_breaker: Column | str) -> Column:
    """Build an exact decimal sort key from a timestamp and a 64-bit integer tie-breaker.

    A struct would give the same ordering, but would force sort-based aggregation.
    """
    return F.unix_micros(timestamp).cast("decimal(18,0)") * Decimal(
        2**64
    ) + as_column(tie_breaker)


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return number - F.pmod(number, step)


def parse_day(value: TimestampLike) -> date:
    """Parse a ``YYYY-MM-DD`` string, date or datetime as a date, without time zone conversion."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    day = date.fromisoformat(value)
    if day.isoformat() != value:
        raise ValueError(f"expected a date as YYYY-MM-DD, got {value!r}")
    return day


def parse_utc_timestamp(value: TimestampLike) -> datetime:
    """Parse a value as a UTC datetime. Dates map to midnight; naive datetimes are assumed UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


@dataclass(frozen=True)
class DayRange:
    """A range of full UTC days from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    @classmethod
    def of(cls, start: TimestampLike, end: TimestampLike) -> "DayRange":
        day_range = cls(parse_day(start), parse_day(end))
        if day_range.first > day_range.last:
            raise ValueError(f"start {day_range.first} is after end {day_range.last}")
        return day_range

    def contains_millis(self, millis: Column) -> Column:
        """Build a range predicate on raw epoch milliseconds that Parquet scans can push down."""
        epoch = date(1970, 1, 1)
        one_ms = timedelta(milliseconds=1)
        start_ms = (self.first - epoch) // one_ms
        end_ms = (self.last - epoch + timedelta(days=1)) // one_ms
        return (millis >= start_ms) & (millis < end_ms)
