"""Bar intervals, from seconds to years."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlake.functions.dates import (
    DAY_SECONDS,
    HOUR_SECONDS,
    floor_to_multiple,
    utc_date,
    utc_midnight,
)

_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": HOUR_SECONDS}
_DAYS_PER_UNIT = {"day": 1, "week": 7}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
TIMESPANS = (*_SECONDS_PER_UNIT, *_DAYS_PER_UNIT, *_MONTHS_PER_UNIT)

_TIMESPAN_DIR_NAMES = {
    "hour": "hourly",
    "day": "daily",
    "week": "weekly",
    "month": "monthly",
    "quarter": "quarterly",
    "year": "yearly",
}

# 1970-01-05, in days since the epoch.
_FIRST_MONDAY_EPOCH_DAY = 4


@dataclass(frozen=True)
class BarInterval:
    """A bar interval of ``multiplier`` units of ``timespan``, aligned to the UTC calendar.

    Intraday intervals reset at midnight, and weeks start on Monday.
    """

    timespan: str = "hour"
    multiplier: int = 1

    def __post_init__(self) -> None:
        if self.timespan not in TIMESPANS:
            raise ValueError(
                f"timespan must be one of {TIMESPANS}, got {self.timespan!r}"
            )
        if not isinstance(self.multiplier, int) or self.multiplier < 1:
            raise ValueError(
                f"multiplier must be a positive integer, got {self.multiplier!r}"
            )

    @property
    def folder(self) -> str:
        """The lake directory name for bars of this interval."""
        if self.multiplier == 1 and self.timespan in _TIMESPAN_DIR_NAMES:
            return _TIMESPAN_DIR_NAMES[self.timespan]
        return f"{self.multiplier}_{self.timespan}"

    @property
    def grid_seconds(self) -> int:
        """The interval length in seconds; one day for calendar units, which start at midnight."""
        if self.timespan in _SECONDS_PER_UNIT:
            return _SECONDS_PER_UNIT[self.timespan] * self.multiplier
        return DAY_SECONDS

    def start_of(self, timestamp: Column | str) -> Column:
        """Truncate ``timestamp`` to the start of the bar that contains it."""
        if self.timespan in _SECONDS_PER_UNIT:
            seconds = F.unix_seconds(timestamp)
            elapsed = (
                F.pmod(seconds, DAY_SECONDS)
                if self.grid_seconds < DAY_SECONDS
                else seconds
            )
            return F.timestamp_seconds(seconds - F.pmod(elapsed, self.grid_seconds))
        day = utc_date(timestamp)
        if self.timespan in _DAYS_PER_UNIT:
            origin = _FIRST_MONDAY_EPOCH_DAY if self.timespan == "week" else 0
            length = _DAYS_PER_UNIT[self.timespan] * self.multiplier
            return utc_midnight(
                F.date_sub(day, F.pmod(F.unix_date(day) - origin, length))
            )
        length = _MONTHS_PER_UNIT[self.timespan] * self.multiplier
        month_index = floor_to_multiple(F.year(day) * 12 + F.month(day) - 1, length)
        return utc_midnight(
            F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1))
        )


HOURLY = BarInterval("hour")
