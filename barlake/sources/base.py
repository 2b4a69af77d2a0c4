"""Market data source interface used by the backfill."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from barlake.functions.dates import DayRange
from barlake.operators.joins import Tickers
from barlake.operators.universe import Universe


@dataclass(frozen=True, eq=False)
class FetchResult:
    """The fetched ``rows`` and a ``report`` with one row per request.

    The report has at least ``ticker`` and ``status``, and is ``None`` for sources that cannot fail.
    ``day`` is the UTC date through which prices are split-adjusted, if known.
    """

    rows: DataFrame
    report: DataFrame | None = None
    day: date | None = None


class MarketSource(Protocol):
    def listing(self, universe: Universe) -> DataFrame:
        """Return listing rows covering ``universe``, with ``seq`` giving their arrival order."""

    def fetch_bars(self, tickers: Tickers, days: DayRange) -> FetchResult:
        """Fetch hourly bars for ``tickers`` over ``days``, with ``seq`` ordering any duplicates."""
