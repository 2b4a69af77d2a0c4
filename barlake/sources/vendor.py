"""Call a market-data vendor's live API from Spark tasks.

The caller supplies the *transport*: a function that takes an endpoint name and its parameters and
returns an outcome and a JSON body whose ``results`` lists the records from all pages. It handles
the protocol and credentials. The endpoints and their parameters are:

- ``bars``: ticker, from_date, to_date (whole UTC days), timespan, multiplier, adjusted
- ``listing``: exchange, market, type, active
- ``filings``: ticker, timeframe
- ``details``: ticker, as_of

A transport may return a third item, the vendor's sequence number for the response, which is higher
for later responses. Without it, responses are ordered by the time of the call.

All responses are written to storage before being read, so later actions never repeat the calls.
"""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from barlake import schemas
from barlake.errors import VendorError
from barlake.functions.dates import (
    DAY_SECONDS,
    HOUR_SECONDS,
    DayRange,
    TimestampLike,
    utc_date,
)
from barlake.functions.literals import create_local_df
from barlake.functions.widths import HOURLY, BarInterval
from barlake.operators.bars import BAR_KEY, sort_by_time
from barlake.operators.joins import Tickers, to_ticker_df
from barlake.operators.universe import US_COMMON_STOCKS, Universe, build_dim
from barlake.sources import responses
from barlake.sources.base import FetchResult
from barlake.storage import new_shared_path, write_and_read_back

VendorResponse = tuple[str, str | None] | tuple[str, str | None, int]
Transport = Callable[[str, Mapping[str, Any]], VendorResponse]

CALL_RESULT_SCHEMA = schemas.record(
    response_id=schemas.LONG,
    answer_id=schemas.LONG,
    outcome=schemas.STRING,
    body=schemas.STRING,
)


def _utc_today() -> date:
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class Vendor:
    """A backfill source that calls the vendor API.

    ``connect`` opens one transport for each of the ``parallel_calls`` tasks, which limits the load
    on the vendor. Refused calls are retried with exponential backoff from ``backoff_seconds``.
    ``today`` returns the UTC date up to which the vendor adjusts prices for splits.
    """

    spark: SparkSession
    connect: Callable[[], Transport]
    parallel_calls: int = 50
    backoff_seconds: float = 1.0
    today: Callable[[], date] = _utc_today

    def bars(
        self,
        tickers: str | Tickers,
        start: TimestampLike,
        end: TimestampLike,
        interval: BarInterval = HOURLY,
        adjusted: bool = True,
    ) -> FetchResult:
        """Fetch untrimmed bars for one or more tickers, sorted by time, with the full report."""
        requested_tickers = [tickers] if isinstance(tickers, str) else tickers
        result = self._answers(
            self._spans(requested_tickers, DayRange.of(start, end)), interval, adjusted
        )
        responses.log_failures(result.report)
        return replace(
            result, rows=sort_by_time(result.rows.select(*schemas.BAR.names))
        )

    def fetch_bars(self, tickers: Tickers, date_range: DayRange) -> FetchResult:
        """Fetch adjusted hourly bars for exactly this date range, with the request report."""
        return self.fetch_spans(self._spans(tickers, date_range))

    def fetch_spans(
        self,
        ranges_df: DataFrame,
        interval: BarInterval = HOURLY,
        adjusted: bool = True,
    ) -> FetchResult:
        """Fetch bars to store for each row of ``ticker``, ``from_date`` and ``to_date``.

        Suitable for incremental loads. Only dates covered by a successful request have bars.
        """
        adjustment_date = self.today() if adjusted else None
        result = self._answers(ranges_df, interval, adjusted)
        return replace(
            result, rows=_filter_to_response_range(result), day=adjustment_date
        )

    def call_for_bars(
        self,
        requests_df: DataFrame,
        interval: BarInterval = HOURLY,
        adjusted: bool = True,
    ) -> DataFrame:
        """Request each ``ticker``, ``from_date``, ``to_date`` as is and return the response log."""
        params_df = requests_df.select(
            *responses.BAR_REQUEST_KEY,
            F.lit(interval.timespan).alias("timespan"),
            F.lit(interval.multiplier).alias("multiplier"),
            F.lit(adjusted).alias("adjusted"),
        )
        return self._call("bars", params_df)

    def listing(self, universe: Universe = US_COMMON_STOCKS) -> DataFrame:
        """Fetch the listings for the universe's exchanges. Raise ``VendorError`` if any fails."""
        schema = schemas.record(
            exchange=schemas.STRING,
            market=schemas.STRING,
            type=schemas.STRING,
            active=schemas.BOOLEAN,
        )
        request_rows = [
            (x, universe.market, universe.type, universe.active)
            for x in universe.exchanges
        ]
        resolved_df = self._settled(
            "listing", create_local_df(self.spark, request_rows, schema)
        )
        failed_rows = (
            responses.failed_requests(resolved_df).select("exchange").collect()
        )
        if failed_rows:
            raise VendorError(
                f"no listing for {sorted(row.exchange for row in failed_rows)}"
            )
        symbols_df = responses.explode_results(resolved_df, schemas.LISTED_SYMBOL)
        return _with_sequence_number(symbols_df).select(*schemas.LISTING.names)

    def dim(self, universe: Universe = US_COMMON_STOCKS) -> DataFrame:
        """Build the ticker dimension from the universe's current listings, one row per ticker."""
        return build_dim(self.listing(universe), universe)

    def filings(self, tickers: Tickers, timeframe: str = "annual") -> FetchResult:
        """Fetch all filings of the given timeframe for each ticker."""
        requests_df = to_ticker_df(self.spark, tickers).withColumn(
            "timeframe", F.lit(timeframe)
        )
        resolved_df = self._settled("filings", requests_df)
        filings_df = responses.explode_results(
            resolved_df, schemas.REPORT, *requests_df.columns
        )
        return FetchResult(
            _with_sequence_number(filings_df).select(*schemas.FILING.names),
            resolved_df.drop("results"),
        )

    def details(self, requests_df: DataFrame) -> FetchResult:
        """Fetch the market cap for each row of ``ticker`` and ``as_of``."""
        resolved_df = self._settled(
            "details", requests_df.select("ticker", "as_of").dropna()
        )
        schema = schemas.record(market_cap=schemas.DOUBLE)
        details_df = _with_sequence_number(
            responses.explode_results(resolved_df, schema, "ticker", "as_of")
        )
        return FetchResult(
            details_df.select(*schemas.TICKER_DETAILS.names),
            resolved_df.drop("results"),
        )

    def _spans(self, tickers: Tickers, date_range: DayRange) -> DataFrame:
        date_columns = {
            "from_date": F.lit(date_range.first),
            "to_date": F.lit(date_range.last),
        }
        return to_ticker_df(self.spark, tickers).withColumns(date_columns)

    def _answers(
        self, ranges_df: DataFrame, interval: BarInterval, adjusted: bool
    ) -> FetchResult:
        responses_df = self.call_for_bars(
            split_date_ranges(ranges_df, interval), interval, adjusted
        )
        return responses.read_bar_responses(responses_df)

    def _settled(self, endpoint: str, requests_df: DataFrame) -> DataFrame:
        return responses.resolve_requests(
            self._call(endpoint, requests_df), requests_df.columns
        )

    def _call(self, endpoint: str, requests_df: DataFrame) -> DataFrame:
        """Execute each distinct request and return the stored response log."""
        schema = schemas.record(requests_df.schema, CALL_RESULT_SCHEMA)
        fetch_partition = partial(
            _execute_requests,
            self.connect,
            endpoint,
            self.backoff_seconds,
            to_arrow_schema(schema),
        )
        # Repartition by a hash of the columns. With the columns themselves, Spark may reuse the
        # shuffle from distinct() and coalesce it into a single task.
        repartitioned_df = requests_df.distinct().repartition(
            self.parallel_calls, F.xxhash64(*requests_df.columns)
        )
        return write_and_read_back(
            repartitioned_df.mapInArrow(fetch_partition, schema),
            new_shared_path(self.spark, f"{endpoint}-calls"),
        )


def split_date_ranges(ranges_df: DataFrame, interval: BarInterval) -> DataFrame:
    """Split date ranges by calendar year, or by month for intervals under an hour.

    This bounds the response size, and a failure never leaves a month partially fetched. Ranges for
    daily or longer intervals are not split, since those bars are few and could cross a boundary.
    """
    if interval.grid_seconds >= DAY_SECONDS:
        return ranges_df
    unit, months = (
        ("month", 1) if interval.grid_seconds < HOUR_SECONDS else ("year", 12)
    )
    step = F.make_ym_interval(months=F.lit(months))
    period_starts = F.sequence(F.trunc("from_date", unit), "to_date", step)
    return ranges_df.withColumn("start", F.explode(period_starts)).withColumns(
        {
            "from_date": F.greatest("from_date", "start"),
            "to_date": F.least("to_date", F.date_sub(F.add_months("start", months), 1)),
        }
    )


def _filter_to_response_range(result: FetchResult) -> DataFrame:
    """Drop bars outside their request's date range, since one could overwrite an entire month.

    The vendor's day boundary may be a few hours off UTC. A bar from the day before or after the
    range is therefore kept if the request for that day also succeeded but did not return it.
    """
    # Materialise the bars: they are read three times, and parsing costs far more than storing.
    parsed_df = write_and_read_back(
        result.rows, new_shared_path(result.rows.sparkSession, "answered-bars")
    )
    bars_df = parsed_df.withColumn("day", utc_date("timestamp"))
    day = F.col("day")
    from_date = F.col("from_date")
    to_date = F.col("to_date")
    succeeded_df = result.report.where(F.col("status") != "failed")
    boundary_days_df = succeeded_df.select(
        "ticker", F.explode(F.array(from_date, to_date)).alias("day")
    )
    adjacent_bars_df = (
        bars_df.where(day.isin(from_date - 1, to_date + 1))
        .join(boundary_days_df, ["ticker", "day"], "left_semi")
        .join(bars_df.where(day.isin(from_date, to_date)), list(BAR_KEY), "left_anti")
    )
    in_range_df = bars_df.where(day.between(from_date, to_date))
    return in_range_df.unionByName(adjacent_bars_df).select(*schemas.BAR.names, "seq")


def _with_sequence_number(results_df: DataFrame) -> DataFrame:
    return results_df.withColumn("seq", F.col("result_index").cast("long"))


def _execute_requests(
    connect: Callable[[], Transport],
    endpoint: str,
    backoff_seconds: float,
    log_schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Execute a partition's requests over one transport, yielding a record batch per request."""
    transport = None
    for batch in batches:
        transport = transport or connect()
        for request in batch.to_pylist():
            attempts = _call_with_retries(transport, endpoint, request, backoff_seconds)
            yield pa.RecordBatch.from_pylist(
                [request | attempt for attempt in attempts], log_schema
            )


def _call_with_retries(
    transport: Transport, endpoint: str, request: dict[str, Any], backoff_seconds: float
) -> Iterator[dict[str, Any]]:
    delays = [0, *(backoff_seconds * 2**n for n in range(responses.MAX_ATTEMPTS - 1))]
    for attempt, delay in enumerate(delays, start=1):
        time.sleep(delay)
        try:
            outcome, body, *vendor_seq = transport(endpoint, request)
        except Exception as error:
            # Raising would make Spark retry the task, repeating all of its other requests too.
            outcome, body, vendor_seq = responses.ERROR, repr(error), []
        answer_id = vendor_seq[0] if vendor_seq else time.time_ns()
        yield {
            "response_id": attempt,
            "answer_id": answer_id,
            "outcome": outcome,
            "body": body,
        }
        if outcome != responses.REFUSED:
            return
