"""Small synthetic versions of all source tables, covering the edge cases the feeds can produce.

The data is skewed: one ticker has a third of the bars and trades, and one bar is duplicated
hundreds of times. It also includes constant-price, perfectly correlated, thinly traded and
empty-string tickers, DST transitions, ties, and every kind of invalid numeric value.
"""

import json
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from barlake.sources.tables import TABLE_SCHEMAS

TICKERS = (
    "ZAQO",
    "VOQE.B",
    "X:ZOQUSD",
    "00417",
    "QEVU",
    "QEvU",
    "TWIN",
    "FLAT",
    "THIN",
    "",
)
FIRST_DAY, N_DAYS = date(2023, 9, 20), 200
INVALID_VALUES = (None, float("nan"), float("inf"), -float("inf"), 0.0, -1.0)
NEW_YORK = ZoneInfo("America/New_York")


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    raw_bars = _bars(rng)
    tables = {
        "raw_bars": raw_bars,
        "bar_updates": _generate_updates(rng, raw_bars),
        "bar_responses": _generate_responses(rng, raw_bars),
        "trades": _generate_trades(rng, raw_bars),
        "tickers_raw": _generate_listing(rng),
        "listing_pulls": _generate_listing_snapshots(rng),
        "filings": _generate_filings(rng),
        "ticker_details": _generate_ticker_details(rng),
        "splits": _splits(rng),
        "market_days": _generate_market_days(),
    }
    return _write(output_dir, tables)


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, dict.fromkeys(TABLE_SCHEMAS, ()))


def _write(output_dir: Path, tables: dict) -> str:
    for name, records in tables.items():
        numbered = [
            {**row, "seq": 3 * i, "response_id": i} for i, row in enumerate(records, 1)
        ]
        table = pa.Table.from_pylist(
            numbered[::-1], to_arrow_schema(TABLE_SCHEMAS[name])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_date(rng: random.Random) -> date:
    return FIRST_DAY + timedelta(days=rng.randrange(-30, N_DAYS + 10))


def _maybe_corrupt(
    rng: random.Random, value, probability: float, replacements=INVALID_VALUES
):
    return rng.choice(replacements) if rng.random() < probability else value


def _generate_bar(rng: random.Random, ticker: str, epoch_ms: int, price: float) -> dict:
    spread = price * rng.choice((0, 0.002, 0.02))
    numeric_fields = {
        "open": price + rng.choice((0, spread, -spread, 0, 0, 0, 0, 2 * spread)),
        "high": price + spread,
        "low": price - spread,
        "close": price,
        "volume": float(rng.randrange(1, 900)),
        "vwap": price,
    }
    return {
        "ticker": ticker,
        "timestamp": _maybe_corrupt(
            rng, epoch_ms, 0.02, (None, epoch_ms + 1, epoch_ms + 1_800_000)
        ),
        **{
            name: _maybe_corrupt(rng, value, 0.02)
            for name, value in numeric_fields.items()
        },
        "transactions": _maybe_corrupt(rng, rng.randrange(50), 0.05, (None,)),
        "fetched_at": datetime.combine(_random_date(rng), time(23, 30), UTC),
    }


def _bars(rng: random.Random) -> list[dict]:
    prices = dict.fromkeys(TICKERS, 20.0)
    rows = [
        _generate_bar(rng, "THIN", -3_600_000, 20.0),
        _generate_bar(rng, "NEVER", 0, 1.0) | {"timestamp": None},
    ]
    for day_offset in range(N_DAYS):
        midnight = datetime.combine(
            FIRST_DAY + timedelta(days=day_offset), time.min, UTC
        )
        market_return = rng.gauss(0, 0.025)
        for index, ticker in enumerate(TICKERS):
            new_price = prices[ticker] * (
                1 + market_return + rng.gauss(0, 0.006 * index)
            )
            prices[ticker] = max(round(new_price, 1), 1.0)
        prices.update(FLAT=12.3, TWIN=prices["QEVU"] * 2)
        default_hours = sorted(rng.sample((0, 3, 4, 5, 13, 14, 20, 21, 23), 2))
        for ticker, price in prices.items():
            if (
                ticker == "THIN"
                and rng.random() < 0.85
                or ticker == "00417"
                and 70 < day_offset < 110
            ):
                continue
            hours = (
                sorted(rng.sample(range(24), 7)) if ticker == "ZAQO" else default_hours
            )
            for hour in hours:
                start_ms = int((midnight + timedelta(hours=hour)).timestamp() * 1000)
                is_restated = ticker in TICKERS[:4] and rng.random() < 0.02
                rows.append(_generate_bar(rng, ticker, start_ms, price))
                if is_restated:
                    restated_bar = _generate_bar(
                        rng, ticker, start_ms - rng.choice((0, 86_400_000)), price * 1.2
                    )
                    rows.append(restated_bar)
    rows += [rows[500]] * 300
    return [*rows, _generate_bar(rng, "ONCE", 1_706_745_600_000, 5.0)]


def _generate_updates(rng: random.Random, raw_bars: list[dict]) -> list[dict]:
    recent_bars = [
        row for row in raw_bars if (row["timestamp"] or 0) > 1_709_000_000_000
    ]
    rows = []
    for row in rng.choices(recent_bars[::10], k=120):
        shifted_ms = row["timestamp"] + rng.choice((0, 0, 40 * 86_400_000))
        rows.append(
            rng.choice(
                (row, _generate_bar(rng, row["ticker"], shifted_ms, rng.uniform(1, 9)))
            )
        )
    return [*rows, _generate_bar(rng, "NEW", 1_709_251_200_000, 3.0)]


def _generate_responses(rng: random.Random, raw_bars: list[dict]) -> list[dict]:
    def to_api_result(row: dict) -> dict:
        fields = (
            "timestamp",
            "open",
            "high",
            "low",
            "close",
            "volume",
            "vwap",
            "transactions",
        )
        json_safe = {name: row[name] for name in fields if abs(row[name] or 0) < 1e300}
        return {
            name: _maybe_corrupt(rng, x, 0.03, ("7", True, [1], {}))
            for name, x in json_safe.items()
        }

    rows = []
    for _ in range(130):
        body = json.dumps(
            {"results": [to_api_result(row) for row in rng.sample(raw_bars[-900:], 5)]}
        )
        edge_case_bodies = (
            None,
            "",
            "<html>",
            "[]",
            "null",
            "{}",
            '{"results": null}',
            body[:-1],
        )
        rows.append(
            {
                "ticker": rng.choice(TICKERS),
                "from_date": date(2024, rng.randrange(1, 6), 1),
                "to_date": date(2024, 6, 1),
                "outcome": rng.choice(
                    ("ok", "ok", "bad_response", "bad_response", "error")
                ),
                "body": _maybe_corrupt(rng, body, 0.3, edge_case_bodies),
                "received_at": datetime(2024, 7, 1, tzinfo=UTC),
            }
        )
    return rows


def _generate_trades(rng: random.Random, raw_bars: list[dict]) -> list[dict]:
    dst_transition_window = range(1_709_850_000_000, 1_710_250_000_000)
    window_bars = [
        row for row in raw_bars if (row["timestamp"] or 0) in dst_transition_window
    ]
    rows = []
    for trade_id in rng.sample(range(5_000), 900):
        bar = rng.choice(window_bars)
        epoch_seconds = bar["timestamp"] // 1000 + rng.choice(
            (0, 0, 299, 300, 3_599, 3_600, 1_234)
        )
        event_time = datetime.fromtimestamp(epoch_seconds, UTC)
        delay = timedelta(
            seconds=_maybe_corrupt(rng, 1, 0.2, (3_600, 7_199, 7_200, 200_000, -20_000))
        )
        price = (bar["close"] or 9.0) * rng.choice((1, 1, 1.01, 0.99, 1.1, 2))
        rows.append(
            {
                "trade_id": trade_id,
                "ticker": _maybe_corrupt(rng, bar["ticker"], 0.02, ("UNLISTED",)),
                "timestamp": event_time,
                "price": _maybe_corrupt(rng, price, 0.05),
                "size": _maybe_corrupt(
                    rng, rng.randrange(1, 500), 0.05, (None, 0, -5, 2**62)
                ),
                "reported_at": event_time + delay,
            }
        )
    return rows + rng.choices(rows, k=60) + rows[:1] * 400


def _generate_listing(rng: random.Random) -> list[dict]:
    def make_listing_row(ticker: str, error_rate: float) -> dict:
        return {
            "ticker": ticker,
            "name": _maybe_corrupt(
                rng,
                f"{ticker} Inc.",
                error_rate,
                (None, "", "Société ", '株式会社 "x"'),
            ),
            "market": _maybe_corrupt(rng, "stocks", error_rate, (None, "otc")),
            "locale": _maybe_corrupt(rng, "us", error_rate, (None, "global")),
            "primary_exchange": _maybe_corrupt(
                rng, "XNAS", 2 * error_rate, (None, "xnys", "XNYS", "XNYS")
            ),
            "type": _maybe_corrupt(rng, "CS", error_rate, (None, "ETF")),
            "active": _maybe_corrupt(rng, True, error_rate, (None, False)),
            "cik": _maybe_corrupt(
                rng, None, 2 * error_rate, ("", f"{rng.randrange(90):010d}")
            ),
            "currency_name": _maybe_corrupt(rng, "usd", error_rate, (None, "USD")),
        }

    other_tickers = [*TICKERS[2:], *(f"L{i}" for i in range(25))]
    clean_rows = [make_listing_row(ticker, 0.0) for ticker in TICKERS[:2]]
    return clean_rows + [
        make_listing_row(ticker, 0.1) for ticker in rng.choices(other_tickers, k=70)
    ]


def _generate_listing_snapshots(rng: random.Random) -> list[dict]:
    dates = ("2023-10-15", "2023-11-01", "2023-11-02", "2024-01-20", "2024-02-01")
    return [
        {**row, "pulled_on": date.fromisoformat(iso_date)}
        for iso_date in dates
        for row in _generate_listing(rng)
    ]


def _generate_filings(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(220):
        period_end = FIRST_DAY + timedelta(days=40 * rng.randrange(-2, 5))
        equity = {
            "value": _maybe_corrupt(rng, rng.choice((5e6, 7e6, -2e6, 9e6)), 0.15),
            "unit": "USD",
        }
        incomplete_financials = (
            None,
            {"balance_sheet": None},
            {"balance_sheet": {"equity": None}},
        )
        rows.append(
            {
                "ticker": rng.choice((*TICKERS, "L1")),
                "timeframe": _maybe_corrupt(
                    rng, "annual", 0.4, ("quarterly", "ttm", "Annual", None)
                ),
                "start_date": _maybe_corrupt(
                    rng, period_end - timedelta(days=364), 0.1, (None,)
                ),
                "end_date": _maybe_corrupt(rng, period_end, 0.1, (None,)),
                "filing_date": _maybe_corrupt(
                    rng, _random_date(rng), 0.3, (None, date(2024, 1, 1))
                ),
                "financials": _maybe_corrupt(
                    rng,
                    {"balance_sheet": {"equity": equity}},
                    0.1,
                    incomplete_financials,
                ),
            }
        )
    return rows


def _generate_ticker_details(rng: random.Random) -> list[dict]:
    return [
        {
            "ticker": rng.choice(TICKERS[1:]),
            "as_of": _maybe_corrupt(
                rng, _random_date(rng), 0.2, (FIRST_DAY, date(2024, 1, 1))
            ),
            "market_cap": _maybe_corrupt(rng, rng.choice((1e7, 2e7, 4e7)), 0.2),
        }
        for _ in range(200)
    ]


def _splits(rng: random.Random) -> list[dict]:
    rows = [
        {
            "ticker": rng.choice((*TICKERS[:5], "L2")),
            "ex_date": _maybe_corrupt(
                rng, _random_date(rng), 0.4, (None, date(2024, 3, 11))
            ),
            "split_from": _maybe_corrupt(rng, rng.randrange(1, 4), 0.15, (None, 0, -1)),
            "split_to": _maybe_corrupt(rng, rng.randrange(1, 4), 0.15, (None, 0)),
        }
        for _ in range(30)
    ]
    return rows + rows[:8]


def _generate_market_days() -> list[dict]:
    days = [
        FIRST_DAY + timedelta(days=day_offset) for day_offset in range(5, N_DAYS + 40)
    ]
    return [
        {
            "session_date": session,
            "open_at": datetime.combine(session, time(9, 30), NEW_YORK),
            "close_at": datetime.combine(
                session, time(13 if session.day == 24 else 16), NEW_YORK
            ),
        }
        for session in days
        if session.weekday() < 5 and session.day != 25
    ]
