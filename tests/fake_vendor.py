"""A vendor transport that runs inside the tasks. Everything it answers is made up for the tests."""

import json
import sys
import uuid
from collections import Counter
from datetime import UTC, datetime, time, timedelta
from pathlib import Path

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTINGS = {"XNYS": ["A", "BOTH"], "XNAS": ["BOTH", "BUSY", "DOWN"]}


class FakeTransport:
    """Logs each call as a file in ``folder``. Some tickers misbehave as their names suggest."""

    def __init__(self, folder: Path | None = None) -> None:
        self.folder, self.seen = folder, Counter()

    def __call__(self, endpoint: str, request: dict) -> tuple[str, str | None]:
        call = json.dumps({"endpoint": endpoint, **request}, default=str)
        if self.folder:
            (self.folder / f"{uuid.uuid4()}.call").write_text(call)
        self.seen[call] += 1
        ticker = request.get("ticker", "")
        if (
            ticker.startswith("CRASH")
            or ticker == "SPILL_THEN_CRASH"
            and "2024-" in call
        ):
            raise ConnectionError("reset by peer")
        if ticker == "DOWN" or ticker == "BUSY" and self.seen[call] < 3:
            return "bad_response", "<html>try later</html>"
        results = [] if ticker == "QUIET" else getattr(self, endpoint)(**request)
        return "ok", json.dumps({"results": results})

    def bars(self, ticker, from_date, to_date, **_) -> list[dict]:
        days = [to_date] if ticker == "SPILL_ONLY" else [to_date, from_date]
        days += [to_date + timedelta(days=1)] if ticker.startswith("SPILL") else []
        starts = [datetime.combine(day, time(15), UTC).timestamp() for day in days]
        return [
            {"timestamp": int(start * 1000), "close": 4, "otc": True}
            for start in starts
        ]

    def listing(self, exchange, **filters) -> list[dict]:
        return [
            {"ticker": t, "primary_exchange": exchange, **filters}
            for t in LISTINGS[exchange]
        ]

    def filings(self, **_) -> list[dict]:
        sheet = {"balance_sheet": {"equity": {"value": 50, "unit": "USD"}}}
        return [
            {"end_date": "2023-12-31", "financials": sheet},
            {"end_date": "2022-12-31"},
        ]

    def details(self, as_of, **_) -> list[dict]:
        return [{"market_cap": 200 if as_of.year == 2023 else 1}]


def read_logged_calls(folder: Path) -> list[dict]:
    return [json.loads(file.read_text()) for file in folder.glob("*.call")]
