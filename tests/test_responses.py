"""Tests that vendor responses are read without redundant JSON parsing."""

from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions.dates import DayRange
from barlake.functions.literals import create_local_df
from barlake.sources.responses import read_bar_responses
from tests.support import at, day, get_final_plan, to_epoch_millis, rows

RESPONSE_LOG_SCHEMA = schemas.record(
    ticker=schemas.STRING,
    from_date=schemas.DATE,
    to_date=schemas.DATE,
    response_id=schemas.LONG,
    outcome=schemas.STRING,
    body=schemas.STRING,
)


def test_filtering_bars_does_not_duplicate_json_parsing(spark):
    # Synthetic response body.
    body = f'{{"results": [{{"timestamp": {to_epoch_millis("2024-01-02")}, "close": 2}}, null, 7]}}'
    log_df = create_local_df(
        spark,
        [("A", day("2024-01-01"), day("2024-01-31"), 1, "ok", body)],
        RESPONSE_LOG_SCHEMA,
    )
    in_january = F.col("timestamp").between(at("2024-01-01"), at("2024-02-01"))
    bars = read_bar_responses(log_df).rows
    assert rows(bars, "timestamp", "close") == [
        (None, None),
        (None, None),
        (at("2024-01-02"), 2.0),
    ]
    assert get_final_plan(bars.where(in_january)).count("from_json(") == 1


def test_fetched_bars_are_not_reparsed_downstream(vendor):
    bars = vendor.fetch_bars(["A"], DayRange.of("2024-01-01", "2024-01-31")).rows
    assert not bars.isEmpty() and "from_json(" not in get_final_plan(bars)
