"""Tests for building, resampling and adjusting bars."""

import pytest

from barlake import schemas
from barlake.functions.literals import create_local_df
from barlake.functions.widths import BarInterval
from barlake.operators import resample
from barlake.operators.bars import daily_closes
from barlake.operators.sessions import (
    forward_fill,
    compute_freshness,
    find_missing_sessions,
)
from barlake.operators.splits import adjust_for_splits
from barlake.plans.bars import approx_active_tickers
from barlake.plans.bars_sql import EXACT_ACTIVITY_SQL
from barlake.sources.tables import read_table
from tests.support import (
    assert_tables_equal,
    at,
    bar,
    bars,
    day,
    rows,
    run_sql,
    sample_data_dir,
    table,
    make_trade,
)


@pytest.mark.usefixtures("far_time_zone")
def test_bar_start_for_each_interval(spark):
    expected_starts = {
        BarInterval("second", 30): "2024-08-18T23:58:30",
        BarInterval("minute", 7): "2024-08-18T23:55",
        BarInterval("hour", 5): "2024-08-18T20:00",
        BarInterval("hour", 48): "2024-08-17",
        BarInterval("day"): "2024-08-18",
        BarInterval("day", 2): "2024-08-17",
        BarInterval("week"): "2024-08-12",
        BarInterval("week", 2): "2024-08-05",
        BarInterval("month"): "2024-08-01",
        BarInterval("month", 6): "2024-07-01",
        BarInterval("quarter"): "2024-07-01",
        BarInterval("year", 10): "2020-01-01",
    }
    sunday_df = create_local_df(
        spark, [[at("2024-08-18T23:58:59")]], schemas.record(t=schemas.TIMESTAMP)
    )
    actual = sunday_df.select(
        *[interval.start_of("t").alias(interval.folder) for interval in expected_starts]
    )
    assert rows(actual) == [tuple(map(at, expected_starts.values()))]


@pytest.mark.parametrize("arguments", [("fortnight", 1), ("hour", 0), ("hour", 1.5)])
def test_rejects_invalid_intervals(arguments):
    with pytest.raises(ValueError):
        BarInterval(*arguments)


def test_build_bars_handles_tied_duplicate_and_invalid_trades(spark):
    trades = [
        make_trade(2, "2024-03-01T10:00", 12.0, size=3),
        make_trade(2, "2024-03-01T10:00", 12.0, size=3),
        make_trade(1, "2024-03-01T10:00", 8.0),
        make_trade(3, "2024-03-01T10:30", 99.0, size=0),
        make_trade(4, "2024-03-01T11:00", 5.0),
    ]
    assert rows(resample.build_bars(table(spark, schemas.TRADE, trades))) == [
        ("A", at("2024-03-01T10:00"), 8.0, 12.0, 8.0, 12.0, 4.0, 11.0, 2),
        ("A", at("2024-03-01T11:00"), 5.0, 5.0, 5.0, 5.0, 1.0, 5.0, 1),
    ]


def test_resampled_bars_match_bars_built_from_trades(spark):
    trades = read_table(spark, sample_data_dir("sf0.001"), "trades")
    weekly = BarInterval("week")
    seven_min = BarInterval("minute", 7)
    resampled = resample.resample_bars(resample.build_bars(trades), weekly)
    assert_tables_equal(resampled, resample.build_bars(trades, weekly))
    seven_min_bars = resample.build_bars_at_widths(
        trades, [seven_min, weekly, seven_min]
    ).where("multiplier = 7")
    assert_tables_equal(
        seven_min_bars.drop("timespan", "multiplier"),
        resample.build_bars(trades, seven_min),
    )


def test_split_factors_compound_and_take_effect_by_exchange_date(spark):
    splits = [("A", day("2024-03-04"), 1, 2)] * 2 + [("A", day("2024-06-03"), 8, 1)]
    bars_around_midnight = bars(
        spark, bar("A", "2024-03-04T04:00"), bar("A", "2024-03-04T05:00")
    )
    adjusted = adjust_for_splits(
        bars_around_midnight, create_local_df(spark, splits, schemas.SPLIT)
    )
    assert rows(adjusted, "factor", "close", "volume") == [
        (4.0, 40.0, 25.0),
        (8.0, 80.0, 12.5),
    ]


def test_weekend_bar_is_forward_filled_but_does_not_split_a_gap(spark):
    sessions = [{"session_date": day(f"2024-01-0{n}")} for n in (3, 4, 5, 8, 9)]
    calendar = table(spark, schemas.MARKET_DAY, sessions)
    bars_df = bars(
        spark, *[bar("A", f"2024-01-0{n}T15:00", float(n)) for n in (4, 6, 9)]
    )

    panel = forward_fill(daily_closes(bars_df), calendar)
    assert rows(panel, "close", "filled") == [
        (4.0, False),
        (4.0, True),
        (6.0, True),
        (9.0, False),
    ]
    gaps = find_missing_sessions(bars_df, calendar)
    assert rows(gaps) == [("A", day("2024-01-05"), day("2024-01-08"), 2)]


def test_freshness_counts_sessions_up_to_latest_bar(spark):
    sessions = [{"session_date": day(f"2024-01-0{n}")} for n in (3, 4, 5, 8, 9)]
    tickers = table(
        spark, schemas.record(ticker=schemas.STRING), [{"ticker": t} for t in "ABC"]
    )
    bars_df = bars(
        spark, bar("A", "2024-01-08T15:00"), bar("B", "2024-01-05"), bar("C", None)
    )
    freshness = compute_freshness(
        tickers, bars_df, table(spark, schemas.MARKET_DAY, sessions)
    )
    assert rows(freshness, "ticker", "sessions_behind") == [
        ("A", 0),
        ("B", 2),
        ("C", None),
    ]


def test_approx_active_tickers_is_close_to_exact_counts(
    spark, odd_tables, empty_tables
):
    for data_dir in (sample_data_dir("sf0.01"), odd_tables, empty_tables):
        exact_counts = [
            tuple(row.values())
            for row in run_sql(data_dir, EXACT_ACTIVITY_SQL).to_pylist()
        ]
        estimates = rows(approx_active_tickers(spark, data_dir))
        for estimate, expected in zip(estimates, sorted(exact_counts), strict=True):
            assert estimate[:3] == expected[:3]
            assert estimate[3:] == pytest.approx(expected[3:], rel=0.02)
