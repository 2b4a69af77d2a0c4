"""Tests for the timestamp as-of join, checked against a brute-force search."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barlake.functions.literals import create_local_df
from barlake.operators import asof
from barlake.operators.asof import asof_join_by_time
from barlake.operators.marks import mark_trades
from barlake.schemas import LONG, SPLIT, STRING, TIMESTAMP, TRADE, record
from tests.support import at, bar, bars, get_final_plan, rows, table, make_trade

LEFT = record(ticker=STRING, asked=TIMESTAMP, number=LONG)
RIGHT_SCHEMA = record(ticker=STRING, known=TIMESTAMP, value=LONG)


def minute(offset: int):
    return at("2024-03-10") + timedelta(minutes=offset)


def sides() -> tuple[list[tuple], list[tuple]]:
    """Return skewed left and right rows for the join.

    HOT has over half the rows, many at one timestamp, and a long gap on the right side.
    """
    rng = random.Random(3)
    tickers = ["HOT"] * 4 + ["A", "Z", "UNKNOWN", None]
    left = [(rng.choice(tickers), minute(rng.randrange(1000))) for _ in range(1500)]
    left += [("HOT", minute(150))] * 600 + [("HOT", None)]
    offsets = {
        "HOT": [*range(20, 200), *range(900, 950)],
        "A": [500],
        "Z": range(0, 1000, 7),
    }
    right = [
        (t, minute(n), n if n % 3 else None)
        for t, minutes in offsets.items()
        for n in minutes
    ]
    right += [("HOT", None, -1), (None, minute(0), -1), ("IDLE", minute(0), -1)]
    return [(*row, row_id) for row_id, row in enumerate(left)], right


@pytest.mark.usefixtures("tiny_groups", "far_time_zone")
@pytest.mark.parametrize(
    "options", [{}, {"strict": True}, {"tolerance": timedelta(minutes=5)}]
)
@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(spark, options, forward):
    def find_match(ticker, time) -> tuple:
        lags = {
            time - k: (k, v)
            for t, k, v in right
            if t == ticker and None not in (t, k, time)
        }
        lags = {-lag if forward else lag: row for lag, row in lags.items()}
        min_lag = timedelta(microseconds=options.get("strict", 0))
        valid_lags = [
            lag for lag in lags if min_lag <= lag <= options.get("tolerance", lag)
        ]
        return lags[min(valid_lags)] if valid_lags else (None, None)

    left, right = sides()
    dfs = create_local_df(spark, left, LEFT), create_local_df(
        spark, right, RIGHT_SCHEMA
    )
    joined = asof_join_by_time(*dfs, "asked", "known", forward=forward, **options)
    expected = [
        (row_id, ticker, *find_match(ticker, time)) for ticker, time, row_id in left
    ]
    assert rows(joined, "number", "ticker", "known", "value") == expected


@pytest.mark.usefixtures("tiny_groups")
def test_range_partitions_stay_balanced_under_ticker_and_timestamp_skew(spark):
    left = create_local_df(spark, sides()[0], LEFT)
    keys = asof._pack_with_sort_key(
        left, "left", "asked", True, F.xxhash64("number")
    ).select("key")
    sizes = keys.groupBy(
        asof.range_partition_id(asof.compute_range_bounds(keys)).alias("range")
    ).count()
    assert max(rows(sizes, "count"))[0] < left.count() / 16


def test_handles_empty_inputs_and_rejects_column_name_collisions(spark):
    left = create_local_df(spark, [("A", minute(0), 1)], LEFT)
    right = create_local_df(spark, [], RIGHT_SCHEMA)
    assert rows(
        asof_join_by_time(left, right, "asked", "known"), "number", "value"
    ) == [(1, None)]
    assert asof_join_by_time(left.limit(0), right, "asked", "known").isEmpty()
    with pytest.raises(ValueError, match="number"):
        asof_join_by_time(left, left, "asked", "asked")


@pytest.mark.usefixtures("tiny_groups")
@pytest.mark.parametrize("n_copies", [2, 300])
def test_distinct_deduplicates_and_preaggregates_heavy_duplicates(spark, n_copies):
    left, right = sides()
    left += [(None, None, None), ("A", minute(600), None)]
    duplicated_df = create_local_df(spark, left * 2 + left[-1:] * (n_copies - 2), LEFT)
    join_args = create_local_df(spark, right, RIGHT_SCHEMA), "asked", "known"
    joined = asof_join_by_time(duplicated_df, *join_args, distinct=True)
    assert rows(joined) == rows(
        asof_join_by_time(create_local_df(spark, left, LEFT), *join_args)
    )
    assert ("HashAggregate" in get_final_plan(joined)) == (n_copies == 300)


def run_mark_trades(spark, *trades: dict):
    bars_df = bars(
        spark, bar("A", "2024-01-02T14:00", 4.0), bar("A", "2024-01-02T14:00", 5.0)
    )
    return mark_trades(table(spark, TRADE, trades), bars_df, table(spark, SPLIT, []))


def test_mark_trades_shuffles_trades_once_and_bars_twice(spark):
    plan = get_final_plan(run_mark_trades(spark, make_trade(1, "2024-01-02T15:30")))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffle_keys == ["ticker, range", "ticker, timestamp"]


def test_mark_trades_keeps_trades_with_conflicting_ids_or_null_keys(spark):
    time = "2024-01-02T15:30"
    null_key_trades = [
        make_trade(2, time, ticker=None),
        make_trade(3, time, timestamp=None),
        make_trade(None, time),
    ]
    keyed_trades = [
        make_trade(1, time),
        make_trade(1, time, 20.0),
        make_trade(1, time, size=7),
        make_trade(4, time, None),
    ]
    marked = run_mark_trades(spark, *null_key_trades, *keyed_trades, *null_key_trades)
    expected = [(None, 2.0), (1, 2.0), (1, 4.0), (2, None), (3, None)]
    assert rows(marked, "trade_id", "price_ratio") == expected
