"""Shared SQL fragments for the DuckDB reference queries.

Each input table is expected to be registered as a view of the same name.
"""


def positive(column: str) -> str:
    return f"(isfinite({column}) AND {column} > 0)"


def null_if_nan(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def null_if_nan_or_zero(column: str) -> str:
    return f"nullif({null_if_nan(column)}, 0)"


def to_exchange_time(utc_time: str) -> str:
    return f"timezone('America/New_York', timezone('UTC', {utc_time}))"


def to_exchange_date(utc_time: str) -> str:
    return f"CAST({to_exchange_time(utc_time)} AS DATE)"


def normalise_bars(table: str) -> str:
    double_cols = ("open", "high", "low", "close", "volume", "vwap")
    value_exprs = ", ".join(f"{null_if_nan(name)} AS {name}" for name in double_cols)
    return f"""(
        SELECT seq, ticker, epoch_ms(timestamp) AS timestamp, {value_exprs}, transactions,
               CAST(timezone('UTC', fetched_at) AS DATE) AS fetched_on
        FROM {table})"""


def latest(table: str, condition: str = "true") -> str:
    return f"""(
        SELECT * FROM {normalise_bars(table)} WHERE timestamp IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY ticker, timestamp ORDER BY seq DESC) = 1)"""


def daily_closes(bars_sql: str) -> str:
    return f"""(
        SELECT ticker, {to_exchange_date("timestamp")} AS trade_date,
               last(close ORDER BY timestamp, seq) AS close
        FROM {bars_sql} WHERE {positive("close")} GROUP BY ALL)"""


VALUE_COLUMNS = "open, high, low, close, volume, vwap, transactions"
BAR_COLUMNS = f"ticker, timestamp, {VALUE_COLUMNS}"
MONTH_COLUMNS = (
    "CAST(year(timestamp) AS INT) AS year, CAST(month(timestamp) AS INT) AS month"
)
MONTH_START = "CAST(date_trunc('month', timestamp) AS DATE)"

BY_TIME = "PARTITION BY ticker ORDER BY timestamp"
BY_DAY = "PARTITION BY ticker ORDER BY trade_date"

UNIVERSE_FILTER = "(market = 'stocks' AND type = 'CS' AND active AND primary_exchange IN ('XNYS', 'XNAS'))"
UNIVERSE = f"(SELECT DISTINCT ticker FROM tickers_raw WHERE {UNIVERSE_FILTER})"
DIM = f"""(
    SELECT ticker, name, primary_exchange, type, active, cik, currency_name
    FROM tickers_raw WHERE {UNIVERSE_FILTER}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY primary_exchange <> 'XNYS', seq) = 1)"""

BARS = normalise_bars("raw_bars")
TIMESTAMPED_BARS = f"(SELECT * FROM {BARS} WHERE timestamp IS NOT NULL)"
STORED_BARS = f"(SELECT * FROM {TIMESTAMPED_BARS} WHERE ticker <> '')"
LATEST_STORED_BARS = latest("raw_bars", "ticker <> ''")
LATEST_UPDATES = latest("bar_updates", "ticker <> ''")
MERGED_BARS = f"""(
    SELECT *, true AS is_update FROM {LATEST_UPDATES}
    UNION ALL
    SELECT *, false FROM {LATEST_STORED_BARS}
    ANTI JOIN {LATEST_UPDATES} USING (ticker, timestamp))"""

HOURLY_CLOSES = latest("raw_bars", positive("close"))
HOURLY_RETURNS = f"""(
    SELECT *, close / lag(close) OVER ({BY_TIME}) - 1 AS r FROM {HOURLY_CLOSES})"""
VALID_OHLC_BARS = latest(
    "raw_bars",
    f"""{positive("low")} AND {positive("high")}
        AND open BETWEEN low AND high AND close BETWEEN low AND high""",
)

DAILY_CLOSES = daily_closes(TIMESTAMPED_BARS)
DAILY_RETURNS = f"""(
    SELECT ticker, trade_date, close / lag(close) OVER ({BY_DAY}) - 1 AS r
    FROM {DAILY_CLOSES} QUALIFY row_number() OVER ({BY_DAY}) > 1)"""
MONTHLY_RETURNS = f"""(
    WITH closes AS (
        SELECT ticker, {MONTH_START} AS month_start, last(close ORDER BY timestamp, seq) AS close
        FROM {TIMESTAMPED_BARS} WHERE {positive("close")} GROUP BY ALL)
    SELECT b.ticker, b.month_start, b.close / a.close - 1 AS r
    FROM closes a JOIN closes b
      ON a.ticker = b.ticker AND a.month_start + INTERVAL 1 MONTH = b.month_start)"""
TRADED_DAYS = f"""(
    SELECT DISTINCT ticker, {to_exchange_date("timestamp")} AS trade_date FROM {TIMESTAMPED_BARS})"""

TRADES = f"""(
    SELECT DISTINCT trade_id, ticker, timezone('UTC', timestamp) AS traded_at, price, size,
           timezone('UTC', reported_at) AS reported_at
    FROM trades WHERE {positive("price")} AND size > 0)"""
TRADE_BAR_AGGREGATES = """
    first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY traded_at, trade_id) AS close, CAST(sum(size) AS DOUBLE) AS volume,
    sum(price * size) / sum(size) AS vwap, count(*) AS transactions"""

SPLITS = """(
    SELECT ticker, ex_date, CAST(split_from AS DOUBLE) / split_to AS ratio
    FROM (SELECT DISTINCT * FROM splits)
    WHERE ex_date IS NOT NULL AND split_from > 0 AND split_to > 0)"""


def cumulative_split_factor(ticker: str, as_of_date: str) -> str:
    """Return SQL for the product of a ticker's split ratios up to and including ``as_of_date``."""
    effective_splits_sql = (
        f"{SPLITS} s WHERE s.ticker = {ticker} AND s.ex_date <= {as_of_date}"
    )
    return f"coalesce((SELECT product(ratio) FROM {effective_splits_sql}), 1)"
