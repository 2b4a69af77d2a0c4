"""DuckDB reference queries for the ingestion jobs."""

from barlake.plans.inputs_sql import (
    BAR_COLUMNS,
    DIM,
    MONTH_COLUMNS,
    MONTH_START,
    STORED_BARS,
    TIMESTAMPED_BARS,
    UNIVERSE,
)


def _extract_json_number(field: str) -> str:
    return f"""CASE WHEN json_type(bar, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN CAST(json_extract(bar, '$.{field}') AS DOUBLE) END"""


_REQUESTS = """(
    WITH calls AS (
        SELECT *, row_number() OVER (PARTITION BY ticker, from_date, to_date ORDER BY response_id)
               AS attempts
        FROM bar_responses QUALIFY attempts <= 3),
    final AS (
        SELECT *, CASE WHEN outcome = 'ok' AND json_valid(body) THEN body END AS document
        FROM calls
        QUALIFY row_number() OVER (
            PARTITION BY ticker, from_date, to_date
            ORDER BY CASE WHEN outcome <> 'bad_response' THEN attempts END NULLS LAST, attempts DESC
        ) = 1)
    SELECT ticker, from_date, to_date, attempts,
           json_type(document) IS DISTINCT FROM 'OBJECT' AS failed,
           coalesce(json_extract(document, '$.results[*]'), []) AS results
    FROM final)"""

REFRESH_TICKER_DIM_SQL = f"SELECT * FROM {DIM}"

BACKFILLED_BARS = f"""(
    SELECT * FROM {STORED_BARS} SEMI JOIN {UNIVERSE} USING (ticker)
    WHERE CAST(timestamp AS DATE) BETWEEN '2016-03-30' AND '2026-03-27')"""

BACKFILL_UNIVERSE_SQL = f"""
SELECT ticker, {MONTH_COLUMNS}, count(*) AS n_bars,
       min(timestamp) AS first_bar, max(timestamp) AS last_bar
FROM {BACKFILLED_BARS} GROUP BY ALL"""

BACKFILL_NAMED_TICKERS_SQL = f"""
SELECT {BAR_COLUMNS} FROM {STORED_BARS}
WHERE ticker IN ('ZAQO', 'VOQE.B', 'X:ZOQUSD', '00417', 'NOSUCH')
  AND CAST(timestamp AS DATE) BETWEEN '2024-01-01' AND '2024-06-01'"""

FETCH_BARS_BULK_SQL = f"""
SELECT ticker, epoch_ms(CAST({_extract_json_number("timestamp")} AS BIGINT)) AS timestamp,
       {_extract_json_number("open")} AS open, {_extract_json_number("high")} AS high, {_extract_json_number("low")} AS low,
       {_extract_json_number("close")} AS close, {_extract_json_number("volume")} AS volume, {_extract_json_number("vwap")} AS vwap,
       CAST({_extract_json_number("transactions")} AS BIGINT) AS transactions
FROM (SELECT ticker, unnest(results) AS bar FROM {_REQUESTS})"""

FETCH_REPORT_SQL = f"""
SELECT ticker, from_date, to_date,
       CASE WHEN failed THEN 'failed' WHEN len(results) = 0 THEN 'empty' ELSE 'ok' END AS status,
       CAST(attempts AS INT) AS attempts, len(results) AS n_bars
FROM {_REQUESTS}"""

TICKER_FETCH_SUMMARY_SQL = f"""
SELECT ticker, count(*) AS n_requests, count(*) FILTER (status = 'failed') AS n_failed,
       count(*) FILTER (status = 'empty') AS n_empty, CAST(sum(attempts) AS BIGINT) AS n_calls,
       CAST(sum(n_bars) AS BIGINT) AS n_bars
FROM ({FETCH_REPORT_SQL}) GROUP BY ticker"""

BACKFILL_FROM_RESPONSES_SQL = f"""
WITH requests AS (
    SELECT ticker, count(*) AS n_requests, count(*) FILTER (failed) AS n_failed
    FROM {_REQUESTS} GROUP BY ALL),
stored AS (
    SELECT ticker, count(timestamp) AS n_bars, count(DISTINCT {MONTH_START}) AS n_months
    FROM ({FETCH_BARS_BULK_SQL}) WHERE ticker <> '' GROUP BY ALL)
SELECT ticker, coalesce(n_requests, 0) AS n_requests, coalesce(n_failed, 0) AS n_failed,
       coalesce(n_bars, 0) AS n_bars, coalesce(n_months, 0) AS n_months
FROM {UNIVERSE} LEFT JOIN requests USING (ticker) LEFT JOIN stored USING (ticker)"""

BACKFILL_GAP_PLAN_SQL = f"""
WITH months AS (
    SELECT CAST(unnest(generate_series(
        date_trunc('month', min(session_date)), max(session_date), INTERVAL 1 MONTH)) AS DATE) AS m
    FROM market_days),
held AS (SELECT DISTINCT ticker, m FROM {TIMESTAMPED_BARS} JOIN months ON m = {MONTH_START}),
needed AS (
    (SELECT ticker, m FROM {UNIVERSE}, months EXCEPT SELECT * FROM held)
    UNION SELECT ticker, max(m) FROM held SEMI JOIN {UNIVERSE} USING (ticker) GROUP BY ticker),
runs AS (
    SELECT *, year(m) * 12 + month(m) - row_number() OVER (PARTITION BY ticker ORDER BY m) AS run
    FROM needed)
SELECT ticker, min(m) AS from_date, last_day(max(m)) AS to_date, CAST(count(*) AS INT) AS n_months
FROM runs GROUP BY ticker, run"""
