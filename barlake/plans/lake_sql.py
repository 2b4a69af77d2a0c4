"""DuckDB SQL equivalents of the lake jobs."""

from barlake import schemas
from barlake.plans.inputs_sql import (
    BAR_COLUMNS,
    BY_DAY,
    DIM,
    LATEST_STORED_BARS,
    LATEST_UPDATES,
    MERGED_BARS,
    MONTH_COLUMNS,
    MONTH_START,
    STORED_BARS,
    TRADES,
    UNIVERSE,
    VALUE_COLUMNS,
    daily_closes,
    normalise_bars,
    positive,
    cumulative_split_factor,
)

LAKE_WRITE_BARS_SQL = f"""
SELECT count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers,
       count(DISTINCT (ticker, {MONTH_START})) AS n_partitions,
       (SELECT count(*) FROM raw_bars) - count(*) AS n_rejected
FROM {STORED_BARS}"""

LAKE_OVERWRITE_MONTHS_SQL = f"""
WITH earlier AS (
    SELECT ticker, {MONTH_COLUMNS}, count(*) AS n, min(timestamp) AS lo, max(timestamp) AS hi
    FROM {STORED_BARS} GROUP BY ALL),
later AS (
    SELECT ticker, {MONTH_COLUMNS}, count(*) AS n, min(timestamp) AS lo, max(timestamp) AS hi
    FROM {normalise_bars("bar_updates")} WHERE timestamp IS NOT NULL AND ticker <> '' GROUP BY ALL)
SELECT ticker, year, month, later.n IS NOT NULL AS replaced, coalesce(earlier.n, 0) AS n_before,
       coalesce(later.n, earlier.n) AS n_after, coalesce(later.lo, earlier.lo) AS first_bar,
       coalesce(later.hi, earlier.hi) AS last_bar
FROM earlier FULL JOIN later USING (ticker, year, month)"""

LAKE_UPSERT_BARS_SQL = f"SELECT {BAR_COLUMNS} FROM {MERGED_BARS}"

LAKE_READ_RANGE_SQL = f"""
SELECT {BAR_COLUMNS} FROM {STORED_BARS} WHERE timestamp BETWEEN '2024-01-01' AND '2024-02-01'"""

LAKE_READ_TICKERS_SQL = f"""
SELECT {BAR_COLUMNS} FROM {STORED_BARS}
WHERE ticker IN ('ZAQO', 'VOQE.B', 'X:ZOQUSD', '00417', 'qevu', 'NOSUCH')
  AND CAST(timestamp AS DATE) BETWEEN '2023-11-15' AND '2024-02-29'"""

LAKE_LIST_TICKERS_SQL = f"""
SELECT ticker, row_number() OVER (ORDER BY ticker) AS position FROM {STORED_BARS} GROUP BY ticker"""

LAKE_ROUND_TRIP_CHECK_SQL = f"""
SELECT ticker, count(*) AS n_written, count(*) FILTER (timestamp <= '2024-02-01') AS n_read,
       n_written - n_read AS n_missing, n_missing = 0 AS matches
FROM {STORED_BARS} WHERE CAST(timestamp AS DATE) BETWEEN '2024-01-01' AND '2024-02-01'
GROUP BY ticker"""

LAKE_LOAD_TRADE_BARS_SQL = f"""
SELECT ticker, count(DISTINCT timestamp) AS n_bars, count(DISTINCT {MONTH_START}) AS n_months,
       min(timestamp) AS first_bar, max(timestamp) AS last_bar
FROM (SELECT ticker, date_trunc('minute', traded_at) AS timestamp FROM {TRADES} WHERE ticker <> '')
SEMI JOIN {UNIVERSE} USING (ticker) GROUP BY ticker"""

# Omits the file count, which depends on how Spark splits each month into files.
COMPACT_MONTHS_SQL = f"""
SELECT {MONTH_COLUMNS}, count(*) AS n_bars, count(DISTINCT ticker) AS n_tickers,
       coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS volume,
       min(timestamp) AS first_bar, max(timestamp) AS last_bar
FROM {STORED_BARS} GROUP BY ALL"""

LAKE_COMPARE_ENVS_SQL = f"""
WITH prod AS (SELECT ticker, timestamp, row({VALUE_COLUMNS}) AS was FROM {LATEST_STORED_BARS}),
dev AS (SELECT ticker, timestamp, row({VALUE_COLUMNS}) AS becomes FROM {LATEST_UPDATES})
SELECT ticker, {MONTH_COLUMNS},
       count(*) FILTER (prod.ticker IS NULL) AS n_added,
       count(*) FILTER (dev.ticker IS NULL) AS n_lost,
       count(*) FILTER (was IS NOT DISTINCT FROM becomes) AS n_same,
       count(*) - n_added - n_lost - n_same AS n_changed
FROM prod FULL JOIN dev USING (ticker, timestamp)
GROUP BY 1, 2, 3 HAVING count(dev.ticker) > 0"""

REFRESH_DAILY_FEATURES_SQL = f"""
WITH rebuilt AS (
    SELECT *, close / lag(close) OVER days - 1 AS daily_return,
           close / lag(close, 20) OVER days - 1 AS momentum
    FROM {daily_closes(MERGED_BARS)} WINDOW days AS ({BY_DAY}))
SELECT rebuilt.*, earlier.close AS old_close
FROM rebuilt LEFT JOIN {daily_closes(LATEST_STORED_BARS)} earlier USING (ticker, trade_date)"""

_LAKE_AND_STALE_MIRROR = f"""(
    SELECT {BAR_COLUMNS}, true AS in_primary FROM {LATEST_UPDATES}
    UNION ALL
    SELECT {BAR_COLUMNS}, true FROM {STORED_BARS}
    ANTI JOIN {LATEST_UPDATES} USING (ticker, timestamp)
    UNION ALL
    SELECT {BAR_COLUMNS}, false FROM {STORED_BARS})"""

# Omits the digests, whose format is specific to this library.
MIRROR_STATUS_SQL = f"""
WITH counted AS (
    SELECT {BAR_COLUMNS}, count(*) FILTER (in_primary) AS ours, count(*) - ours AS theirs
    FROM {_LAKE_AND_STALE_MIRROR} GROUP BY {BAR_COLUMNS})
SELECT ticker, {MONTH_COLUMNS},
       if(sum(theirs) = 0, 'missing', if(bool_and(ours = theirs), 'same', 'changed')) AS status,
       CAST(sum(ours) AS BIGINT) AS n_primary, CAST(sum(theirs) AS BIGINT) AS n_mirror
FROM counted GROUP BY ALL"""

LAKE_EXPORT_PLAIN_SQL = f"""
SELECT 'prod/bars/hourly/ticker=' || array_to_string([
           if(c IN ('%', '/') OR ord(c) < 32 OR ord(c) = 127, printf('%%%02X', ord(c)), c)
           FOR c IN string_split(ticker, '')], '')
       || strftime(timestamp, '/year=%Y/month=%m/data.parquet') AS path,
       count(*) AS n_rows, min(timestamp) AS first_bar, max(timestamp) AS last_bar,
       coalesce(sum(volume) FILTER (isfinite(volume)), 0) AS volume
FROM {STORED_BARS} GROUP BY path
UNION ALL
SELECT 'prod/dim/tickers.parquet', count(*), NULL, NULL, NULL FROM {DIM} HAVING count(*) > 0"""


def _differs_from_mirror(expr: str) -> str:
    sorted_list = f"list({expr} ORDER BY {expr})"
    return f"{sorted_list} FILTER (in_primary) IS DISTINCT FROM {sorted_list} FILTER (NOT in_primary)"


_DIFFERING_FIELDS = ", ".join(
    f"if({_differs_from_mirror(name)}, '{name}', NULL)"
    for name in schemas.BAR_VALUES.names
)

LAKE_LOCATE_CHANGES_SQL = f"""
SELECT ticker, timestamp,
       if(bool_and(in_primary), 'missing', if(bool_or(in_primary), 'changed', 'surplus')) AS status,
       count(*) FILTER (in_primary) AS n_primary, count(*) - n_primary AS n_mirror,
       if(n_primary = n_mirror, concat_ws(',', {_DIFFERING_FIELDS}), NULL) AS fields
FROM {_LAKE_AND_STALE_MIRROR} GROUP BY ticker, timestamp
HAVING {_differs_from_mirror(f"struct_pack({VALUE_COLUMNS})")}"""

LAKE_MERGE_ACROSS_SPLITS_SQL = f"""
WITH factored AS (
    SELECT *, {cumulative_split_factor("b.ticker", "DATE '2024-07-08'")}
              / {cumulative_split_factor("b.ticker", "b.fetched_on")} AS f
    FROM {MERGED_BARS} b)
SELECT ticker, timestamp, open * f AS open, high * f AS high, low * f AS low, close * f AS close,
       volume / f AS volume, vwap * f AS vwap, transactions
FROM factored"""

LAKE_PRICE_SHIFTS_SQL = f"""
WITH moves AS (
    SELECT ticker, {MONTH_COLUMNS}, ln(later.close) - ln(earlier.close) AS move,
           floor(move / 0.005 + 0.5) AS step
    FROM {LATEST_STORED_BARS} earlier JOIN {LATEST_UPDATES} later USING (ticker, timestamp)
    WHERE {positive("earlier.close")} AND {positive("later.close")}),
candidates AS (
    SELECT ticker, year, month, centre, count(*) AS n_compared,
           count(*) FILTER (abs(step - centre) <= 1) AS n_agreeing,
           avg(move) FILTER (abs(step - centre) <= 1) AS shift
    FROM (SELECT DISTINCT ticker, year, month, step AS centre FROM moves)
    JOIN moves USING (ticker, year, month) GROUP BY ALL)
SELECT ticker, year, month, n_compared, n_agreeing, exp(shift) AS ratio,
       n_agreeing >= 3 AND 2 * n_agreeing > n_compared AND abs(shift) >= 0.015 AS is_shifted
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY ticker, year, month ORDER BY n_agreeing DESC, abs(centre), centre) = 1"""

LAKE_CHANGE_LOG_SQL = f"""
WITH stored AS (SELECT ticker, timestamp, row({VALUE_COLUMNS}) AS was FROM {LATEST_STORED_BARS}),
updates AS (SELECT ticker, timestamp, row({VALUE_COLUMNS}) AS becomes FROM {LATEST_UPDATES}),
months AS (
    SELECT ticker, {MONTH_COLUMNS}, count(stored.ticker) AS n_stored, count(*) AS n_merged,
           bool_or(was IS DISTINCT FROM becomes) FILTER (updates.ticker IS NOT NULL) AS differs
    FROM stored FULL JOIN updates USING (ticker, timestamp) GROUP BY 1, 2, 3)
SELECT 1 AS write, ticker, year, month, 'added' AS change, 0 AS n_before, n_stored AS n_after
FROM months WHERE n_stored > 0
UNION ALL
SELECT 1 + CAST(EXISTS (FROM stored) AS INT), ticker, year, month,
       if(n_stored = 0, 'added', if(differs, 'changed', 'same')), n_stored, n_merged
FROM months WHERE differs IS NOT NULL"""

LAKE_ROLL_BACK_SQL = f"""
WITH earlier AS (
    SELECT ticker, {MONTH_COLUMNS}, count(*) AS n, sum(volume) FILTER (isfinite(volume)) AS total
    FROM {STORED_BARS} GROUP BY ALL),
later AS (
    SELECT ticker, {MONTH_COLUMNS}, count(*) AS n
    FROM {normalise_bars("bar_updates")} WHERE timestamp IS NOT NULL AND ticker <> '' GROUP BY ALL)
SELECT ticker, year, month, coalesce(later.n, earlier.n) AS n_overwritten,
       coalesce(earlier.n, 0) AS n_restored, coalesce(total, 0) AS volume_restored
FROM earlier FULL JOIN later USING (ticker, year, month)"""

_OVERWRITTEN_BARS = f"""(
    SELECT * FROM (
        SELECT *, 1 AS write FROM {LATEST_STORED_BARS} UNION ALL SELECT *, 2 FROM {LATEST_UPDATES})
    QUALIFY write = max(write) OVER (PARTITION BY ticker, {MONTH_START}))"""

CATCH_UP_DAILY_FEATURES_SQL = f"""
SELECT *, close / lag(close) OVER days - 1 AS daily_return,
       close / lag(close, 20) OVER days - 1 AS momentum
FROM {daily_closes(_OVERWRITTEN_BARS)} WINDOW days AS ({BY_DAY})"""
