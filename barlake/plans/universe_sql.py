"""DuckDB reference queries for the universe jobs."""

from barlake.plans.inputs_sql import UNIVERSE_FILTER, DIM

_SCOPES = "(VALUES ('all'), ('universe')) scopes(scope)"
_UNPIVOTED_LISTING = f"""(
    SELECT scope, column_name, value
    FROM (SELECT scope, tickers_raw.* REPLACE (CAST(active AS VARCHAR) AS active)
          FROM tickers_raw JOIN {_SCOPES} ON scope = 'all' OR {UNIVERSE_FILTER})
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        ticker, name, market, locale, primary_exchange, type, active, cik, currency_name)))"""

_NUMBERED_PULLS = """(
    SELECT pulled_on, row_number() OVER (ORDER BY pulled_on) AS pull
    FROM listing_pulls GROUP BY pulled_on)"""

UNIVERSE_COLUMN_PROFILE_SQL = f"""
WITH wanted AS (
    SELECT scope, unnest(['ticker', 'name', 'market', 'locale', 'primary_exchange', 'type',
                          'active', 'cik', 'currency_name']) AS column_name
    FROM {_SCOPES}),
counts AS (
    SELECT scope, column_name, if(column_name = 'active', 'boolean', 'string') AS data_type,
           count(cells.scope) AS n_rows, n_rows - count(value) AS n_null, count(value) AS n_filled
    FROM wanted LEFT JOIN {_UNPIVOTED_LISTING} cells USING (scope, column_name) GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY scope ORDER BY n_null DESC, column_name) AS INT)
          AS position
FROM counts"""

UNIVERSE_CATEGORY_COUNTS_SQL = f"""
SELECT scope, column_name, value, count(*) AS n_rows,
       CAST(row_number() OVER (PARTITION BY scope, column_name ORDER BY count(*) DESC, value)
            AS INT) AS position
FROM {_UNPIVOTED_LISTING} WHERE value IS NOT NULL AND column_name NOT IN ('ticker', 'name', 'cik')
GROUP BY 1, 2, 3"""

DIM_CIK_COVERAGE_SQL = f"""
SELECT count(*) AS n_tickers, count(cik) AS n_with_cik,
       round_even(1000 * count(cik) / nullif(count(*), 0), 0) / 10 AS pct_with_cik
FROM {DIM}"""

TICKER_DIM_HISTORY_SQL = f"""
WITH pulls AS {_NUMBERED_PULLS},
dims AS (
    SELECT * FROM listing_pulls JOIN pulls USING (pulled_on) WHERE {UNIVERSE_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY pull, ticker ORDER BY primary_exchange <> 'XNYS', seq) = 1),
runs AS (
    SELECT *, pull - row_number() OVER (
        PARTITION BY ticker, name, primary_exchange, cik, currency_name ORDER BY pull) AS run
    FROM dims),
versions AS (
    SELECT ticker, name, primary_exchange, cik, currency_name, run,
           min(pulled_on) AS valid_from, max(pull) + 1 AS pull
    FROM runs GROUP BY ALL)
SELECT ticker, valid_from, pulled_on AS valid_to, name, primary_exchange, cik, currency_name
FROM versions LEFT JOIN pulls USING (pull)"""

UNIVERSE_CHANGES_SQL = f"""
WITH pulls AS {_NUMBERED_PULLS},
listed AS (SELECT * FROM listing_pulls JOIN pulls USING (pulled_on)),
members AS (SELECT DISTINCT ticker, pull, pulled_on FROM listed WHERE {UNIVERSE_FILTER})
SELECT greatest(m.pulled_on, other.pulled_on) AS pulled_on, m.ticker,
       if(other.pull < m.pull, 'entered', 'left') AS change,
       (SELECT CASE WHEN count(*) = 0 THEN 'unlisted'
                    WHEN count(*) FILTER (active) = 0 THEN 'inactive' ELSE 'filtered' END
        FROM listed l WHERE l.ticker = m.ticker AND l.pull = other.pull) AS reason
FROM members m JOIN pulls other ON abs(other.pull - m.pull) = 1
WHERE NOT EXISTS (SELECT 1 FROM members x WHERE x.ticker = m.ticker AND x.pull = other.pull)"""

SYMBOL_LINEAGE_SQL = """
WITH RECURSIVE carried AS (
    SELECT ticker, nullif(cik, '') AS cik FROM listing_pulls
    UNION SELECT ticker, nullif(cik, '') FROM tickers_raw),
reach(ticker, relative) AS (
    SELECT ticker, ticker FROM carried
    UNION
    SELECT reach.ticker, b.ticker
    FROM reach JOIN carried a ON a.ticker = reach.relative JOIN carried b USING (cik))
SELECT reach.ticker, min(relative) AS family, count(DISTINCT relative) AS n_tickers,
       count(DISTINCT cik) AS n_ciks
FROM reach JOIN carried ON carried.ticker = relative GROUP BY reach.ticker"""
