"""Test helpers for building small inputs and comparing results."""

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake import schemas
from barlake.functions.dates import parse_utc_timestamp
from barlake.functions.literals import create_local_df
from barlake.operators.bars import normalise_bars
from barlake.session import MAX_GROUP_ROWS_KEY
from barlake.sources.tables import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")
DAILY_CLOSE_SCHEMA = schemas.record(
    ticker=schemas.STRING, trade_date=schemas.DATE, close=schemas.DOUBLE
)

# Split groups of more than seven rows to exercise the path taken by million-row groups on a cluster.
SMALL_GROUPS_CONF = {MAX_GROUP_ROWS_KEY: "7"}

# A session time zone whose dates and hours differ from both UTC and exchange time.
NON_UTC_TIME_ZONE_CONF = {"spark.sql.session.timeZone": "Australia/Adelaide"}


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(text: str) -> datetime:
    return parse_utc_timestamp(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def to_epoch_millis(text: str) -> int:
    return round(at(text).timestamp() * 1000)


def table(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from records. ``seq`` defaults to the row number, other fields to null."""
    numbered = [{"seq": seq, **record} for seq, record in enumerate(records, start=1)]
    return create_local_df(
        spark, [[r.get(name) for name in schema.names] for r in numbered], schema
    )


def bar(ticker: str, time: str | None, close: float | None = 10.0, **fields) -> dict:
    """Build a valid vendor bar with all prices set to ``close``. ``fields`` override the defaults."""
    prices = dict.fromkeys((*schemas.PRICE_COLUMNS, "vwap"), close)
    defaults = {"volume": 100.0, "transactions": 1, "fetched_at": at("2024-07-01")}
    return {
        "ticker": ticker,
        "timestamp": time and to_epoch_millis(time),
        **prices,
        **defaults,
        **fields,
    }


def bars(spark: SparkSession, *records: Mapping) -> DataFrame:
    return normalise_bars(
        table(spark, schemas.LANDED_BAR, records), keep=("seq", "fetched_at")
    )


def hourly_bars(
    spark: SparkSession, closes: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Build consecutive hourly bars from each ticker's closing prices."""
    start = at("2024-01-02")
    records = [
        bar(ticker, (start + timedelta(hours=i)).isoformat(), float(close))
        for ticker, values in closes.items()
        for i, close in enumerate(values)
    ]
    return bars(spark, *records)


def daily(
    spark: SparkSession, closes: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build consecutive daily closes per ticker, starting on 2023-01-01. ``None`` skips a day."""
    records = [
        (ticker, day("2023-01-01") + timedelta(days=i), float(close))
        for ticker, values in closes.items()
        for i, close in enumerate(values)
        if close is not None
    ]
    return create_local_df(spark, records, DAILY_CLOSE_SCHEMA)


def make_trade(trade_id: int, time: str, price: float | None = 10.0, **fields) -> dict:
    defaults = {
        "ticker": "A",
        "size": 1,
        "timestamp": at(time),
        "reported_at": at(time),
    }
    return {"trade_id": trade_id, "price": price, **defaults, **fields}


def symbol(ticker: str, exchange: str | None = "XNYS", **fields) -> dict:
    """Build a listing row that passes the universe filter. ``fields`` override the defaults."""
    defaults = {
        "name": f"{ticker} Inc.",
        "market": "stocks",
        "type": "CS",
        "active": True,
    }
    return {"ticker": ticker, "primary_exchange": exchange, **defaults, **fields}


def collect_in_order(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in Spark's output order, with timestamps in UTC."""
    arrow_table = df.toArrow().select(columns or df.columns)
    return [tuple(record.values()) for record in arrow_table.to_pylist()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted in ascending order, nulls first."""
    return sorted(
        collect_in_order(df, *columns),
        key=lambda row: [(x is not None, x) for x in row],
    )


def list_data_files(directory: str | Path) -> list[str]:
    paths = Path(directory).rglob("*.parquet")
    return sorted(str(path.relative_to(directory)) for path in paths if path.is_file())


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@cache
def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``.

    The files are read with Arrow because DuckDB infers from Parquet statistics that there are no NaNs.
    """
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def _normalize_for_comparison(result: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    result = result.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in result.schema])
    )
    sort_fields = sorted(
        result.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return result.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, ignoring row order and comparing floats to about nine digits."""
    actual, expected = (
        _normalize_for_comparison(
            result.toArrow() if isinstance(result, DataFrame) else result
        )
        for result in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=f"nulls of {name}"
        )
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=2e-9, err_msg=name
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )
