"""Explicit schemas for all input and stored data. Readers never rely on schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the keyword ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


PRICE_COLUMNS = ("open", "high", "low", "close")

# Numeric bar columns, in storage order.
BAR_VALUES = record(
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    vwap=DOUBLE,
    transactions=LONG,
)
BAR = record(record(ticker=STRING, timestamp=TIMESTAMP), BAR_VALUES)

# The vendor's timestamp is the bar's start time in epoch milliseconds.
VENDOR_BAR = record(record(ticker=STRING, timestamp=LONG), BAR_VALUES)
LANDED_BAR = record(record(seq=LONG), VENDOR_BAR, otc=BOOLEAN, fetched_at=TIMESTAMP)

BAR_RESPONSE = record(
    response_id=LONG,
    ticker=STRING,
    from_date=DATE,
    to_date=DATE,
    outcome=STRING,
    body=STRING,
    received_at=TIMESTAMP,
)

TRADE = record(
    trade_id=LONG,
    ticker=STRING,
    timestamp=TIMESTAMP,
    price=DOUBLE,
    size=LONG,
    reported_at=TIMESTAMP,
)

LISTED_SYMBOL = record(
    ticker=STRING,
    name=STRING,
    market=STRING,
    locale=STRING,
    primary_exchange=STRING,
    type=STRING,
    active=BOOLEAN,
    cik=STRING,
    currency_name=STRING,
)
LISTING = record(record(seq=LONG), LISTED_SYMBOL)
LISTING_PULL = record(record(seq=LONG, pulled_on=DATE), LISTED_SYMBOL)

# Listing columns retained in the ticker dimension table, in storage order.
DIM = record(
    ticker=STRING,
    name=STRING,
    primary_exchange=STRING,
    type=STRING,
    active=BOOLEAN,
    cik=STRING,
    currency_name=STRING,
)

_AMOUNT = record(value=DOUBLE, unit=STRING)
REPORT = record(
    start_date=DATE,
    end_date=DATE,
    filing_date=DATE,
    financials=record(
        balance_sheet=record(equity=_AMOUNT, assets=_AMOUNT, liabilities=_AMOUNT)
    ),
)
FILING = record(record(seq=LONG, ticker=STRING, timeframe=STRING), REPORT)

TICKER_DETAILS = record(seq=LONG, ticker=STRING, as_of=DATE, market_cap=DOUBLE)
SPLIT = record(ticker=STRING, ex_date=DATE, split_from=INT, split_to=INT)
MARKET_DAY = record(session_date=DATE, open_at=TIMESTAMP, close_at=TIMESTAMP)
