"""Declared schemas of the input tables and of the layers that the refresh writes."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP_NTZ = TimestampNTZType()
STRING = StringType()

BAR_KEY = ["ticker", "date"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV_COLUMNS = [*PRICE_COLUMNS, "volume"]


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from existing fields followed by new nullable ones."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


_OHLCV_SCHEMA = schema(open=DOUBLE, high=DOUBLE, low=DOUBLE, close=DOUBLE, volume=LONG)

BARS_SCHEMA = schema(*schema(date=DATE), *_OHLCV_SCHEMA, ticker=STRING)
BAR_FEED_SCHEMA = schema(
    *schema(delivery_id=LONG, ticker=STRING, date=DATE),
    *_OHLCV_SCHEMA,
    quoted_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

INPUT_SCHEMAS = {
    "bars": BARS_SCHEMA,
    "bar_feed": BAR_FEED_SCHEMA,
    "vendor_files": schema(
        file_id=LONG, ticker=STRING, fetched_at=TIMESTAMP_NTZ, content=STRING
    ),
    "universes": schema(universe_id=LONG, position=INT, ticker=STRING),
    "listings": schema(
        ticker=STRING,
        company=STRING,
        exchange=STRING,
        sector=STRING,
        listed_on=DATE,
        delisted_on=DATE,
        successor=STRING,
    ),
    "corporate_actions": schema(
        action_id=LONG, ticker=STRING, ex_date=DATE, kind=STRING, amount=DOUBLE
    ),
    "page_requests": schema(
        request_id=LONG, requested_at=TIMESTAMP_NTZ, page=STRING, ticker=STRING
    ),
    "trading_days": schema(date=DATE, opens_at=TIMESTAMP_NTZ, closes_at=TIMESTAMP_NTZ),
}
