"""Helpers for building small input tables in tests."""

import datetime
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.schemas import INPUT_SCHEMAS

FIRST_DAY = datetime.date(2024, 1, 1)


def day(offset: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(days=offset)


def at(date: datetime.date, hours: float, seconds: float = 0) -> datetime.datetime:
    midnight = datetime.datetime.combine(date, datetime.time())
    return midnight + datetime.timedelta(hours=hours, seconds=seconds)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the input schema for ``table_name``. Columns omitted from a row are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_bar(
    ticker: str | None, date: datetime.date | None, close: float | None, **values
) -> dict:
    prices = dict.fromkeys(["open", "high", "low", "close"], close)
    return {"ticker": ticker, "date": date, "volume": 1_000, **prices, **values}


def series(**closes: Iterable[float | None]) -> list[dict]:
    """Build bars on consecutive days from each ticker's closing prices."""
    return [
        make_bar(ticker, day(i), close)
        for ticker, prices in closes.items()
        for i, close in enumerate(prices)
    ]


def make_delivery(
    delivery_id: int, ticker, date, close, quoted_at, received_at=None, **values
) -> dict:
    timestamps = {"quoted_at": quoted_at, "received_at": received_at or quoted_at}
    return make_bar(
        ticker, date, close, delivery_id=delivery_id, **timestamps, **values
    )


def lists(*universes: Iterable[str]) -> list[dict]:
    """Build universe membership rows from ticker lists, assigning universe IDs from 1."""
    return [
        {"universe_id": universe_id, "position": 10 * position, "ticker": ticker}
        for universe_id, tickers in enumerate(universes, start=1)
        for position, ticker in enumerate(tickers)
    ]


def make_vendor_file(
    file_id: int, ticker: str, content: str | None, fetched_day: int = 0
) -> dict:
    return {
        "file_id": file_id,
        "ticker": ticker,
        "fetched_at": at(day(fetched_day), 8),
        "content": content,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [
        tuple(row)
        for row in selected_df.orderBy(
            *range(1, len(selected_df.columns) + 1)
        ).collect()
    ]
