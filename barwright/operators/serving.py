"""Serving-layer queries for dashboard pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.names import deduplicate_column_names
from barwright.functions.series import DAILY
from barwright.functions.times import last_published_day
from barwright.operators.bars import (
    CLOSE_DEDUP_ORDER,
    filter_universe,
    deduplicate_bars,
)
from barwright.operators.indicators import with_returns
from barwright.scaling.groups import deduplicate_by_key
from barwright.scaling.joins import as_of_join

SUMMARY_COLUMNS = (
    "date",
    "close",
    "daily_return",
    "sharpe_ratio",
    "volatility_30d",
    "max_drawdown",
)


def ticker_history(kpis: DataFrame, ticker: str) -> DataFrame:
    """Return all rows for a ticker in date order, numbered by ``position``."""
    return (
        _filter_ticker(kpis, ticker)
        .withColumn("position", DAILY.row_number())
        .orderBy("date")
    )


def price_trend(kpis: DataFrame, ticker: str) -> DataFrame:
    """Return a ticker's close and both moving averages."""
    return _filter_ticker(kpis, ticker).select("date", "close", "ma7", "ma30")


def get_risk_series(kpis: DataFrame, ticker: str) -> DataFrame:
    """Return a ticker's RSI, volatility and drawdown."""
    return _filter_ticker(kpis, ticker).select(
        "date", "rsi", "volatility_30d", "max_drawdown"
    )


def latest_snapshot(kpis: DataFrame) -> DataFrame:
    """Return the summary KPIs from each ticker's latest row, even if they are null."""
    return deduplicate_by_key(
        kpis, ["ticker"], ["date"], columns=["ticker", *SUMMARY_COLUMNS]
    )


def returns_pivot(bars: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot returns to one row per market date and one column per ticker, in the given order.

    Column names are lowercased, and collisions get a numeric suffix, as in ``acme_2``.
    Only the requested tickers' bars are shuffled; other bars contribute only their dates.
    """
    tickers = list(dict.fromkeys(tickers))
    dates = bars.select("date").distinct()
    if not tickers:
        return dates
    returns = with_returns(
        deduplicate_bars(filter_universe(bars, tickers), CLOSE_DEDUP_ORDER)
    )
    # Pivot on list position so that dots and backticks in tickers don't break Spark's column resolution.
    pivoted = (
        returns.withColumn("place", F.array_position(F.lit(tickers), F.col("ticker")))
        .groupBy("date")
        .pivot("place", list(range(1, len(tickers) + 1)))
        .max("daily_return")
    )
    return dates.join(pivoted, "date", "left").toDF(
        *deduplicate_column_names(["date", *map(str.lower, tickers)])
    )


def join_requests_to_kpis(requests: DataFrame, kpis: DataFrame) -> DataFrame:
    """Deduplicate requests and join each to the latest summary KPIs published as of the request time."""
    distinct_requests = requests.select(
        "request_id", "requested_at", "ticker"
    ).distinct()
    summary_kpis = kpis.select("ticker", *SUMMARY_COLUMNS)
    joined = as_of_join(
        distinct_requests,
        summary_kpis,
        "ticker",
        "date",
        last_published_day("requested_at"),
    )
    return joined.select(
        *distinct_requests.columns, *(f"known.{name}" for name in SUMMARY_COLUMNS)
    )


def _filter_ticker(kpis: DataFrame, ticker: str) -> DataFrame:
    return kpis.filter(F.col("ticker") == ticker)
