"""Prepare raw bars: align schemas, filter tickers and dates, and deduplicate by ticker and date."""

import datetime
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.indicators import period_return
from barwright.scaling.groups import (
    find_skewed_groups,
    measure_groups,
    repartition_by_row_count,
)
from barwright.scaling.joins import lookup_join
from barwright.schemas import BAR_KEY, BARS_SCHEMA
from barwright.settings import LOOKBACK_DAYS

# Volume accumulates during the session, so the duplicate with the highest volume is the most
# complete. Prices are only tie-breakers.
BAR_DEDUP_ORDER = ("volume", "close", "high", "low", "open")
CLOSE_DEDUP_ORDER = BAR_DEDUP_ORDER[:2]

# About 40 years of trading days. A ticker with more rows than this probably has many duplicates.
MAX_SERIES_ROWS = 10_000

ROWS_PER_TASK = 1_000_000

# A sequence of ticker symbols, or a DataFrame with a ``ticker`` column.
Tickers = DataFrame | Sequence[str]


def union_bars(sources: Iterable[DataFrame]) -> DataFrame:
    """Union sources by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sources)


def filter_universe(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Filter rows to the given tickers."""
    if isinstance(tickers, DataFrame):
        return df.join(tickers.select("ticker"), "ticker", "left_semi").select(
            *df.columns
        )
    return df.filter(F.col("ticker").isin(list(tickers)))


def in_lookback(as_of: datetime.date, days: int = LOOKBACK_DAYS) -> Column:
    """Return a predicate for ``date`` falling in the ``days`` calendar days before ``as_of``.

    ``as_of`` itself is excluded because its session has not closed yet.
    """
    if days < 1:
        raise ValueError(f"the look-back must be at least one day, not {days}")
    return (F.col("date") >= as_of - datetime.timedelta(days=days)) & (
        F.col("date") < as_of
    )


def filter_lookback(
    df: DataFrame, as_of: datetime.date, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter rows to the lookback window defined by ``in_lookback``."""
    return df.filter(in_lookback(as_of, days))


def deduplicate_bars(
    bars: DataFrame, precedence: Sequence[str] = BAR_DEDUP_ORDER
) -> DataFrame:
    """Return the key and ``precedence`` columns of the highest-precedence bar per ticker and date."""
    deduplicated = bars.groupBy(*BAR_KEY).agg(
        F.max(F.struct(*precedence)).alias("_bar")
    )
    return deduplicated.select(*BAR_KEY, "_bar.*")


def prepare_time_series(
    bars: DataFrame,
    precedence: Sequence[str] = BAR_DEDUP_ORDER,
    tickers: Tickers | None = None,
    series_rows: int = MAX_SERIES_ROWS,
    partitions: int | None = None,
) -> DataFrame:
    """Deduplicate like ``deduplicate_bars``, partitioning by ticker and sorting by date for downstream windows.

    Rows are first counted per ticker to detect skew. Normally there is none, and deduplication shares
    one shuffle with the windows. Skewed tickers are deduplicated by aggregation beforehand. A list of
    ``tickers`` is pushed down to the scan; a DataFrame is joined after the count.
    """
    if tickers is not None and not isinstance(tickers, DataFrame):
        bars = filter_universe(bars, tickers)
    group_sizes = measure_groups(bars, ["ticker"])
    if group_sizes.largest > series_rows:
        flagged = lookup_join(
            bars, find_skewed_groups(bars, ["ticker"], series_rows), ["ticker"], "left"
        )
        is_skewed = F.isnotnull("group_rows")
        bars = deduplicate_bars(flagged.filter(is_skewed), precedence).union(
            flagged.filter(~is_skewed)[[*BAR_KEY, *precedence]]
        )
    if isinstance(tickers, DataFrame):
        bars = filter_universe(bars, tickers)
    if partitions:
        bars = bars.repartition(partitions, "ticker")
    else:
        bars = repartition_by_row_count(
            bars, "ticker", group_sizes.total, ROWS_PER_TASK
        )
    dedup_window = Window.partitionBy("ticker").orderBy("date", *precedence)
    return (
        bars.select(
            *BAR_KEY, *precedence, F.lead("date").over(dedup_window).alias("_next_date")
        )
        .filter("_next_date IS DISTINCT FROM date")
        .drop("_next_date")
    )


def get_daily_bars(bars: DataFrame, partitions: int | None = None) -> DataFrame:
    """Return one full OHLCV bar per ticker and date."""
    return prepare_time_series(bars, partitions=partitions).select(*BARS_SCHEMA.names)


def get_daily_closes(bars: DataFrame, tickers: Tickers | None = None) -> DataFrame:
    """Return one ``volume`` and ``close`` per ticker and date, without reading the other price columns."""
    return prepare_time_series(bars, CLOSE_DEDUP_ORDER, tickers)


def get_ticker_closes(bars: DataFrame, ticker: str) -> DataFrame:
    """Return the daily closes of a single ticker, pushing the filter down to the scan."""
    return deduplicate_bars(bars.filter(F.col("ticker") == ticker), CLOSE_DEDUP_ORDER)


def filter_positive_closes(closes: DataFrame) -> DataFrame:
    """Keep only rows with a positive close, as required for compounding."""
    return closes.filter(F.col("close") > 0)


def compute_daily_returns(bars: DataFrame, tickers: Tickers | None = None) -> DataFrame:
    """Return ``get_daily_closes`` with a ``daily_return`` column added."""
    return get_daily_closes(bars, tickers).withColumn("daily_return", period_return())
