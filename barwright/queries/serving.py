"""Serving-layer queries for dashboards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barwright.correlation import views
from barwright.correlation.pairs import pairwise_correlations
from barwright.correlation.panel import Panel
from barwright.operators import serving
from barwright.operators.bars import get_daily_closes, get_ticker_closes
from barwright.operators.indicators import compute_latest_indicators, with_indicators
from barwright.plans.lake import Lake
from barwright.plans.published import PublishedLake
from barwright.plans.refresh import load, replace_correlations, replace_kpis, transform
from barwright.queries import sql
from barwright.queries.defaults import BENCHMARK, DEFAULT_TICKERS
from barwright.sources.tables import read_table, build_universe

_WITH_KPIS = f"WITH {sql.DEDUPED_BARS_CTE}, {sql.KPIS_CTE}"
_WITH_CORRELATIONS = f"WITH {sql.DEDUPED_BARS_CTE}, {sql.UNIVERSE_CORRELATIONS_CTE}"

TICKER_HISTORY_SQL = f"""{_WITH_KPIS}
SELECT *, row_number() OVER (ORDER BY date)::INT AS position FROM kpis WHERE ticker = '{BENCHMARK}'
"""


def ticker_history(
    spark: SparkSession, data_dir: str, ticker: str = BENCHMARK
) -> DataFrame:
    """Publish ``kpis``, and return one ticker's full history from it in date order."""
    lake = Lake.scratch(spark)
    replace_kpis(read_table(spark, data_dir, "bars"), lake)
    load(lake, ["kpis"])
    return serving.ticker_history(lake.table("kpis"), ticker)


PRICE_TREND_SQL = (
    f"{_WITH_KPIS} SELECT date, close, ma7, ma30 FROM kpis WHERE ticker = '{BENCHMARK}'"
)


def price_trend(
    spark: SparkSession, data_dir: str, ticker: str = BENCHMARK
) -> DataFrame:
    """Return one ticker's close and moving averages, computed from only that ticker's bars."""
    closes = get_ticker_closes(read_table(spark, data_dir, "bars"), ticker)
    return serving.price_trend(with_indicators(closes), ticker)


RISK_SERIES_SQL = f"""{_WITH_KPIS}
SELECT date, rsi, volatility_30d, max_drawdown FROM kpis WHERE ticker = '{BENCHMARK}'
"""


def risk_series(
    spark: SparkSession, data_dir: str, ticker: str = BENCHMARK
) -> DataFrame:
    """Return one ticker's RSI, volatility and drawdown, computed from only that ticker's bars."""
    closes = get_ticker_closes(read_table(spark, data_dir, "bars"), ticker)
    return serving.get_risk_series(with_indicators(closes), ticker)


LATEST_SNAPSHOT_SQL = f"""{_WITH_KPIS}
SELECT ticker, date, close, daily_return, sharpe_ratio, volatility_30d, max_drawdown
FROM kpis QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's summary KPIs for its latest date."""
    return serving.latest_snapshot(
        compute_latest_indicators(get_daily_closes(read_table(spark, data_dir, "bars")))
    )


_PIVOT_COLUMNS = ", ".join(
    f"max(daily_return) FILTER (ticker = '{ticker}') AS {ticker.lower()}"
    for ticker in DEFAULT_TICKERS
)
RETURNS_PIVOT_SQL = (
    f"{_WITH_KPIS} SELECT date, {_PIVOT_COLUMNS} FROM returns GROUP BY date"
)


def returns_pivot(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] = DEFAULT_TICKERS
) -> DataFrame:
    """Pivot daily returns to one row per date and one column per ticker."""
    return serving.returns_pivot(read_table(spark, data_dir, "bars"), tickers)


ANSWER_PAGE_REQUESTS_SQL = f"""{_WITH_KPIS}
SELECT r.*, date, close, daily_return, sharpe_ratio, volatility_30d, max_drawdown
FROM (SELECT DISTINCT request_id, requested_at, ticker FROM page_requests) r
ASOF LEFT JOIN (SELECT *, date + INTERVAL 32 HOURS AS published_at FROM kpis) k
    ON k.ticker = r.ticker AND r.requested_at >= k.published_at
"""


def answer_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each dashboard request to the latest summary KPIs published by its request time."""
    kpis = with_indicators(get_daily_closes(read_table(spark, data_dir, "bars")))
    return serving.join_requests_to_kpis(
        read_table(spark, data_dir, "page_requests"), kpis
    )


SCAN_CORRELATIONS_SQL = f"{_WITH_CORRELATIONS} SELECT * FROM correlations"


def scan_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``correlations``, and read the table back by name."""
    lake = Lake.scratch(spark)
    bars, universes = (
        read_table(spark, data_dir, name) for name in ("bars", "universes")
    )
    replace_correlations(universes, lake, Panel.from_bars(bars, only=universes))
    load(lake, ["correlations"])
    return lake.table("correlations")


CORRELATION_MATRIX_SQL = f"""{_WITH_CORRELATIONS},
axis AS (SELECT *, row_number() OVER (PARTITION BY universe_id ORDER BY place)::INT AS no FROM members)
SELECT a.universe_id, a.no AS row_no, b.no AS column_no, a.ticker AS ticker1, b.ticker AS ticker2,
       CASE WHEN a.no = b.no THEN 1 ELSE correlation END AS correlation
FROM axis a JOIN axis b USING (universe_id)
LEFT JOIN correlations c ON c.universe_id = a.universe_id
    AND c.ticker1 = if(a.no < b.no, a.ticker, b.ticker) AND c.ticker2 = if(a.no < b.no, b.ticker, a.ticker)
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``correlations``, and return each universe's full matrix from it, one row per cell."""
    correlations = scan_correlations(spark, data_dir)
    return views.correlation_matrix(
        correlations, read_table(spark, data_dir, "universes")
    )


_MATRIX_COLUMNS = ", ".join(
    f"if(ticker1 = '{ticker}', 1, max(correlation) FILTER (ticker2 = '{ticker}')) AS {ticker}"
    for ticker in DEFAULT_TICKERS
)
WIDE_CORRELATION_MATRIX_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.RETURNS_CTE},
pairs AS (
    SELECT *, unnest({list(DEFAULT_TICKERS)}) AS ticker2 FROM (SELECT unnest({list(DEFAULT_TICKERS)}) AS ticker1)
), {sql.CORRELATIONS_CTE}
SELECT ticker1 AS ticker, {_MATRIX_COLUMNS} FROM correlations GROUP BY ticker1
"""


def wide_correlation_matrix(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] = DEFAULT_TICKERS
) -> DataFrame:
    """Return a wide-format correlation matrix with one row and column per ticker, in the given order."""
    universe = build_universe(spark, tickers)
    panel = Panel.from_bars(read_table(spark, data_dir, "bars"), only=tickers)
    return views.wide_correlation_matrix(
        pairwise_correlations(panel, universe), universe, universe_id=0
    )


RANKED_CORRELATIONS_SQL = f"""{_WITH_CORRELATIONS}
SELECT *, row_number() OVER (
    PARTITION BY universe_id ORDER BY round(correlation, 9) DESC NULLS LAST, ticker1, ticker2) AS position
FROM correlations
"""


def ranked_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each universe's ticker pairs by descending correlation."""
    bars, universes = (
        read_table(spark, data_dir, name) for name in ("bars", "universes")
    )
    correlations = pairwise_correlations(
        Panel.from_bars(bars, only=universes), universes
    )
    return views.ranked_correlations(correlations, universes)


SERVE_FROM_LAKE_SQL = f"""{_WITH_KPIS},
headlines AS (
    SELECT *, count(*) OVER (PARTITION BY ticker) AS history_rows
    FROM kpis QUALIFY date = max(date) OVER (PARTITION BY ticker)
),
heatmaps AS (
    SELECT universe_id, ticker1 AS ticker, row_no, list(correlation ORDER BY column_no) AS heatmap_row
    FROM ({CORRELATION_MATRIX_SQL}) GROUP BY ALL
)
SELECT universe_id, ticker, row_no, coalesce(history_rows, 0) AS history_rows, date, close, daily_return,
       sharpe_ratio, volatility_30d, max_drawdown, heatmap_row
FROM heatmaps LEFT JOIN headlines USING (ticker)
"""


def serve_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a lake, then read each universe's summary KPIs and heatmap using only the lake's root path."""
    lake = Lake.scratch(spark)
    transform(
        read_table(spark, data_dir, "bars"),
        read_table(spark, data_dir, "universes"),
        lake,
    )
    load(lake)
    return PublishedLake(lake.root).dashboards()
