"""Queries that backfill the streaming jobs by replaying stored tables in multiple micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from barwright.queries import sql
from barwright.scaling.scratch import scratch_folder
from barwright.sources.tables import read_table
from barwright.streaming.indicators import KpiSnapshot, LiveCorrelations, RsiAlerts
from barwright.streaming.ingest import LatestBars, VendorFileIngest
from barwright.streaming.inputs import replay_table
from barwright.streaming.monitors import FeedLag, IntradayCandles, PriceAlerts
from barwright.streaming.quotes import RequestQuotes

STREAM_VENDOR_FILES_SQL = f"""
WITH {sql.VENDOR_LINES_CTE}
SELECT * EXCLUDE (status) FROM lines WHERE status = 'ok' AND ticker IN (SELECT ticker FROM universes)
"""


def stream_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vendor files as they arrive, appending the valid lines for tracked tickers."""
    job = VendorFileIngest(
        scratch_folder(spark, "lines"), read_table(spark, data_dir, "universes")
    )
    return job.catch_up(replay_table(spark, data_dir, "vendor_files"))


STREAM_LATEST_BARS_SQL = f"""
WITH {sql.LATEST_VERSIONS_CTE}
SELECT date, open, high, low, close, volume, ticker, delivery_id, quoted_at FROM latest
"""


def stream_latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bars from the feed, and return the latest version of each."""
    return LatestBars(scratch_folder(spark, "bars")).catch_up(
        replay_table(spark, data_dir, "bar_feed")
    )


STREAM_KPI_SNAPSHOT_SQL = f"""
WITH {sql.MERGED_BARS_CTE}, {sql.KPIS_CTE}
SELECT ticker, date, close, daily_return, ma7, ma30, volatility_30d, sharpe_ratio, max_drawdown, rsi
FROM kpis QUALIFY date = max(date) OVER (PARTITION BY ticker)
"""


def stream_kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's latest indicators as the feed delivers new and corrected bars."""
    job = KpiSnapshot(
        scratch_folder(spark, "snapshot"), read_table(spark, data_dir, "bars")
    )
    return job.catch_up(replay_table(spark, data_dir, "bar_feed"))


STREAM_CORRELATIONS_SQL = f"WITH {sql.MERGED_BARS_CTE}, {sql.UNIVERSE_CORRELATIONS_CTE} SELECT * FROM correlations"


def stream_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each universe's pairwise correlations as the feed delivers new and corrected bars."""
    bars, universes = (
        read_table(spark, data_dir, name) for name in ("bars", "universes")
    )
    job = LiveCorrelations(scratch_folder(spark, "correlations"), bars, universes)
    return job.catch_up(replay_table(spark, data_dir, "bar_feed"))


STREAM_RSI_ALERTS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.RSI_ZONES_CTE}
SELECT ticker, date, if(rsi_zone = 'overbought', 'sell', 'buy') AS action, rsi
FROM zones WHERE rsi_zone <> 'neutral' AND rsi_zone <> zone_before
"""


def stream_rsi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bars, and return the RSI buy and sell alerts that were not retracted."""
    return RsiAlerts(scratch_folder(spark, "alerts")).catch_up(
        replay_table(spark, data_dir, "bars")
    )


STREAM_INTRADAY_CANDLES_SQL = f"""
WITH {sql.DELIVERIES_CTE}
SELECT ticker, time_bucket(INTERVAL 15 MINUTES, quoted_at) AS window_start,
       first(close ORDER BY quoted_at, delivery_id) AS first_price,
       max(close) AS high_price, min(close) AS low_price,
       last(close ORDER BY quoted_at, delivery_id) AS last_price, count(*) AS deliveries
FROM deliveries JOIN trading_days USING (date)
WHERE close IS NOT NULL AND quoted_at >= opens_at AND quoted_at < closes_at GROUP BY ALL
"""


def stream_intraday_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday updates to the daily bars into 15-minute candles per ticker."""
    job = IntradayCandles(
        scratch_folder(spark, "candles"), read_table(spark, data_dir, "trading_days")
    )
    return job.catch_up(replay_table(spark, data_dir, "bar_feed"))


STREAM_PRICE_ALERTS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.DELIVERIES_CTE},
moves AS (
    SELECT d.*, k.close AS base_close, (d.close - k.close) / k.close * 100 AS move
    FROM deliveries d ASOF JOIN (FROM kept WHERE close > 0) k ON k.ticker = d.ticker AND d.date > k.date
)
SELECT ticker, date, if(move > 0, 'up', 'down') AS direction, delivery_id, received_at, close,
       base_close, move
FROM moves WHERE abs(round(move, 9)) >= 5
QUALIFY row_number() OVER (PARTITION BY ticker, date, move > 0 ORDER BY received_at, delivery_id) = 1
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first live move of at least 5% from the previous stored close per ticker, date and direction."""
    job = PriceAlerts(
        scratch_folder(spark, "alerts"), read_table(spark, data_dir, "bars")
    )
    return job.catch_up(replay_table(spark, data_dir, "bar_feed"))


STREAM_FEED_LAG_SQL = """
WITH once AS (
    SELECT *, count(*) AS copies, (epoch_us(received_at) - epoch_us(quoted_at)) / 1e6 AS lag
    FROM bar_feed GROUP BY ALL
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
       sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (ticker IS NULL OR date IS NULL OR quoted_at IS NULL
                        OR close IS NULL OR isnan(close)) AS unusable,
       count(*) FILTER (lag > 600) AS late, avg(lag) AS mean_lag, max(lag) AS max_lag
FROM once GROUP BY ALL
"""


def stream_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's hourly delivery count, duplicates, invalid rows and latency."""
    return FeedLag(scratch_folder(spark, "lag")).catch_up(
        replay_table(spark, data_dir, "bar_feed")
    )


STREAM_REQUEST_QUOTES_SQL = f"""
WITH {sql.DELIVERIES_CTE}
SELECT request_id, requested_at, r.ticker, delivery_id, close, quoted_at
FROM page_requests r LEFT JOIN (FROM deliveries WHERE close IS NOT NULL) d
    ON d.ticker = r.ticker AND d.date = requested_at::DATE
    AND received_at BETWEEN requested_at - INTERVAL 15 MINUTES AND requested_at
QUALIFY row_number() OVER (PARTITION BY request_id {sql.LATEST_VERSION_ORDER}) = 1
"""


def stream_request_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dashboard request to the latest quote received in the preceding 15 minutes."""
    requests, feed = (
        replay_table(spark, data_dir, name) for name in ("page_requests", "bar_feed")
    )
    return RequestQuotes(scratch_folder(spark, "quotes")).catch_up(requests, feed)
