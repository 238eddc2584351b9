"""Queries for buy and sell signals and their historical performance."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import signals
from barwright.operators.bars import get_daily_closes
from barwright.queries import sql
from barwright.schemas import BAR_KEY
from barwright.sources.tables import read_table

_WITH_RSI_ZONES = f"WITH {sql.DEDUPED_BARS_CTE}, {sql.RSI_ZONES_CTE}"

RSI_ZONES_SQL = f"{_WITH_RSI_ZONES} SELECT ticker, date, rsi, rsi_zone FROM zones"


def rsi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bar as overbought, oversold or neutral based on its RSI."""
    closes = get_daily_closes(read_table(spark, data_dir, "bars"))
    return signals.with_rsi_zone(closes).select(*BAR_KEY, "rsi", "rsi_zone")


RSI_EPISODES_SQL = f"""{_WITH_RSI_ZONES},
runs AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY ticker, rsi_zone ORDER BY date) AS run_no
    FROM zones WHERE rsi_zone <> 'neutral'
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, rsi_zone, count(*)::INT AS row_count,
       if(rsi_zone = 'overbought', max(rsi), min(rsi)) AS extreme_rsi, bool_or(is_last) AS ongoing
FROM runs GROUP BY ticker, rsi_zone, run_no
"""


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overbought and oversold episodes with their duration and most extreme RSI."""
    return signals.rsi_episodes(get_daily_closes(read_table(spark, data_dir, "bars")))


RSI_SIGNAL_OUTCOMES_SQL = f"""{_WITH_RSI_ZONES},
entries AS (
    SELECT *, unnest([1, 7, 30]) AS horizon FROM zones
    WHERE row_no >= 15 AND rsi_zone <> 'neutral' AND rsi_zone <> zone_before
),
outcomes AS (
    SELECT e.rsi_zone, horizon, (z.close - e.close) / e.close * 100 AS outcome
    FROM entries e JOIN zones z ON z.ticker = e.ticker AND z.row_no = e.row_no + horizon
    WHERE e.close > 0 AND z.close > 0
)
SELECT rsi_zone, horizon, count(*) AS signals, count(*) FILTER (outcome > 0) AS gains,
       avg(outcome) AS mean_outcome, median(outcome) AS median_outcome
FROM outcomes GROUP BY ALL
"""


def rsi_signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize forward returns after RSI signals at horizons of 1, 7 and 30 rows."""
    return signals.compute_rsi_signal_outcomes(
        get_daily_closes(read_table(spark, data_dir, "bars"))
    )


MA_CROSSOVERS_SQL = f"""{_WITH_RSI_ZONES},
sided AS (
    SELECT ticker, date, if(ma7 > ma30, 'up', 'down') AS direction, close, ma7, ma30
    FROM kpis WHERE abs(ma7 - ma30) > 1e-9 * abs(ma30)
)
SELECT * FROM sided QUALIFY direction <> lag(direction) OVER ({sql.TICKER_DATE_WINDOW})
"""


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the 7-row moving average crosses the 30-row moving average."""
    return signals.ma_crossovers(get_daily_closes(read_table(spark, data_dir, "bars")))


CROSSOVER_BACKTEST_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE},
grid AS (
    SELECT *, unnest([30, 60, 120]) AS long_rows
    FROM (SELECT ticker, date, close, unnest([7, 14]) AS short_rows FROM kept WHERE close > 0)
),
averaged AS (
    SELECT *, avg(close) OVER (w ROWS short_rows - 1 PRECEDING) AS short_mean,
           avg(close) OVER (w ROWS long_rows - 1 PRECEDING) AS long_mean,
           short_mean - long_mean > 1e-9 * long_mean AS above
    FROM grid WINDOW w AS (PARTITION BY ticker, short_rows, long_rows ORDER BY date)
),
steps AS (
    SELECT *, lag(above, 1, false) OVER w AS held, lag(above, 2, false) OVER w AS held_before,
           close / lag(close) OVER w AS step
    FROM averaged WINDOW w AS (PARTITION BY ticker, short_rows, long_rows ORDER BY date)
)
SELECT ticker, short_rows, long_rows, count(*) FILTER (held) AS held_rows,
       count(*) FILTER (held AND NOT held_before) AS entries, product(if(held, step, 1)) AS growth,
       arg_max(close, date) / arg_min(close, date) AS hold_growth
FROM steps GROUP BY ALL
"""


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long-only moving average crossover strategy per ticker over a grid of window sizes."""
    return signals.crossover_backtest(
        get_daily_closes(read_table(spark, data_dir, "bars"))
    )
