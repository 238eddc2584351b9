"""Exact and approximate market-wide queries."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import market, sketches
from barwright.operators.bars import get_daily_closes, compute_daily_returns
from barwright.queries import sql
from barwright.sources.tables import read_table

_WITH_RSI_ZONES = f"WITH {sql.DEDUPED_BARS_CTE}, {sql.RSI_ZONES_CTE}"

SCREEN_SECTOR_LEADERS_SQL = f"""{_WITH_RSI_ZONES},
candidates AS (
    SELECT * REPLACE (coalesce(sector, 'unknown') AS sector)
    FROM kpis LEFT JOIN listings USING (ticker)
    WHERE date = (SELECT max(date) FROM bars) AND sharpe_ratio IS NOT NULL
)
SELECT sector,
       row_number() OVER (PARTITION BY sector ORDER BY round(sharpe_ratio, 9) DESC, ticker)::INT AS position,
       ticker, company, close, volatility_30d, sharpe_ratio
FROM candidates QUALIFY position <= 10
"""


def screen_sector_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's top ten tickers by Sharpe ratio on the latest trading day."""
    bars = read_table(spark, data_dir, "bars")
    return market.find_sector_leaders(bars, read_table(spark, data_dir, "listings"))


DAILY_TOP_MOVERS_SQL = f"""{_WITH_RSI_ZONES}
SELECT date, if(daily_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY date, daily_return > 0
                          ORDER BY round(abs(daily_return), 9) DESC, ticker)::INT AS position,
       ticker, close, daily_return
FROM returns WHERE daily_return <> 0 QUALIFY position <= 10
"""


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.find_top_movers(
        compute_daily_returns(read_table(spark, data_dir, "bars"))
    )


SHARPE_PERCENTILES_SQL = f"""{_WITH_RSI_ZONES}
SELECT ticker, date, sharpe_ratio, count(*) OVER (PARTITION BY date) AS peers,
       100 * percent_rank() OVER (PARTITION BY date ORDER BY round(sharpe_ratio, 9)) AS percentile
FROM kpis WHERE sharpe_ratio IS NOT NULL
"""


def sharpe_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily market-wide percentile rank by rolling Sharpe ratio."""
    return market.compute_sharpe_percentiles(
        get_daily_closes(read_table(spark, data_dir, "bars"))
    )


MARKET_BREADTH_SQL = f"""{_WITH_RSI_ZONES},
days AS (
    SELECT date, count(*) AS tickers, count(*) FILTER (daily_return > 0) AS advancers,
           count(*) FILTER (daily_return < 0) AS decliners,
           count(*) FILTER (daily_return = 0) AS unchanged,
           count(*) FILTER (rsi_zone = 'overbought') AS overbought,
           count(*) FILTER (rsi_zone = 'oversold') AS oversold
    FROM zones GROUP BY date
)
SELECT *, sum(advancers - decliners) OVER (ORDER BY date)::BIGINT AS advance_decline_line FROM days
"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer, decliner and RSI zone counts, and the advance-decline line."""
    return market.market_breadth(get_daily_closes(read_table(spark, data_dir, "bars")))


SECTOR_ROLLUP_SQL = f"""{_WITH_RSI_ZONES},
listed AS (
    SELECT returns.*, date_trunc('month', date)::DATE AS month_start,
           coalesce(exchange, 'unknown') AS venue, coalesce(sector, 'unknown') AS trade
    FROM returns LEFT JOIN listings USING (ticker)
)
SELECT month_start,
       ['exchange_sector', 'exchange', 'sector', 'market'][grouping(venue, trade) + 1] AS grain,
       coalesce(venue, 'all') AS exchange, coalesce(trade, 'all') AS sector,
       count(DISTINCT ticker) AS tickers, count(*) AS bar_count, sum(close * volume) AS traded_value,
       avg(daily_return) AS mean_return, median(daily_return) AS median_return
FROM listed GROUP BY month_start, CUBE (venue, trade)
"""


def sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trading activity and returns by exchange and sector, with subtotals and a market total."""
    returns = compute_daily_returns(read_table(spark, data_dir, "bars"))
    return market.compute_sector_rollup(
        returns, read_table(spark, data_dir, "listings")
    )


MOMENTUM_QUINTILES_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE},
months AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month_start, arg_max(close, date) AS close
    FROM kept WHERE close > 0 GROUP BY ALL
),
entrants AS (
    SELECT m.ticker, m.month_start, (a.close - b.close) / b.close * 100 AS momentum,
           (m.close - a.close) / a.close * 100 AS outcome
    FROM months m
    JOIN months a ON a.ticker = m.ticker AND a.month_start = m.month_start - INTERVAL 1 MONTH
    JOIN months b ON b.ticker = m.ticker AND b.month_start = m.month_start - INTERVAL 7 MONTHS
),
sorted AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY round(momentum, 9), ticker) - 1 AS k,
           count(*) OVER (PARTITION BY month_start) AS n
    FROM entrants
)
SELECT month_start, (1 + 5 * k // n)::INT AS quintile, count(*) AS tickers,
       avg(momentum) AS mean_momentum, avg(outcome) AS mean_outcome
FROM sorted GROUP BY ALL
"""


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean one-month forward return for each six-month momentum quintile."""
    return market.momentum_quintiles(
        get_daily_closes(read_table(spark, data_dir, "bars"))
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily returns per month, including tail quantiles."""
    return sketches.estimate_return_quantiles(
        compute_daily_returns(read_table(spark, data_dir, "bars"))
    )


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ticker and bar counts in the feed per day, week and month."""
    return sketches.estimate_feed_coverage(read_table(spark, data_dir, "bar_feed"))


def approx_busiest_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tickers in the feed per month, with estimated row counts."""
    return sketches.estimate_frequent_tickers(read_table(spark, data_dir, "bar_feed"))
