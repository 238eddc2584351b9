"""Per-ticker risk and performance queries, both absolute and relative to the benchmark."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import benchmark as relative
from barwright.operators import risk
from barwright.operators.bars import get_daily_closes, compute_daily_returns
from barwright.queries import sql
from barwright.queries.defaults import BENCHMARK
from barwright.sources.tables import read_table

_WITH_KPIS = f"WITH {sql.DEDUPED_BARS_CTE}, {sql.KPIS_CTE}"

ANNUALIZED_SHARPE_SQL = f"""{_WITH_KPIS}
SELECT ticker, date, volatility_30d * sqrt(252) AS annual_volatility,
       (mean_return - 2 / 252) / nullif(volatility_30d, 0) * sqrt(252) AS annual_sharpe,
       CASE WHEN annual_sharpe > 2 THEN 'excellent' WHEN annual_sharpe > 1 THEN 'good'
            WHEN annual_sharpe <= 1 THEN 'weak' END AS grade
FROM frames
"""


def annualized_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualize the rolling volatility and Sharpe ratio, and grade the Sharpe ratio."""
    return risk.compute_annualized_sharpe(
        compute_daily_returns(read_table(spark, data_dir, "bars"))
    )


WORST_DRAWDOWN_SQL = f"""{_WITH_KPIS},
firsts AS (SELECT ticker, close AS peak, min(date) AS peak_date FROM kept GROUP BY ALL)
SELECT ticker, date, peak_date, max_drawdown, min(max_drawdown) OVER ({sql.TICKER_DATE_WINDOW}) AS worst_drawdown
FROM kpis JOIN frames USING (ticker, date) LEFT JOIN firsts USING (ticker, peak)
"""


def worst_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's current drawdown and the worst peak-to-trough loss to date."""
    return risk.worst_drawdown(get_daily_closes(read_table(spark, data_dir, "bars")))


DRAWDOWN_EPISODES_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE},
levels AS (SELECT *, max(close) OVER ({sql.TICKER_DATE_WINDOW}) AS peak FROM kept WHERE close > 0),
highs AS (
    SELECT ticker, date AS peak_date, lead(date) OVER ({sql.TICKER_DATE_WINDOW}) AS recovery_date
    FROM levels WHERE close = peak
)
SELECT l.ticker, peak_date, first(date ORDER BY close, date) AS trough_date, recovery_date,
       (min(close) - max(peak)) / max(peak) * 100 AS depth, count(*)::INT AS rows_under
FROM levels l ASOF JOIN highs h ON h.ticker = l.ticker AND l.date >= h.peak_date
WHERE close < peak GROUP BY l.ticker, peak_date, recovery_date
"""


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its peak, trough and recovery dates, depth and duration."""
    return risk.drawdown_episodes(get_daily_closes(read_table(spark, data_dir, "bars")))


PERFORMANCE_SUMMARY_SQL = f"""{_WITH_KPIS}
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bar_count,
       (arg_max(close, date) - arg_min(close, date)) / nullif(arg_min(close, date), 0) * 100 AS total_return,
       stddev_samp(daily_return) * (min(daily_return) < max(daily_return))::INT * sqrt(252)
           AS annual_volatility,
       (avg(daily_return) * 252 - 2) / nullif(annual_volatility, 0) AS annual_sharpe,
       max(daily_return) AS best_return, min(daily_return) AS worst_return,
       min(max_drawdown) AS worst_drawdown
FROM kpis GROUP BY ticker
"""


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker's total return, annualized risk, best and worst daily returns and worst drawdown."""
    return risk.performance_summary(
        compute_daily_returns(read_table(spark, data_dir, "bars"))
    )


VALUE_AT_RISK_SQL = f"""{_WITH_KPIS},
samples AS (
    SELECT ticker, date, daily_return, count(daily_return) OVER w::INT AS sample_size,
           list_sort(list(daily_return) OVER w, 'ASC', 'NULLS LAST')[:ceil(sample_size / 20)::INT] AS tail
    FROM returns WINDOW w AS ({sql.TICKER_DATE_WINDOW} ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
)
SELECT ticker, date, sample_size, tail[-1] AS var_95, list_avg(tail) AS shortfall,
       daily_return < var_95 - 1e-9 AS breach
FROM samples WHERE sample_size >= 30
"""


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily historical 95% value at risk (VaR) and expected shortfall, and flag VaR breaches."""
    return risk.value_at_risk(
        compute_daily_returns(read_table(spark, data_dir, "bars"))
    )


RETURN_OUTLIERS_SQL = f"""{_WITH_KPIS},
scored AS (
    SELECT ticker, date, daily_return, lag(date) OVER ({sql.TICKER_DATE_WINDOW}) AS previous_date,
           (daily_return - avg(daily_return) OVER w) / stddev_samp(daily_return) OVER w AS z_score
    FROM returns WINDOW w AS ({sql.TICKER_DATE_WINDOW} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(daily_return) OVER w >= 20 AND min(daily_return) OVER w < max(daily_return) OVER w
)
SELECT ticker, date, daily_return, z_score, EXISTS (
    FROM corporate_actions a
    WHERE a.ticker = s.ticker AND kind = 'split' AND ex_date > previous_date AND ex_date <= date
) AS has_split
FROM scored s WHERE abs(z_score) > 5
"""


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier returns by rolling z-score, and flag those that coincide with a stock split."""
    returns = compute_daily_returns(read_table(spark, data_dir, "bars"))
    return risk.find_return_outliers(
        returns, read_table(spark, data_dir, "corporate_actions")
    )


_WITH_BENCHMARK_RETURNS = f"""{_WITH_KPIS},
paired AS (
    SELECT r.ticker, date, r.daily_return AS own, m.daily_return AS market
    FROM returns r JOIN returns m USING (date)
    WHERE m.ticker = '{BENCHMARK}' AND r.ticker <> m.ticker AND own + market IS NOT NULL
)"""

ROLLING_BENCHMARK_CORRELATION_SQL = f"""{_WITH_BENCHMARK_RETURNS}
SELECT ticker, date, count(*) OVER w::INT AS frame_rows,
       CASE WHEN min(own) OVER w < max(own) OVER w AND min(market) OVER w < max(market) OVER w
            THEN corr(own, market) OVER w END AS correlation
FROM paired WINDOW w AS ({sql.TICKER_DATE_WINDOW} ROWS 29 PRECEDING)
"""


def rolling_benchmark_correlation(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each ticker's rolling correlation with the benchmark over their last 30 common dates."""
    return relative.compute_rolling_benchmark_correlation(
        read_table(spark, data_dir, "bars"), benchmark
    )


MARKET_BETA_SQL = f"""{_WITH_BENCHMARK_RETURNS}
SELECT ticker, count(own) AS common_dates,
       CASE WHEN min(market) < max(market)
            THEN regr_slope(own, market) * (min(own) < max(own))::INT END AS beta,
       avg(own) - beta * avg(market) AS alpha,
       CASE WHEN min(market) < max(market) AND min(own) < max(own)
            THEN corr(own, market) ** 2 END AS r_squared
FROM (SELECT DISTINCT ticker FROM bars WHERE ticker <> '{BENCHMARK}') LEFT JOIN paired USING (ticker)
GROUP BY ticker
"""


def market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each ticker's beta, alpha and R-squared against the benchmark."""
    return relative.market_beta(read_table(spark, data_dir, "bars"), benchmark)
