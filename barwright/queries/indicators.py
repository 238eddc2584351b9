"""Per-ticker indicator queries: the seven daily indicators, plus resampled and smoothed variants."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import corporate, indicators, periods, ranges, smoothing
from barwright.operators.bars import get_daily_bars, get_daily_closes
from barwright.queries import sql
from barwright.schemas import BAR_KEY
from barwright.sources.tables import read_table

_WITH_KPIS = f"WITH {sql.DEDUPED_BARS_CTE}, {sql.KPIS_CTE}"


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_closes(read_table(spark, data_dir, "bars")).select(
        *BAR_KEY, "close"
    )


DAILY_RETURNS_SQL = f"{_WITH_KPIS} SELECT ticker, date, close, daily_return FROM kpis"


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent change from each ticker's previous close."""
    return indicators.with_returns(_read_closes(spark, data_dir))


MOVING_AVERAGES_SQL = f"{_WITH_KPIS} SELECT ticker, date, close, ma7, ma30 FROM kpis"


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-row and 30-row simple moving averages of the close."""
    return indicators.with_moving_averages(_read_closes(spark, data_dir))


ROLLING_VOLATILITY_SQL = (
    f"{_WITH_KPIS} SELECT ticker, date, daily_return, volatility_30d FROM kpis"
)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of returns over a rolling 30-row window."""
    return indicators.with_volatility(_read_closes(spark, data_dir)).drop("close")


ROLLING_SHARPE_SQL = f"{_WITH_KPIS} SELECT ticker, date, daily_return, volatility_30d, sharpe_ratio FROM kpis"


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Sharpe ratio over a rolling 30-row window."""
    return indicators.with_sharpe_ratio(_read_closes(spark, data_dir)).drop("close")


DRAWDOWN_SQL = f"{_WITH_KPIS} SELECT ticker, date, close, max_drawdown FROM kpis"


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percent drawdown from each ticker's running maximum close."""
    return indicators.with_drawdown(_read_closes(spark, data_dir))


RSI_SQL = f"{_WITH_KPIS} SELECT ticker, date, daily_return, rsi FROM kpis"


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) over the last 14 returns."""
    return indicators.with_rsi(_read_closes(spark, data_dir)).drop("close")


PERIOD_BARS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE},
periods AS (
    SELECT ticker, period_kind, date_trunc(period_kind, date)::DATE AS period_start,
           arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, date) AS close, sum(volume)::BIGINT AS volume, count(*)::INT AS bar_count
    FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM kept) GROUP BY ALL
)
SELECT *, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) * 100 AS period_return
FROM periods WINDOW w AS (PARTITION BY ticker, period_kind ORDER BY period_start)
"""


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars with returns, for long-range charts."""
    return periods.period_bars(get_daily_bars(read_table(spark, data_dir, "bars")))


WEEKLY_KPIS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE},
weeks AS (
    SELECT ticker, date_trunc('week', date)::DATE AS week_start, arg_max(close, date) AS close
    FROM kept WHERE close IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT *, (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) * 100 AS weekly_return
    FROM weeks WINDOW w AS (PARTITION BY ticker ORDER BY week_start)
)
SELECT *, avg(close) OVER (w ROWS 3 PRECEDING) AS ma4, avg(close) OVER last13 AS ma13,
       stddev_samp(weekly_return) OVER last13
           * (min(weekly_return) OVER last13 < max(weekly_return) OVER last13)::INT AS volatility_13w,
       (avg(weekly_return) OVER last13 - 0.02::DOUBLE / 52) / nullif(volatility_13w, 0) AS sharpe_ratio,
       (close - max(close) OVER w) / nullif(max(close) OVER w, 0) * 100 AS max_drawdown,
       CASE WHEN min(weekly_return) OVER last14 < 0
            THEN 100 * sum(greatest(weekly_return, 0)) OVER last14 / sum(abs(weekly_return)) OVER last14
            ELSE 100 END AS rsi
FROM changes
WINDOW w AS (PARTITION BY ticker ORDER BY week_start),
       last13 AS (PARTITION BY ticker ORDER BY week_start ROWS 12 PRECEDING),
       last14 AS (PARTITION BY ticker ORDER BY week_start ROWS 13 PRECEDING)
"""


def weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven indicators on weekly closes, using one-month and one-quarter rolling windows."""
    return periods.weekly_kpis(_read_closes(spark, data_dir))


WILDER_RSI_SQL = f"""
WITH RECURSIVE {sql.DEDUPED_BARS_CTE},
changes AS (
    SELECT ticker, date, row_number() OVER w AS row_no, close - lag(close) OVER w AS change
    FROM kept WHERE close IS NOT NULL WINDOW w AS ({sql.TICKER_DATE_WINDOW})
),
smoothed AS (
    SELECT ticker, 15::BIGINT AS row_no,
           sum(greatest(change, 0)) / 14 AS gain, sum(greatest(-change, 0)) / 14 AS loss
    FROM changes WHERE row_no <= 15 GROUP BY ticker
    UNION ALL
    SELECT c.ticker, c.row_no,
           (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
    FROM smoothed s JOIN changes c ON c.ticker = s.ticker AND c.row_no = s.row_no + 1
)
SELECT ticker, date, CASE WHEN loss = 0 THEN 100 ELSE 100 * gain / (gain + loss) END AS smoothed_rsi
FROM changes LEFT JOIN smoothed USING (ticker, row_no)
"""


def wilder_rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard RSI using Wilder's recursive smoothing of price changes."""
    return smoothing.wilder_rsi(_read_closes(spark, data_dir))


EXPONENTIAL_AVERAGES_SQL = f"""
WITH RECURSIVE {sql.DEDUPED_BARS_CTE},
prices AS (
    SELECT ticker, date, close, row_number() OVER w AS row_no,
           ((close - lag(close) OVER w) / lag(close) OVER w * 100) ** 2 AS square
    FROM kept WHERE close > 0 WINDOW w AS ({sql.TICKER_DATE_WINDOW})
),
smoothed AS (
    SELECT ticker, date, row_no, close AS ema7, close AS ema30, square AS variance
    FROM prices WHERE row_no = 1
    UNION ALL
    SELECT p.ticker, p.date, p.row_no, (2 * close + 6 * ema7) / 8, (2 * close + 29 * ema30) / 31,
           coalesce(0.94 * variance + 0.06 * square, square)
    FROM smoothed s JOIN prices p ON p.ticker = s.ticker AND p.row_no = s.row_no + 1
)
SELECT ticker, date, ema7, ema30, sqrt(variance) AS ew_volatility FROM smoothed
"""


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and EWMA volatility, which react faster than fixed windows."""
    return smoothing.exponential_averages(_read_closes(spark, data_dir))


ADJUSTED_PRICES_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE},
actions AS (
    SELECT * FROM corporate_actions
    QUALIFY row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY action_id DESC) = 1
),
multipliers AS (
    SELECT a.ticker, ex_date,
           CASE WHEN kind = 'split' THEN 1 / amount
                WHEN kind = 'dividend' AND close > amount THEN 1 - amount / close END AS multiplier
    FROM actions a ASOF LEFT JOIN (FROM kept WHERE close IS NOT NULL) k
        ON k.ticker = a.ticker AND a.ex_date > k.date
    WHERE amount > 0
),
factors AS (
    SELECT k.ticker, date, close, coalesce(product(multiplier), 1) AS factor, close * factor AS adjusted_close
    FROM kept k LEFT JOIN multipliers m ON m.ticker = k.ticker AND ex_date > date
    GROUP BY k.ticker, date, close
),
changes AS (
    SELECT *, lag(adjusted_close) OVER ({sql.TICKER_DATE_WINDOW}) AS earlier,
           (adjusted_close - earlier) / nullif(earlier, 0) * 100 AS change
    FROM factors
)
SELECT * EXCLUDE (earlier, change), CASE WHEN abs(change) < 1e-9 THEN 0 ELSE change END AS adjusted_return
FROM changes
"""


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust closes and returns for splits and dividends."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return corporate.adjusted_prices(_read_closes(spark, data_dir), actions)


ADJUSTED_KPIS_SQL = f"""
WITH returns AS (
    SELECT ticker, date, adjusted_close AS close, adjusted_return AS daily_return,
           NULL AS open, NULL AS high, NULL AS low, NULL AS volume
    FROM ({ADJUSTED_PRICES_SQL})
), {sql.INDICATORS_CTE}
SELECT ticker, date, close AS adjusted_close, daily_return AS adjusted_return, ma7, ma30,
       volatility_30d, sharpe_ratio, max_drawdown, rsi
FROM kpis
"""


def adjusted_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven indicators on closes adjusted for splits and dividends."""
    actions = read_table(spark, data_dir, "corporate_actions")
    return corporate.compute_adjusted_kpis(_read_closes(spark, data_dir), actions)


RANGE_VOLUME_INDICATORS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE},
sound AS (
    SELECT *, lag(close) OVER ({sql.TICKER_DATE_WINDOW}) AS previous
    FROM kept WHERE 0 < low AND low <= close AND close <= high AND volume >= 0
)
SELECT ticker, date, avg(greatest(high, previous) - least(low, previous)) OVER last14 AS atr14,
       100 * (close - min(low) OVER last14) / nullif(max(high) OVER last14 - min(low) OVER last14, 0) AS stochastic14,
       sum((high + low + close) / 3 * volume) OVER last30 / nullif(sum(volume) OVER last30, 0) AS vwap30,
       sum(coalesce(sign(close - previous), 0) * volume) OVER ({sql.TICKER_DATE_WINDOW})::BIGINT AS on_balance_volume
FROM sound WINDOW last14 AS ({sql.TICKER_DATE_WINDOW} ROWS 13 PRECEDING), last30 AS ({sql.TICKER_DATE_WINDOW} ROWS 29 PRECEDING)
"""


def range_volume_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average true range, stochastic oscillator, VWAP and on-balance volume for valid bars."""
    return ranges.range_volume_indicators(
        get_daily_bars(read_table(spark, data_dir, "bars"))
    )
