"""Data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import calendars, corporate, quality
from barwright.operators.bars import get_daily_closes
from barwright.operators.indicators import with_indicators
from barwright.plans.validation import validate
from barwright.queries import sql
from barwright.scaling.scratch import scratch_folder
from barwright.sources.datasets import Dataset
from barwright.sources.tables import read_table

VALIDATE_BARS_SQL = """
WITH checked AS (
    SELECT *, concat_ws(',',
        CASE WHEN open + high + low + close + volume IS NULL THEN 'missing_value' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price' END,
        CASE WHEN high < low OR high < open OR high < close OR low > open OR low > close
             THEN 'bad_range' END,
        CASE WHEN volume < 0 THEN 'bad_volume' END,
        CASE WHEN date NOT IN (SELECT date FROM trading_days) THEN 'off_calendar' END,
        CASE WHEN ticker NOT IN (SELECT ticker FROM listings) THEN 'unlisted' END) AS reasons
    FROM bars
)
SELECT * FROM checked WHERE reasons <> ''
"""


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw bars against price, calendar and listing rules, and return the quarantined rows."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("bars", "trading_days", "listings")
    )
    return validate(*tables, Dataset(scratch_folder(spark, "validated"))).quarantined


_EXPECTED_DATES_CTE = """
expected AS (
    SELECT ticker, date, row_number() OVER (PARTITION BY ticker ORDER BY date) AS day_no
    FROM (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker)
    JOIN trading_days ON date BETWEEN first_date AND last_date
)"""

CALENDAR_GAPS_SQL = f"""
WITH {_EXPECTED_DATES_CTE},
missing AS (
    SELECT *, day_no - row_number() OVER ({sql.TICKER_DATE_WINDOW}) AS gap_no
    FROM expected ANTI JOIN bars USING (ticker, date)
)
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS missing_days
FROM missing GROUP BY ticker, gap_no
"""


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's ranges of missing trading days, which row-based windows silently span."""
    bars = read_table(spark, data_dir, "bars")
    return calendars.calendar_gaps(bars, read_table(spark, data_dir, "trading_days"))


FILL_CALENDAR_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {_EXPECTED_DATES_CTE}
SELECT e.ticker, e.date, close, k.date AS source_date, coalesce(k.date < e.date, false) AS carried
FROM expected e ASOF LEFT JOIN (FROM kept WHERE close IS NOT NULL) k
    ON k.ticker = e.ticker AND e.date >= k.date
"""


def fill_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker to the trading calendar and forward-fill missing closes."""
    closes = get_daily_closes(read_table(spark, data_dir, "bars"))
    return calendars.fill_calendar(closes, read_table(spark, data_dir, "trading_days"))


STALE_PRICE_RUNS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE},
runs AS (
    SELECT *, date = max(date) OVER (PARTITION BY ticker) AS is_last,
           row_number() OVER ({sql.TICKER_DATE_WINDOW})
               - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run_no
    FROM kept
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS row_count, close,
       bool_or(is_last) AS ongoing
FROM runs WHERE close IS NOT NULL GROUP BY ticker, close, run_no HAVING count(*) >= 5
"""


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more rows with an unchanged close, which understate volatility."""
    return quality.stale_price_runs(
        get_daily_closes(read_table(spark, data_dir, "bars"))
    )


UNIVERSE_COVERAGE_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.UNIVERSE_MEMBERS_CTE},
histories AS (SELECT ticker, count(*) AS dates, max(date) AS last_date FROM kept GROUP BY ticker),
lists AS (
    SELECT universe_id, count(*) AS tickers, count(*) FILTER (dates IS NULL) AS without_bars,
           count(*) FILTER (last_date < (SELECT max(date) FROM bars)) AS stale,
           coalesce(sum(dates), 0)::BIGINT AS bar_count
    FROM members LEFT JOIN histories USING (ticker) GROUP BY universe_id
),
days AS (SELECT universe_id, date, count(*) AS tickers FROM members JOIN kept USING (ticker) GROUP BY ALL)
SELECT universe_id, (SELECT count(*) FROM universes u WHERE u.universe_id = l.universe_id) AS entries,
       tickers, without_bars, stale, bar_count,
       (SELECT count(*) FROM days d
        WHERE d.universe_id = l.universe_id AND d.tickers = l.tickers) AS common_dates
FROM lists l
"""


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and freshness of the bars for each universe."""
    universes = read_table(spark, data_dir, "universes")
    return quality.universe_coverage(universes, read_table(spark, data_dir, "bars"))


PROFILE_KPIS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.KPIS_CTE},
cells AS (
    SELECT date_trunc('month', date)::DATE AS month_start,
           unnest(['close', 'daily_return', 'ma7', 'ma30', 'volatility_30d', 'sharpe_ratio',
                   'max_drawdown', 'rsi']) AS column_name,
           unnest([close, daily_return, ma7, ma30, volatility_30d, sharpe_ratio,
                   max_drawdown, rsi]) AS value,
           unnest([0, -100, 0, 0, 0, NULL, -100, 0]) AS lowest,
           unnest([NULL, NULL, NULL, NULL, NULL, NULL, 0, 100]) AS highest
    FROM kpis
)
SELECT month_start, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       min(value) AS min_value, max(value) AS max_value,
       count(*) FILTER (value < lowest - 1e-9 OR value > highest + 1e-9) AS out_of_range
FROM cells GROUP BY ALL
"""


def profile_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each indicator by month: null count, min, max and out-of-range count."""
    return quality.profile_kpis(
        with_indicators(get_daily_closes(read_table(spark, data_dir, "bars")))
    )


FOLLOW_RENAMES_SQL = """
WITH RECURSIVE chains AS (
    SELECT ticker, 'resolved' AS status, ticker AS final_ticker, 0 AS hops
    FROM listings WHERE successor IS NULL
    UNION
    SELECT successor, 'unlisted', successor, 0
    FROM listings WHERE successor NOT IN (SELECT ticker FROM listings)
    UNION
    SELECT l.ticker, status, final_ticker, hops + 1
    FROM chains c JOIN listings l ON l.successor = c.ticker
),
inherited AS (
    SELECT final_ticker, count(DISTINCT date) AS history_dates
    FROM chains LEFT JOIN bars USING (ticker) GROUP BY final_ticker
)
SELECT ticker, coalesce(status, 'loop') AS status, final_ticker, hops, history_dates
FROM listings LEFT JOIN chains USING (ticker) LEFT JOIN inherited USING (final_ticker)
"""


def follow_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed ticker to its current symbol and count the dates in their combined history."""
    listings = read_table(spark, data_dir, "listings")
    return corporate.resolve_ticker_renames(
        listings, read_table(spark, data_dir, "bars")
    )
