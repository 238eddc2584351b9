"""Ticker correlation queries: pairwise correlations, correlation networks and portfolio metrics."""

from pyspark.sql import DataFrame, SparkSession

from barwright.correlation import dendrogram, networks, pairs, portfolios, search
from barwright.correlation.panel import Panel
from barwright.operators.bars import get_daily_closes
from barwright.plans.lake import Lake
from barwright.queries import sql
from barwright.sources.tables import read_table

_RETURNS_CTE = f"{sql.DEDUPED_BARS_CTE}, {sql.RETURNS_CTE}"
_TICKER_ORDER_CORRELATIONS_CTE = (
    f"{_RETURNS_CTE}, {sql.TICKER_ORDER_PAIRS_CTE}, {sql.CORRELATIONS_CTE}"
)


def _load_panel_and_universes(
    spark: SparkSession, data_dir: str
) -> tuple[Panel, DataFrame]:
    bars, universes = (
        read_table(spark, data_dir, name) for name in ("bars", "universes")
    )
    return Panel.from_bars(bars, only=universes), universes


PAIRWISE_CORRELATIONS_SQL = f"WITH {sql.DEDUPED_BARS_CTE}, {sql.UNIVERSE_CORRELATIONS_CTE} SELECT * FROM correlations"


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write full-history correlations for each universe's ticker pairs to the clean layer and return them."""
    correlations = pairs.pairwise_correlations(
        *_load_panel_and_universes(spark, data_dir)
    )
    return Lake.scratch(spark).correlations.replace(correlations)


CORRELATIONS_COMMON_DATES_SQL = f"""
WITH {_RETURNS_CTE}, {sql.LIST_ORDER_PAIRS_CTE},
common AS (
    SELECT ticker1, ticker2, a.daily_return AS x, b.daily_return AS y
    FROM (SELECT DISTINCT ticker1, ticker2 FROM pairs)
    JOIN returns a ON a.ticker = ticker1
    JOIN returns b ON b.ticker = ticker2 AND b.date = a.date
    WHERE x + y IS NOT NULL
),
measured AS (
    SELECT ticker1, ticker2, count(*) AS dates, min(x) < max(x) AND min(y) < max(y) AS both_vary,
           covar_samp(x, y) * both_vary::INT AS covariance, if(both_vary, corr(x, y), NULL) AS correlation
    FROM common GROUP BY ticker1, ticker2
)
SELECT pairs.*, coalesce(dates, 0) AS common_dates, covariance, correlation
FROM pairs LEFT JOIN measured USING (ticker1, ticker2)
"""


def correlations_common_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each universe's ticker pairs over dates where both have a return, without zero-filling."""
    return pairs.common_date_correlations(*_load_panel_and_universes(spark, data_dir))


MOST_TRADED_CORRELATIONS_SQL = f"""
WITH {_RETURNS_CTE},
chosen AS (
    SELECT ticker FROM kept GROUP BY ticker ORDER BY coalesce(sum(volume), 0) DESC, ticker LIMIT 1000
),
pairs AS (
    SELECT a.ticker AS ticker1, b.ticker AS ticker2 FROM chosen a JOIN chosen b ON a.ticker < b.ticker
), {sql.CORRELATIONS_CTE}
SELECT * FROM correlations
"""


def most_traded_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all pairwise correlations for the top 1,000 tickers by total volume."""
    return pairs.most_traded_correlations(read_table(spark, data_dir, "bars"))


QUARTERLY_CORRELATIONS_SQL = f"""
WITH {_RETURNS_CTE}, {sql.TICKER_ORDER_PAIRS_CTE},
dated AS (SELECT *, date_trunc('quarter', date)::DATE AS quarter_start FROM returns),
filled AS (
    SELECT ticker, quarter_start, date, coalesce(daily_return, 0) AS value
    FROM (SELECT DISTINCT ticker, quarter_start FROM dated)
    JOIN (SELECT DISTINCT quarter_start, date FROM dated) USING (quarter_start)
    LEFT JOIN returns USING (ticker, date)
)
SELECT ticker1, ticker2, a.quarter_start,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM (SELECT DISTINCT ticker1, ticker2 FROM pairs)
JOIN filled a ON a.ticker = ticker1
JOIN filled b ON b.ticker = ticker2 AND b.date = a.date
GROUP BY ALL
"""


def quarterly_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation per quarter for each pair of tickers that share a universe."""
    return pairs.quarterly_correlations(*_load_panel_and_universes(spark, data_dir))


CLOSEST_PEERS_SQL = f"""
WITH {_TICKER_ORDER_CORRELATIONS_CTE},
peers AS (
    SELECT ticker1 AS ticker, ticker2 AS peer, correlation FROM correlations
    UNION SELECT ticker2, ticker1, correlation FROM correlations
)
SELECT ticker, side,
       row_number() OVER (PARTITION BY ticker, side ORDER BY sign * round(correlation, 9), peer)::INT
           AS position,
       peer, correlation
FROM (SELECT *, unnest(['similar', 'diversifier']) AS side, unnest([-1, 1]) AS sign FROM peers)
WHERE correlation IS NOT NULL QUALIFY position <= 3
"""


def closest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's top three and bottom three universe peers by correlation."""
    return pairs.closest_peers(*_load_panel_and_universes(spark, data_dir))


SECTOR_CORRELATIONS_SQL = f"""
WITH {_RETURNS_CTE},
medians AS (
    SELECT coalesce(sector, 'unknown') AS sector, date, median(daily_return) AS middle
    FROM returns LEFT JOIN listings USING (ticker) GROUP BY ALL
),
filled AS (
    SELECT sector, date, coalesce(middle, 0) AS value
    FROM (SELECT sector, unnest((SELECT list(DISTINCT date) FROM bars)) AS date
          FROM (SELECT DISTINCT sector FROM medians))
    LEFT JOIN medians USING (sector, date)
)
SELECT a.sector AS sector1, b.sector AS sector2,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
FROM filled a JOIN filled b USING (date) WHERE a.sector < b.sector GROUP BY ALL
"""


def sector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-wide pairwise sector correlations from median daily returns."""
    bars = read_table(spark, data_dir, "bars")
    return pairs.sector_correlations(bars, read_table(spark, data_dir, "listings"))


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all tickers for pairs with correlation >= 0.9. The search is approximate and may miss a few."""
    return search.find_correlated_pairs(
        Panel.from_bars(read_table(spark, data_dir, "bars"))
    )


CORRELATION_CLUSTERS_SQL = f"""
WITH RECURSIVE {_TICKER_ORDER_CORRELATIONS_CTE},
links AS (
    SELECT DISTINCT unnest([ticker1, ticker2]) AS ticker, unnest([ticker2, ticker1]) AS other
    FROM correlations WHERE round(correlation, 9) >= 0.5
),
reached AS (
    SELECT ticker, ticker AS origin FROM members
    UNION SELECT other, origin FROM reached JOIN links USING (ticker)
),
named AS (SELECT ticker, min(origin) AS cluster_name FROM reached GROUP BY ticker)
SELECT *, count(*) OVER (PARTITION BY cluster_name) AS cluster_size FROM named
"""


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers from all universes into connected components, using strong correlations as edges."""
    return networks.correlation_clusters(*_load_panel_and_universes(spark, data_dir))


def correlation_spanning_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the maximum spanning tree of each universe's correlation graph."""
    return networks.correlation_spanning_tree(
        *_load_panel_and_universes(spark, data_dir)
    )


def correlation_dendrogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run average-linkage hierarchical clustering on each universe's correlations, for heatmap ordering."""
    return dendrogram.correlation_dendrogram(
        *_load_panel_and_universes(spark, data_dir)
    )


PORTFOLIO_PERFORMANCE_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.UNIVERSE_MEMBERS_CTE},
changes AS (
    SELECT ticker, date, (close - lag(close) OVER w) / lag(close) OVER w * 100 AS change
    FROM kept WHERE close > 0 WINDOW w AS ({sql.TICKER_DATE_WINDOW})
),
days AS (
    SELECT universe_id, date, count(*)::INT AS holdings, avg(change) AS change
    FROM members JOIN changes USING (ticker) WHERE change IS NOT NULL GROUP BY ALL
),
valued AS (
    SELECT *, 100 * product(1 + change / 100) OVER (PARTITION BY universe_id ORDER BY date) AS value
    FROM days
),
peaked AS (
    SELECT *, greatest(100, max(value) OVER (PARTITION BY universe_id ORDER BY date)) AS peak,
           (value - peak) / peak * 100 AS fall
    FROM valued
)
SELECT universe_id, date, holdings AS members, if(abs(change) < 1e-9, 0, change) AS portfolio_return,
       value AS portfolio_value, if(abs(fall) < 1e-9, 0, fall) AS drawdown
FROM peaked
"""


def portfolio_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return, value and drawdown of each universe's equal-weighted portfolio."""
    closes = get_daily_closes(read_table(spark, data_dir, "bars"))
    return portfolios.portfolio_performance(
        closes, read_table(spark, data_dir, "universes")
    )


PORTFOLIO_DIVERSIFICATION_SQL = f"""
WITH {_TICKER_ORDER_CORRELATIONS_CTE},
lists AS (
    SELECT universe_id, count(spread)::INT AS holdings, max(dates) AS dates,
           avg(sqrt(spread / (dates - 1))) AS mean_volatility
    FROM members LEFT JOIN moments USING (ticker) GROUP BY universe_id
),
days AS (
    SELECT universe_id, date, sum(daily_return) AS total
    FROM members JOIN returns USING (ticker) GROUP BY ALL
),
combined AS (
    SELECT universe_id,
           sqrt((sum(total ** 2) - sum(total) ** 2 / dates) / (dates - 1)) / holdings AS portfolio_volatility
    FROM days JOIN lists USING (universe_id) GROUP BY universe_id, dates, holdings
),
mutual AS (SELECT universe_id, avg(correlation) AS mean_correlation FROM correlations GROUP BY ALL)
SELECT universe_id, holdings AS members, mean_volatility, portfolio_volatility,
       CASE WHEN portfolio_volatility >= 1e-9
            THEN mean_volatility / portfolio_volatility END AS diversification_ratio,
       mean_correlation
FROM lists LEFT JOIN combined USING (universe_id) LEFT JOIN mutual USING (universe_id)
"""


def portfolio_diversification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diversification metrics for each universe's equal-weighted portfolio."""
    return portfolios.portfolio_diversification(
        *_load_panel_and_universes(spark, data_dir)
    )
