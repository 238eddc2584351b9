"""Tests that compare approximate aggregates with exact results."""

import numpy as np
import pytest

from barwright.queries import market, sql
from tests.comparison import run_sql

MONTHLY_RETURNS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.RETURNS_CTE}
SELECT date_trunc('month', date)::DATE AS month_start, daily_return FROM returns
WHERE daily_return IS NOT NULL
"""

COVERAGE_SQL = """
SELECT period_kind, date_trunc(period_kind, received_at)::DATE AS period_start, count(*) AS row_count,
       count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, date)) AS distinct_bars
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period_kind FROM bar_feed)
WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY ALL ORDER BY ALL
"""

MONTHLY_ROWS_SQL = """
SELECT *, sum(true_rows) OVER (PARTITION BY month_start)::BIGINT AS month_rows
FROM (SELECT date_trunc('month', received_at)::DATE AS month_start, ticker, count(*) AS true_rows
      FROM bar_feed WHERE ticker IS NOT NULL GROUP BY ALL)
"""


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_quantile_rank_error_is_within_one_thousandth(spark, data_dir):
    returns_by_month = (
        run_sql(MONTHLY_RETURNS_SQL, data_dir)
        .to_pandas()
        .groupby("month_start")
        .daily_return
    )
    estimates = (
        market.approx_return_quantiles(spark, data_dir).orderBy("pct").toPandas()
    )
    assert len(estimates) == 7 * returns_by_month.ngroups
    for month, quantiles in estimates.groupby("month_start"):
        returns = np.sort(returns_by_month.get_group(month))
        rank = len(returns) * quantiles.pct / 100
        tolerance = len(returns) / 1_000 + 1
        assert (
            quantiles.return_count == len(returns)
        ).all() and quantiles.estimate.is_monotonic_increasing
        assert (
            returns.searchsorted(quantiles.estimate, "left") <= rank + tolerance
        ).all()
        assert (
            returns.searchsorted(quantiles.estimate, "right") >= rank - tolerance
        ).all()


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(COVERAGE_SQL, data_dir).to_pandas()
    estimated = market.approx_feed_coverage(spark, data_dir).orderBy(1, 2).toPandas()
    assert estimated.iloc[:, :3].equals(exact.iloc[:, :3])
    np.testing.assert_allclose(estimated.iloc[:, 3:], exact.iloc[:, 3:], rtol=0.05)


def test_heavy_hitters_include_frequent_tickers_and_exclude_rare_ones(spark, data_dir):
    exact = run_sql(MONTHLY_ROWS_SQL, data_dir).to_pandas()
    heavy_hitters = market.approx_busiest_tickers(spark, data_dir).toPandas()
    joined = exact.merge(heavy_hitters, how="left")
    share = joined.true_rows / joined.month_rows
    is_reported = joined.estimated_rows.notna()
    assert is_reported.sum() == len(heavy_hitters)
    assert is_reported[share >= 0.002].all() and not is_reported[share < 0.001].any()
    assert (
        (joined.estimated_rows - joined.true_rows).abs() <= 0.001 * joined.month_rows
    )[is_reported].all()
