"""Queries that fit a model.

Model artifacts are saved to the ``output`` directory, or to a scratch directory if none is given.
The two forecast queries score with the model saved there and fit one only if none exists.
"""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from barwright.correlation.panel import Panel
from barwright.correlation.portfolios import portfolio_performance
from barwright.locations import Location
from barwright.models import (
    direction,
    factors,
    garch,
    regimes,
    risk_parity,
    segments,
    simulation,
    volatility,
)
from barwright.operators.bars import get_daily_closes, compute_daily_returns
from barwright.operators.indicators import with_indicators
from barwright.queries.defaults import TEST_START_DATE
from barwright.scaling.scratch import scratch_folder
from barwright.sources.datasets import Dataset
from barwright.sources.tables import read_table

log = logging.getLogger(__name__)


def predict_next_direction(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime.date = TEST_START_DATE,
    output: str = "",
) -> DataFrame:
    """Predict the probability that each ticker's next bar closes higher."""
    kpis = with_indicators(get_daily_closes(read_table(spark, data_dir, "bars")))
    model_dir = _folder(spark, output)
    return direction.predict_next_direction(kpis, test_from, model_dir).predictions


def forecast_volatility(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime.date = TEST_START_DATE,
    output: str = "",
) -> DataFrame:
    """Forecast each ticker's volatility over its next 30 bars."""
    kpis = with_indicators(get_daily_closes(read_table(spark, data_dir, "bars")))
    model_dir = _folder(spark, output)
    return volatility.forecast_volatility(kpis, test_from, model_dir).predictions


def garch_volatility(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Write and return each ticker's fitted GARCH parameters and next-day volatility."""
    fitted_params = garch.fit_garch(
        compute_daily_returns(read_table(spark, data_dir, "bars"))
    )
    saved_params = Dataset(_folder(spark, output) / "parameters").replace(fitted_params)
    if unconverged_count := saved_params.filter("NOT converged").count():
        log.warning("the fits of %d tickers did not converge", unconverged_count)
    return saved_params.drop("converged")


def risk_segments(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Cluster all tickers into five segments by volatility, return and drawdown."""
    returns = compute_daily_returns(read_table(spark, data_dir, "bars"))
    return segments.risk_segments(returns, _folder(spark, output))


def return_factors(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Extract the three common factors that best explain the co-movement of returns across all tickers."""
    panel = Panel.from_bars(read_table(spark, data_dir, "bars"))
    return factors.return_factors(panel, _folder(spark, output))


def risk_parity_weights(
    spark: SparkSession, data_dir: str, output: str = ""
) -> DataFrame:
    """Compute portfolio weights per universe that give every ticker an equal risk contribution."""
    universes = read_table(spark, data_dir, "universes")
    panel = Panel.from_bars(read_table(spark, data_dir, "bars"), only=universes)
    return risk_parity.store_risk_parity(panel, universes, _folder(spark, output))


def market_regimes(spark: SparkSession, data_dir: str, output: str = "") -> DataFrame:
    """Label each date as calm or turbulent based on market-wide returns, volatility and correlation."""
    returns = compute_daily_returns(read_table(spark, data_dir, "bars"))
    return regimes.market_regimes(returns, _folder(spark, output))


def simulate_portfolio_risk(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Simulate the next 30 trading days to estimate each universe's loss probability, tail return and drawdown."""
    closes = get_daily_closes(read_table(spark, data_dir, "bars"))
    return simulation.simulate_risk(
        portfolio_performance(closes, read_table(spark, data_dir, "universes")), seed
    )


def _folder(spark: SparkSession, output: str) -> Location:
    return Location(spark, output) if output else scratch_folder(spark, "model")
