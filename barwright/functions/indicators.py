"""Technical indicators as window expressions over a series."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwright.functions.numeric import (
    ColumnOrName,
    to_column,
    percent_change,
    round_for_comparison,
)
from barwright.functions.series import DAILY, Series
from barwright.settings import (
    RISK_FREE_ANNUAL,
    RSI_OVERBOUGHT,
    RSI_OVERSOLD,
    TRADING_DAYS_PER_YEAR,
)


def period_return(series: Series = DAILY) -> Column:
    """Return the percent change from the previous row's price."""
    return percent_change(series.price, series.previous(series.price))


def moving_average(window_size: int, series: Series = DAILY) -> Column:
    """Return the mean of the non-null prices in the last ``window_size`` rows."""
    return F.avg(series.price).over(series.last(window_size))


def mean_return(window_size: int, series: Series = DAILY) -> Column:
    """Return the mean of the non-null returns in the last ``window_size`` rows."""
    return F.avg(series.returns).over(series.last(window_size))


def volatility(window_size: int, series: Series = DAILY) -> Column:
    """Return the rolling sample standard deviation of returns; null with fewer than two returns."""
    return F.stddev_samp(series.returns).over(series.last(window_size))


def sharpe_ratio(
    mean: ColumnOrName,
    stddev: ColumnOrName,
    risk_free_annual: float = RISK_FREE_ANNUAL,
    periods_per_year: int = TRADING_DAYS_PER_YEAR,
) -> Column:
    """Return the single-period excess return per unit of standard deviation.

    The risk-free rate is subtracted unscaled even though returns are in percent. This matches the
    published ``sharpe_ratio`` column; ``annual_sharpe`` uses consistent units.
    """
    return F.try_divide(to_column(mean) - risk_free_annual / periods_per_year, stddev)


def annualized(daily_value: ColumnOrName) -> Column:
    """Annualize a daily standard deviation or a risk-adjusted ratio based on one."""
    return to_column(daily_value) * math.sqrt(TRADING_DAYS_PER_YEAR)


def annual_sharpe(
    mean: ColumnOrName, stddev: ColumnOrName, risk_free_annual: float = RISK_FREE_ANNUAL
) -> Column:
    """Return the standard annualized Sharpe ratio for daily returns given in percent."""
    return annualized(sharpe_ratio(mean, stddev, risk_free_annual * 100))


def running_peak(series: Series = DAILY) -> Column:
    """Return the running maximum price."""
    return F.max(series.price).over(series.so_far)


def drawdown(series: Series = DAILY) -> Column:
    """Return the percent change from the running peak, which resets to 0 at each new peak."""
    return percent_change(series.price, running_peak(series))


def positive_part(value: ColumnOrName) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0.0))


def relative_strength_index(gains: ColumnOrName, losses: ColumnOrName) -> Column:
    """Return gains as a percentage of gains plus losses; 100 when there are no losses."""
    return F.coalesce(100 - 100 / (1 + F.try_divide(gains, losses)), F.lit(100.0))


def rsi(window_size: int, series: Series = DAILY) -> Column:
    """Return the equally weighted RSI of the returns in the last ``window_size`` rows.

    The result is never null: the first row and a flat window have no losses, so they yield 100.
    """
    returns = F.col(series.returns)
    window = series.last(window_size)
    gains, losses = (
        F.sum(positive_part(change)).over(window) for change in (returns, -returns)
    )
    return relative_strength_index(gains, losses)


def rsi_zone(
    value: ColumnOrName,
    overbought: float = RSI_OVERBOUGHT,
    oversold: float = RSI_OVERSOLD,
) -> Column:
    """Classify an RSI as ``overbought``, ``oversold`` or ``neutral``. Values at a threshold are neutral."""
    level = round_for_comparison(value)
    return (
        F.when(level > overbought, "overbought")
        .when(level < oversold, "oversold")
        .otherwise("neutral")
    )
