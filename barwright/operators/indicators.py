"""Compute the seven indicators, individually or together. The ``with_*`` functions preserve all rows.

All windows share the same partitioning and ordering, so any combination costs one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions import indicators as fn
from barwright.functions.series import DAILY, Series
from barwright.settings import DAILY_INDICATORS, IndicatorSettings


def get_indicator_names(
    settings: IndicatorSettings = DAILY_INDICATORS, series: Series = DAILY
) -> list[str]:
    """Return the indicator column names in output order."""
    return [
        series.returns,
        f"ma{settings.short_rows}",
        f"ma{settings.long_rows}",
        settings.volatility_column,
        "sharpe_ratio",
        "max_drawdown",
        "rsi",
    ]


def with_returns(closes: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add the percent change from the previous row, unless the column already exists."""
    if series.returns in closes.columns:
        return closes
    return closes.withColumn(series.returns, fn.period_return(series))


def with_moving_averages(
    closes: DataFrame,
    window_sizes: Sequence[int] = (
        DAILY_INDICATORS.short_rows,
        DAILY_INDICATORS.long_rows,
    ),
    series: Series = DAILY,
) -> DataFrame:
    """Add a moving average column ``ma<n>`` for each window size ``n``."""
    return closes.withColumns(_moving_average_columns(window_sizes, series))


def with_volatility(
    closes: DataFrame,
    settings: IndicatorSettings = DAILY_INDICATORS,
    series: Series = DAILY,
) -> DataFrame:
    """Add the rolling standard deviation of returns, in percentage points per period."""
    volatility = fn.volatility(settings.risk_rows, series)
    return with_returns(closes, series).withColumn(
        settings.volatility_column, volatility
    )


def with_sharpe_ratio(
    closes: DataFrame,
    settings: IndicatorSettings = DAILY_INDICATORS,
    series: Series = DAILY,
) -> DataFrame:
    """Add the rolling ``sharpe_ratio`` and the volatility used as its denominator."""
    moments = with_returns(closes, series).withColumns(
        _return_moment_columns(settings, series)
    )
    return _with_sharpe_from_moments(moments, settings)


def with_drawdown(closes: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add ``max_drawdown``: the current percent change from the running peak close."""
    return closes.withColumn("max_drawdown", fn.drawdown(series))


def with_rsi(
    closes: DataFrame,
    window_size: int = DAILY_INDICATORS.rsi_rows,
    series: Series = DAILY,
) -> DataFrame:
    """Add the ``rsi`` over the last ``window_size`` returns."""
    return with_returns(closes, series).withColumn("rsi", fn.rsi(window_size, series))


def with_indicators(
    closes: DataFrame,
    settings: IndicatorSettings = DAILY_INDICATORS,
    series: Series = DAILY,
) -> DataFrame:
    """Add all seven indicators, reusing the returns column if it already exists."""
    indicator_names = get_indicator_names(settings, series)
    result = _with_rolling_indicators(
        _with_returns_and_drawdown(closes, series), settings, series
    )
    return result.select(*closes.drop(*indicator_names).columns, *indicator_names)


def compute_trailing_indicators(
    closes: DataFrame,
    output_filter: Column,
    settings: IndicatorSettings = DAILY_INDICATORS,
) -> DataFrame:
    """Like ``with_indicators``, but return only each series' trailing rows, selected by ``output_filter``.

    Returns and running peaks are cheap and use the full history. The expensive sliding windows
    are evaluated only on the selected rows and their lookback rows.
    """
    flagged = _with_returns_and_drawdown(
        closes.withColumn("_wanted", output_filter), DAILY
    )
    is_required = F.lead("_wanted", settings.longest_frame - 1, True).over(
        DAILY.ordered
    )
    tail = flagged.withColumn("_in_reach", is_required).filter("_in_reach")
    result = _with_rolling_indicators(tail, settings, DAILY).filter("_wanted")
    indicator_names = get_indicator_names(settings)
    return result.select(*closes.drop(*indicator_names).columns, *indicator_names)


def compute_latest_indicators(
    closes: DataFrame, settings: IndicatorSettings = DAILY_INDICATORS
) -> DataFrame:
    """Return the latest row for each ticker with its indicators, even if they are null."""
    return compute_trailing_indicators(closes, DAILY.among_last(), settings)


def _with_returns_and_drawdown(closes: DataFrame, series: Series) -> DataFrame:
    return_columns = (
        {}
        if series.returns in closes.columns
        else {series.returns: fn.period_return(series)}
    )
    return closes.withColumns({**return_columns, "max_drawdown": fn.drawdown(series)})


def _with_rolling_indicators(
    returns: DataFrame, settings: IndicatorSettings, series: Series
) -> DataFrame:
    rolling_stats = returns.withColumns(
        {
            **_moving_average_columns(
                (settings.short_rows, settings.long_rows), series
            ),
            **_return_moment_columns(settings, series),
            "rsi": fn.rsi(settings.rsi_rows, series),
        }
    )
    return _with_sharpe_from_moments(rolling_stats, settings)


def _moving_average_columns(
    window_sizes: Sequence[int], series: Series
) -> dict[str, Column]:
    return {f"ma{size}": fn.moving_average(size, series) for size in window_sizes}


def _return_moment_columns(
    settings: IndicatorSettings, series: Series
) -> dict[str, Column]:
    return {
        "_mean_return": fn.mean_return(settings.risk_rows, series),
        settings.volatility_column: fn.volatility(settings.risk_rows, series),
    }


def _with_sharpe_from_moments(
    moments: DataFrame, settings: IndicatorSettings
) -> DataFrame:
    ratio = fn.sharpe_ratio(
        "_mean_return",
        settings.volatility_column,
        settings.risk_free_annual,
        settings.periods_per_year,
    )
    return moments.withColumn("sharpe_ratio", ratio).drop("_mean_return")
