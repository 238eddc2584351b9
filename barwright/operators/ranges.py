"""Indicators that use a bar's high, low and volume as well as its close."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.series import DAILY
from barwright.schemas import BAR_KEY


def range_volume_indicators(
    bars: DataFrame, range_window_size: int = 14, vwap_window_size: int = 30
) -> DataFrame:
    """Compute average true range, stochastic oscillator, VWAP and on-balance volume.

    ``bars`` must have one row per ticker and date. Bars are first filtered to those with
    ``0 < low <= close <= high`` and a non-null, non-negative volume. Division by zero yields null.
    """
    high, low, close, volume, prev_close = map(
        F.col, ["high", "low", "close", "volume", "previous"]
    )
    range_window = DAILY.last(range_window_size)
    vwap_window = DAILY.last(vwap_window_size)
    true_range = F.greatest(high, prev_close) - F.least(low, prev_close)
    lowest_low = F.min(low).over(range_window)
    highest_high = F.max(high).over(range_window)
    turnover = F.sum((high + low + close) / 3 * volume).over(vwap_window)
    total_volume = F.sum(volume.cast("double")).over(vwap_window)
    signed_volume = (
        F.when(close > prev_close, volume)
        .when(close < prev_close, -volume)
        .otherwise(0)
    )
    return (
        bars.filter((low > 0) & close.between(low, high) & (volume >= 0))
        .withColumn("previous", DAILY.previous(close))
        .select(
            *BAR_KEY,
            F.avg(true_range).over(range_window).alias(f"atr{range_window_size}"),
            F.try_divide(100 * (close - lowest_low), highest_high - lowest_low).alias(
                f"stochastic{range_window_size}"
            ),
            F.try_divide(turnover, total_volume).alias(f"vwap{vwap_window_size}"),
            F.try_sum(signed_volume).over(DAILY.so_far).alias("on_balance_volume"),
        )
    )
