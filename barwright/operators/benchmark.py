"""Correlation and beta of tickers against a benchmark ticker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.indicators import period_return
from barwright.functions.numeric import clamp, varies
from barwright.functions.series import DAILY
from barwright.operators.bars import compute_daily_returns, get_ticker_closes
from barwright.schemas import BAR_KEY


def join_benchmark_returns(bars: DataFrame, benchmark: str) -> DataFrame:
    """Pair each non-benchmark ticker's ``own`` return with the ``market`` return; if either is null, both are.

    The benchmark has only one row per date, so it is safe to broadcast.
    """
    market_returns = get_ticker_closes(bars, benchmark).select(
        "date", period_return().alias("market")
    )
    ticker_returns = compute_daily_returns(bars.filter(F.col("ticker") != benchmark))
    return ticker_returns.join(F.broadcast(market_returns), "date", "left").select(
        *BAR_KEY,
        F.when(F.isnotnull("market"), F.col("daily_return")).alias("own"),
        F.when(F.isnotnull("daily_return"), F.col("market")).alias("market"),
    )


def compute_rolling_benchmark_correlation(
    bars: DataFrame, benchmark: str, window_size: int = 30
) -> DataFrame:
    """Compute each ticker's correlation with the benchmark over their last ``window_size`` common dates."""
    window = DAILY.last(window_size)
    # The built-in corr raises an error on a zero-variance window, so compute it manually with try_divide.
    stddev_product = F.stddev_pop("own").over(window) * F.stddev_pop("market").over(
        window
    )
    return (
        join_benchmark_returns(bars, benchmark)
        .filter(F.isnotnull("own"))
        .select(
            *BAR_KEY,
            F.least(DAILY.row_number(), F.lit(window_size)).alias("frame_rows"),
            F.try_divide(
                F.covar_pop("own", "market").over(window), stddev_product
            ).alias("correlation"),
        )
        .withColumn("correlation", clamp("correlation", -1.0, 1.0))
    )


def market_beta(bars: DataFrame, benchmark: str) -> DataFrame:
    """Compute beta, alpha and R-squared from an OLS regression of each ticker's returns on the benchmark's."""
    covariance = F.covar_pop("own", "market")
    market_variance = F.var_pop("market")
    slope = F.try_divide(covariance, market_variance)
    beta = F.when(varies("market"), F.when(varies("own"), slope).otherwise(0.0))
    r_squared = F.least(slope * F.try_divide(covariance, F.var_pop("own")), F.lit(1.0))
    return (
        join_benchmark_returns(bars, benchmark)
        .groupBy("ticker")
        .agg(
            F.count("own").alias("common_dates"),
            beta.alias("beta"),
            (F.avg("own") - beta * F.avg("market")).alias("alpha"),
            F.when(varies("market") & varies("own"), r_squared).alias("r_squared"),
        )
    )
