"""Risk and performance measures of single tickers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions import indicators as fn
from barwright.functions.numeric import percent_change, sample_stddev
from barwright.functions.series import DAILY
from barwright.operators.bars import filter_positive_closes
from barwright.operators.indicators import with_drawdown
from barwright.operators.per_series import with_series_columns
from barwright.operators.periods import first_non_null_by_date, latest
from barwright.schemas import BAR_KEY
from barwright.settings import DAILY_INDICATORS, TOLERANCE, TRADING_DAYS_PER_YEAR


def compute_annualized_sharpe(
    returns: DataFrame, rows: int = DAILY_INDICATORS.risk_rows
) -> DataFrame:
    """Rolling volatility and Sharpe ratio in yearly units, with the customary grade."""
    moments = returns.withColumns(
        {"mean": fn.mean_return(rows), "deviation": fn.volatility(rows)}
    )
    ratio = F.col("annual_sharpe")
    grade = (
        F.when(ratio > 2, "excellent").when(ratio > 1, "good").when(ratio <= 1, "weak")
    )
    return moments.select(
        *BAR_KEY,
        fn.annualized("deviation").alias("annual_volatility"),
        fn.annual_sharpe("mean", "deviation").alias("annual_sharpe"),
    ).withColumn("grade", grade)


def worst_drawdown(closes: DataFrame) -> DataFrame:
    """The current drawdown, the date of its peak, and the deepest drawdown so far."""
    peaks = closes.withColumn("peak", fn.running_peak())
    drawdown = percent_change("close", "peak")
    return peaks.select(
        *BAR_KEY,
        F.when(F.isnotnull("peak"), DAILY.run_start("peak")).alias("peak_date"),
        drawdown.alias("max_drawdown"),
        F.min(drawdown).over(DAILY.so_far).alias("worst_drawdown"),
    )


def drawdown_episodes(closes: DataFrame) -> DataFrame:
    """Every fall below an earlier high, with its trough, depth, length and recovery."""
    under_water = F.col("close") < F.col("peak")
    return (
        filter_positive_closes(closes)
        .withColumns({"peak": fn.running_peak(), "next_date": DAILY.following("date")})
        .withColumn("peak_date", DAILY.latest(F.when(~under_water, F.col("date"))))
        .filter(under_water)
        .groupBy("ticker", "peak_date")
        .agg(
            F.min(F.struct("close", "date"))["date"].alias("trough_date"),
            F.max_by("next_date", "date").alias("recovery_date"),
            percent_change(F.min("close"), F.max("peak")).alias("depth"),
            F.count("*").cast("int").alias("rows_under"),
        )
    )


def performance_summary(returns: DataFrame) -> DataFrame:
    """One row per ticker on its whole history."""
    deviation = sample_stddev("daily_return")
    return (
        with_drawdown(returns)
        .groupBy("ticker")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("bar_count"),
            percent_change(latest("close"), first_non_null_by_date("close")).alias(
                "total_return"
            ),
            fn.annualized(deviation).alias("annual_volatility"),
            fn.annual_sharpe(F.avg("daily_return"), deviation).alias("annual_sharpe"),
            F.max("daily_return").alias("best_return"),
            F.min("daily_return").alias("worst_return"),
            F.min("max_drawdown").alias("worst_drawdown"),
        )
    )


def value_at_risk(
    returns: DataFrame,
    rows: int = TRADING_DAYS_PER_YEAR,
    min_sample: int = 30,
    confidence: int = 95,
) -> DataFrame:
    """Historical value at risk and expected shortfall from the ``rows`` rows before each day.

    A window would rebuild and sort each row's sample in boxed values. NumPy selects the tails of
    all of a ticker's samples in one call.
    """

    def tails(daily: np.ndarray) -> list[np.ndarray]:
        padded = np.concatenate(
            [np.full(rows, np.inf), np.where(np.isnan(daily), np.inf, daily)]
        )
        samples = np.sort(np.lib.stride_tricks.sliding_window_view(padded[:-1], rows))
        sizes = np.count_nonzero(samples < np.inf, axis=1)
        tail_sizes = np.maximum(-(-sizes * (100 - confidence) // 100), 1)
        worst = samples[:, : tail_sizes.max()]
        edge = np.arange(len(daily)), tail_sizes - 1
        return [
            daily,
            sizes.astype(float),
            worst[edge],
            worst.cumsum(axis=1)[edge] / tail_sizes,
        ]

    threshold = f"var_{confidence}"
    measured = with_series_columns(
        returns.select(*BAR_KEY, "daily_return"),
        ["daily_return"],
        ["daily_return", "sample_size", threshold, "shortfall"],
        tails,
    )
    return measured.filter(F.col("sample_size") >= min_sample).select(
        *BAR_KEY,
        F.col("sample_size").cast("int"),
        threshold,
        "shortfall",
        (F.col("daily_return") < F.col(threshold) - TOLERANCE).alias("breach"),
    )


def find_return_outliers(
    returns: DataFrame,
    actions: DataFrame,
    rows: int = 30,
    min_sample: int = 20,
    limit: float = 5,
) -> DataFrame:
    """Returns over ``limit`` deviations from the recent mean, and whether a split explains them."""
    before = DAILY.before(rows)
    excess = F.col("daily_return") - F.avg("daily_return").over(before)
    outliers = returns.withColumns(
        {
            "z_score": F.try_divide(excess, F.stddev_samp("daily_return").over(before)),
            "sample_size": F.count("daily_return").over(before),
            "previous_date": DAILY.previous("date"),
        }
    ).filter((F.col("sample_size") >= min_sample) & (F.abs("z_score") > limit))
    # A set of dates is bounded by the calendar, however often a split is announced.
    splits = (
        actions.filter(F.col("kind") == "split")
        .groupBy("ticker")
        .agg(F.collect_set("ex_date").alias("split_dates"))
    )
    spanned = F.exists(
        "split_dates",
        lambda day: (day > F.col("previous_date")) & (day <= F.col("date")),
    )
    return outliers.join(splits, "ticker", "left").select(
        *BAR_KEY,
        "daily_return",
        "z_score",
        F.coalesce(spanned, F.lit(False)).alias("has_split"),
    )
