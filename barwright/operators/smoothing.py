"""Recursively smoothed indicators, where each value depends on the full preceding history."""

from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.indicators import (
    period_return,
    positive_part,
    relative_strength_index,
)
from barwright.functions.series import DAILY
from barwright.operators.bars import filter_positive_closes
from barwright.operators.per_series import with_series_columns
from barwright.schemas import BAR_KEY


def apply_exponential_smoothing(
    df: DataFrame, alphas: Mapping[str, float]
) -> DataFrame:
    """Replace each column in ``alphas`` with its exponential moving average, using the given smoothing factor.

    Each average starts at its column's first non-null value.
    """

    def compute_emas(*columns):
        return [
            pd.Series(values).ewm(alpha=alpha, adjust=False).mean().to_numpy()
            for values, alpha in zip(columns, alphas.values())
        ]

    return with_series_columns(df, list(alphas), list(alphas), compute_emas)


def wilder_rsi(closes: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI, seeded with simple averages of the first ``period`` price changes."""
    changes = closes.where(F.isnotnull("close")).select(
        *BAR_KEY,
        (F.col("close") - DAILY.previous("close")).alias("change"),
        (DAILY.row_number() - 1).alias("change_no"),
    )
    change = F.col("change")
    change_no = F.col("change_no")
    components = {"gain": positive_part(change), "loss": positive_part(-change)}
    seeded = (
        F.when(change_no == period, F.sum(component).over(DAILY.so_far) / period)
        .when(change_no > period, component)
        .alias(name)
        for name, component in components.items()
    )
    smoothed = apply_exponential_smoothing(
        changes.select(*BAR_KEY, *seeded), dict.fromkeys(components, 1 / period)
    )
    rsi = F.when(F.isnotnull("loss"), relative_strength_index("gain", "loss"))
    return smoothed.select(*BAR_KEY, rsi.alias("smoothed_rsi"))


def exponential_averages(
    closes: DataFrame, spans: Sequence[int] = (7, 30), variance_alpha: float = 0.06
) -> DataFrame:
    """Compute ``ema<n>`` for each span and the exponentially weighted volatility, using positive closes only."""
    alphas = {f"ema{span}": 2 / (span + 1) for span in spans}
    inputs = filter_positive_closes(closes).select(
        *BAR_KEY,
        *(F.col("close").alias(name) for name in alphas),
        F.pow(period_return(), 2).alias("variance"),
    )
    smoothed = apply_exponential_smoothing(
        inputs, {**alphas, "variance": variance_alpha}
    )
    return smoothed.select(*BAR_KEY, *alphas, F.sqrt("variance").alias("ew_volatility"))
