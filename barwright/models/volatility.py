"""Forecast volatility over the next 30 bars with a linear regression pooled across all tickers.

The target is the log ratio of future to current volatility, so a model with all coefficients at 0
reduces to the naive forecast of repeating the current value.
"""

import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import clamp
from barwright.functions.series import DAILY
from barwright.locations import Location
from barwright.models.supervised import Backtest, backtest, with_feature_vector
from barwright.schemas import BAR_KEY
from barwright.settings import DAILY_INDICATORS

HORIZON = DAILY_INDICATORS.risk_rows

# The first three compare the typical absolute return over a window with current volatility. An outlier
# inflates volatility but barely affects the typical return, and volatility reverts to its long-run level.
FEATURES = ("last_week", "last_month", "long_run", "level")

_FEATURE_LIMIT = 8.0


def build_volatility_examples(kpis: DataFrame, test_from: datetime.date) -> DataFrame:
    """Build labelled examples from rows with positive volatility both now and ``HORIZON`` rows ahead.

    Rows whose horizon straddles ``test_from`` go to the ``gap`` split, excluded from training and testing.
    """
    sqrt_abs_return = F.sqrt(F.abs("daily_return"))
    windows = {
        "last_week": DAILY.last(5),
        "last_month": DAILY.last(HORIZON),
        "long_run": DAILY.so_far,
    }
    windowed = kpis.withColumns(
        {
            **{
                name: F.pow(F.avg(sqrt_abs_return).over(window), 2)
                for name, window in windows.items()
            },
            "future_volatility": DAILY.following("volatility_30d", HORIZON),
            "future_date": DAILY.following("date", HORIZON),
        }
    )
    current_vol = F.col("volatility_30d")
    future_vol = F.col("future_volatility")
    split = (
        F.when(F.col("future_date") < test_from, "train")
        .when(F.col("date") >= test_from, "test")
        .otherwise("gap")
    )
    floor = F.col("long_run") / 10
    return windowed.filter((current_vol > 0) & (future_vol > 0)).select(
        *BAR_KEY,
        split.alias("split"),
        current_vol,
        future_vol,
        F.log(future_vol / current_vol).alias("label"),
        *(
            _clamped_log((F.zeroifnull(name) + floor) / current_vol).alias(name)
            for name in windows
        ),
        _clamped_log(current_vol).alias("level"),
    )


def _clamped_log(value: Column) -> Column:
    return clamp(F.zeroifnull(F.log(value)), -_FEATURE_LIMIT, _FEATURE_LIMIT)


def score_volatility(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Compute each example's ``forecast``, falling back to current volatility if there is no model."""
    forecast = F.col("volatility_30d")
    if model:
        examples = model.transform(with_feature_vector(examples, FEATURES))
        forecast = forecast * F.exp(
            clamp("prediction", -_FEATURE_LIMIT, _FEATURE_LIMIT)
        )
    return examples.select(
        *BAR_KEY,
        "split",
        "volatility_30d",
        "future_volatility",
        forecast.alias("forecast"),
    )


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared log error of the model and the naive baseline for each split."""

    def mean_squared_log_error(forecast_col: str) -> Column:
        return F.avg(F.pow(F.log(F.col(forecast_col) / F.col("future_volatility")), 2))

    return predictions.groupBy("split").agg(
        F.count("*").alias("row_count"),
        mean_squared_log_error("forecast").alias("model_error"),
        mean_squared_log_error("volatility_30d").alias("repeat_error"),
    )


def forecast_volatility(
    kpis: DataFrame, test_from: datetime.date, folder: Location
) -> Backtest:
    """Fit, save, score and evaluate the volatility model. Fitting takes a single pass over the data."""
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    examples = build_volatility_examples(kpis, test_from)
    return backtest(
        examples,
        FEATURES,
        estimator,
        LinearRegressionModel,
        score_volatility,
        forecast_errors,
        folder,
    )
