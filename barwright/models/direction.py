"""Predict the probability that a ticker's next bar closes higher, using one logistic regression for all tickers."""

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import clamp
from barwright.functions.series import DAILY
from barwright.locations import Location
from barwright.models.supervised import Backtest, backtest, with_feature_vector
from barwright.schemas import BAR_KEY

# Every feature is bounded to [-1, 1], so that a stock split or a bad close price cannot dominate the fit.
FEATURES = {
    "move": "tanh(daily_return / 3)",
    "move_in_deviations": "tanh(daily_return / volatility_30d / 2)",
    "stale": "double(daily_return = 0 AND previous_return <=> 0)",
    "strength": "rsi / 50 - 1",
}

_MIN_PROBABILITY = 1e-6
_SCORE_BINS = 10_000


def build_direction_examples(kpis: DataFrame, test_from: datetime.date) -> DataFrame:
    """Label rows that have a next return. Only labels known before ``test_from`` go in the train split."""
    lag_lead_df = kpis.withColumns(
        {
            "previous_return": DAILY.previous("daily_return"),
            "next_return": DAILY.following("daily_return"),
            "next_date": DAILY.following("date"),
        }
    )
    return lag_lead_df.dropna(
        subset=["daily_return", "sharpe_ratio", "next_return"]
    ).select(
        *BAR_KEY,
        F.when(F.col("next_date") < test_from, "train")
        .otherwise("test")
        .alias("split"),
        (F.col("next_return") > 0).cast("double").alias("label"),
        *(F.expr(formula).alias(name) for name, formula in FEATURES.items()),
    )


def score_direction(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Return each example's label ``went_up`` and predicted probability ``p_up`` (0.5 if ``model`` is None)."""
    probability = F.lit(0.5)
    if model:
        examples = model.transform(with_feature_vector(examples, list(FEATURES)))
        probability = vector_to_array(F.col("probability"))[1]
    return examples.withColumn("p_up", probability).select(
        *BAR_KEY,
        "split",
        (F.col("label") == 1).alias("went_up"),
        clamp("p_up", _MIN_PROBABILITY, 1 - _MIN_PROBABILITY).alias("p_up"),
    )


def direction_quality(predictions: DataFrame) -> DataFrame:
    """Compute the positive label rate, log loss and binned ROC AUC for each split."""
    went_up, p_up = F.col("went_up"), F.col("p_up")
    bins_df = predictions.groupBy(
        "split", F.floor(p_up * _SCORE_BINS).alias("bin")
    ).agg(
        F.count_if(went_up).alias("ups"),
        F.count_if(~went_up).alias("others"),
        F.sum(-F.log(F.when(went_up, p_up).otherwise(1 - p_up))).alias("loss"),
    )
    negatives_below = (
        F.sum("others").over(Window.partitionBy("split").orderBy("bin"))
        - F.col("others") / 2
    )
    positives = F.sum("ups")
    negatives = F.sum("others")
    return (
        bins_df.withColumn("wins", F.col("ups") * negatives_below)
        .groupBy("split")
        .agg(
            (positives + negatives).alias("row_count"),
            (positives / (positives + negatives)).alias("share_up"),
            (F.sum("loss") / (positives + negatives)).alias("log_loss"),
            F.try_divide(F.try_divide(F.sum("wins"), positives), negatives).alias(
                "auc"
            ),
        )
    )


def predict_next_direction(
    kpis: DataFrame, test_from: datetime.date, folder: Location
) -> Backtest:
    """Train and save the direction model, then score the examples and evaluate the predictions."""
    estimator = LogisticRegression(regParam=1e-3, tol=1e-5)
    examples = build_direction_examples(kpis, test_from)
    return backtest(
        examples,
        list(FEATURES),
        estimator,
        LogisticRegressionModel,
        score_direction,
        direction_quality,
        folder,
    )
