"""Shared helpers for the forecasting jobs: train on earlier dates, save the model, and score all rows."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.locations import Location
from barwright.scaling.scratch import materialize_and_count
from barwright.sources.datasets import Dataset

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """A model's ``predictions`` for all examples, and its stored ``quality`` metrics per split."""

    predictions: DataFrame
    quality: DataFrame


def with_feature_vector(examples: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into the ``features`` vector column that MLlib expects."""
    return examples.withColumn("features", array_to_vector(F.array(*feature_cols)))


def backtest(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    model_class: type[Model],
    score: Callable[[DataFrame, Model | None], DataFrame],
    evaluate: Callable[[DataFrame], DataFrame],
    folder: Location,
) -> Backtest:
    """Score all examples with the model saved in ``folder``, then log and store its evaluation metrics.

    If no saved model exists, ``estimator`` is first fitted on the ``train`` split and saved.
    If there are no training rows either, ``score`` receives None as the model.
    """
    is_train = F.col("split") == "train"
    examples, train_count = materialize_and_count(examples, is_train)
    model_dir = folder / "model"
    if model_dir.exists():
        log.info("scoring with the model in %s", model_dir.path)
    elif train_count:
        estimator.fit(
            with_feature_vector(examples.filter(is_train), feature_cols)
        ).save(model_dir.path)
        log.info(
            "fitted a model on %d rows, and stored it in %s",
            train_count,
            model_dir.path,
        )
    predictions = score(
        examples, model_class.load(model_dir.path) if model_dir.exists() else None
    )
    metrics = Dataset(folder / "quality").replace(evaluate(predictions))
    for split_metrics in sorted(metrics.collect()):
        log.info("quality: %s", split_metrics.asDict())
    return Backtest(predictions, metrics)
