"""Segment tickers by volatility, risk-adjusted return and drawdown using k-means."""

import logging

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import sample_stddev
from barwright.locations import Location
from barwright.operators.indicators import with_drawdown
from barwright.scaling.scratch import materialize
from barwright.sources.datasets import Dataset

log = logging.getLogger(__name__)

# SQL expression for each clustering feature, before standardization.
FEATURES = {
    "log_volatility": "ln(volatility)",
    "reward": "reward",
    "worst_drawdown": "worst_drawdown",
}

MAX_STEPS = 300
_MAX_ATTEMPTS = 5


def risk_profiles(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute each ticker's full-history volatility, risk-adjusted return (``reward``) and worst drawdown."""
    return (
        with_drawdown(returns)
        .groupBy("ticker")
        .agg(
            F.count("daily_return").alias("return_count"),
            sample_stddev("daily_return").alias("volatility"),
            F.try_divide(F.avg("daily_return"), F.stddev_samp("daily_return")).alias(
                "reward"
            ),
            F.min("max_drawdown").alias("worst_drawdown"),
        )
        .filter((F.col("return_count") >= min_returns) & (F.col("volatility") > 0))
        .drop("return_count")
    )


def risk_segments(
    returns: DataFrame,
    folder: Location,
    num_segments: int = 5,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return ``risk_profiles`` with a ``segment``, numbered from 1 in order of increasing volatility.

    Writes the feature ``scaling`` and the standardized cluster ``centres`` to ``folder``, which is
    enough to assign a new ticker to a segment. The centres include a ``converged`` flag.
    """
    profiles = materialize(risk_profiles(returns))
    scaled = _standardize_features(profiles, Dataset(folder / "scaling"))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled.values()))
    )

    num_clusters = (
        profiles.select(*scaled.values()).distinct().limit(num_segments).count()
    )
    if num_clusters < 2:
        segmented = features_df.withColumn("segment", F.lit(1))
        converged = True
    else:
        model, converged = _fit_kmeans(features_df, num_clusters, max_steps)
        volatility_order = np.argsort(
            [log_volatility for log_volatility, *_ in model.clusterCenters()]
        )
        segment_id = F.array_position(
            F.lit(volatility_order.tolist()), F.col("prediction")
        ).cast("int")
        segmented = model.transform(features_df).withColumn("segment", segment_id)

    centroid_cols = (F.avg(value).alias(feature) for feature, value in scaled.items())
    summary_cols = F.count("*").alias("tickers"), F.lit(converged).alias("converged")
    Dataset(folder / "centres").replace(
        segmented.groupBy("segment").agg(*summary_cols, *centroid_cols)
    )
    return segmented.select(*profiles.columns, "segment")


def _standardize_features(profiles: DataFrame, scaling: Dataset) -> dict[str, Column]:
    """Store each feature's mean and standard deviation, and return its z-score column (0 if constant)."""
    values = profiles.selectExpr(
        *(f"{expr} AS {feature}" for feature, expr in FEATURES.items())
    )
    moments = (
        values.unpivot([], list(FEATURES), "axis", "value")
        .groupBy("axis")
        .agg(F.avg("value").alias("mean"), sample_stddev("value").alias("deviation"))
    )
    scaled = dict.fromkeys(FEATURES, F.lit(0.0))
    for feature, mean, stddev in (
        scaling.replace(moments).filter("deviation > 0").collect()
    ):
        scaled[feature] = F.zeroifnull((F.expr(FEATURES[feature]) - mean) / stddev)
    return scaled


def _fit_kmeans(
    features_df: DataFrame, num_clusters: int, max_steps: int
) -> tuple[KMeansModel, bool]:
    """Fit k-means, retrying on non-convergence or empty clusters, and return the model and a success flag."""
    for attempt in range(_MAX_ATTEMPTS):
        estimator = KMeans(
            k=num_clusters,
            seed=attempt,
            initSteps=2 + 4 * attempt,
            maxIter=max_steps,
            tol=1e-3,
        )
        model = estimator.fit(features_df)
        if (
            model.summary.numIter < max_steps
            and sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        ):
            return model, True
    log.warning("the segments did not converge in %d attempts", _MAX_ATTEMPTS)
    return model, False
