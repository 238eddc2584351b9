"""Principal component analysis of returns across all tickers.

The ticker-by-ticker correlation matrix has the same nonzero eigenvalues as the date-by-date Gram
matrix of the same standardized series. The latter is a sum over tickers, and its size depends only
on the number of dates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.correlation.panel import (
    Panel,
    sum_over_series,
    matrix_to_vectors,
    iter_standardized_blocks,
)
from barwright.locations import Location
from barwright.sources.datasets import Dataset

# Number of basis vectors iterated together. A larger subspace converges in fewer passes over the series.
SUBSPACE_DIM = 512
MAX_PASSES = 100

# Maximum residual norm per factor, relative to the largest eigenvalue.
_RESIDUAL_TOLERANCE = 1e-6


class ConvergenceError(ArithmeticError):
    """Raised when the factors do not converge within the maximum number of passes."""


def return_factors(
    panel: Panel,
    folder: Location,
    num_factors: int = 3,
    directions: int = SUBSPACE_DIM,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Compute each factor's ``score`` per date, scaled to unit norm, and its ``explained`` variance ratio.

    Each ticker's ``loadings`` (its correlations with the factors) are written to ``folder``. The
    result is empty unless the ticker and date counts both exceed ``num_factors``. Raises
    ``ConvergenceError`` rather than returning unconverged factors after ``max_passes``.
    """
    spark = panel.series.sparkSession
    calendar = panel.calendar
    panel, num_tickers = panel.moving().stored()
    if min(num_tickers, len(calendar)) > num_factors:
        scores = _compute_top_eigenvectors(panel, num_factors, directions, max_passes)
    else:
        scores = np.empty((len(calendar), 0))

    def project(batches):
        for block, (vectors, _) in iter_standardized_blocks(batches, calendar):
            yield pa.record_batch(
                {
                    "ticker": block["ticker"],
                    "by_factor": matrix_to_vectors(vectors @ scores),
                }
            )

    projected_df = panel.series.mapInArrow(
        project, "ticker string, by_factor array<double>"
    )
    loadings_df = Dataset(folder / "loadings").replace(
        _explode_factors(projected_df, "loading")
    )
    explained_variance_df = loadings_df.groupBy("factor_no").agg(
        F.avg(F.pow("loading", 2)).alias("explained")
    )
    scores_by_date = pa.table(
        {
            "date": calendar.astype("datetime64[D]"),
            "by_factor": matrix_to_vectors(scores),
        }
    )
    return _explode_factors(spark.createDataFrame(scores_by_date), "score").join(
        explained_variance_df, "factor_no"
    )


def _compute_top_eigenvectors(
    panel: Panel, k: int, directions: int, max_passes: int
) -> np.ndarray:
    """Run subspace iteration until the residuals of the top ``k`` eigenvectors are within tolerance."""
    num_days = len(panel.calendar)
    product = np.random.default_rng(0).normal(
        size=(num_days, min(num_days, max(directions, k)))
    )
    for _ in range(max_passes):
        basis = np.linalg.qr(product).Q
        product = sum_over_series(
            panel, lambda block, basis=basis: block.T @ (block @ basis)
        )
        eigvals, rotation = np.linalg.eigh(basis.T @ product)
        top_eigvals = eigvals[::-1][:k]
        rotation = rotation[:, ::-1][:, :k]
        eigvecs = basis @ rotation
        if (
            np.linalg.norm(product @ rotation - eigvecs * top_eigvals, axis=0).max()
            <= _RESIDUAL_TOLERANCE * top_eigvals[0]
        ):
            # An eigenvector's sign is arbitrary; make its largest-magnitude entry positive for reproducibility.
            return eigvecs * np.sign(
                eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(k)]
            )
    raise ConvergenceError(
        f"the factors did not converge in {max_passes} passes; allow more passes or directions"
    )


def _explode_factors(df: DataFrame, value_col: str) -> DataFrame:
    exploded_df = df.select(
        "*", F.posexplode("by_factor").alias("factor_no", value_col)
    ).drop("by_factor")
    return exploded_df.withColumn("factor_no", F.col("factor_no") + 1)
