"""A GARCH(1, 1) volatility model per ticker, with variance targeting at the ticker's long-run variance.

The conditional variance is recursive in time, so each task loops over time steps and vectorizes
across a batch of tickers and candidate parameters.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import varies

_FIT_SCHEMA = (
    "ticker string, return_count bigint, variance double, alpha double, beta double, loss double, "
    "next_volatility double, converged boolean"
)

# Starting points and search directions, as (alpha, beta).
_PARAM_GRID = np.array(
    [(alpha / 10, beta / 10) for alpha in range(10) for beta in range(10 - alpha)]
)
_SEARCH_DIRECTIONS = np.array(
    [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]
)

_MAX_PERSISTENCE = 0.999
MAX_STEPS = 200
# The step size is halved whenever no candidate lowers the loss. Below this threshold, the fit has converged.
_MIN_STEP_SIZE = 0.005
_TICKERS_PER_BATCH = 512


def fit_garch(
    returns: DataFrame, min_returns: int = 100, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Fit each ticker with a long enough, non-constant return series, and forecast its next-day volatility.

    ``loss`` is the mean of ``ln(h) + e * e / h`` over the demeaned returns ``e`` and conditional variances ``h``.
    ``converged`` is false for tickers whose search does not finish within ``max_steps``.
    """
    ordered_returns = F.sort_array(F.collect_list(F.struct("date", "daily_return")))[
        "daily_return"
    ]
    series_df = (
        returns.filter(F.isnotnull("daily_return"))
        .groupBy("ticker")
        .agg(ordered_returns.alias("returns"), varies("daily_return").alias("varies"))
        .filter(F.col("varies") & (F.size("returns") >= min_returns))
    )
    return series_df.mapInArrow(partial(_fit_batches, max_steps), _FIT_SCHEMA)


def _fit_batches(
    max_steps: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Series are padded to the longest in their batch, so bucket them by length to limit padding.
        length_buckets = np.log2(pc.list_value_length(batch["returns"]).to_numpy()) // 3
        for bucket in (
            batch.filter(length_buckets == bucket_id)
            for bucket_id in np.unique(length_buckets)
        ):
            for start in range(0, len(bucket), _TICKERS_PER_BATCH):
                yield _fit(bucket.slice(start, _TICKERS_PER_BATCH), max_steps)


def _fit(series: pa.RecordBatch, max_steps: int) -> pa.RecordBatch:
    """Run a grid search, then refine the best point with a pattern search, which never increases the loss."""
    counts = pc.list_value_length(series["returns"]).to_numpy().astype(np.int64)
    is_observed = np.arange(counts.max()) < counts[:, None]
    returns = np.zeros(is_observed.shape)
    returns[is_observed] = pc.list_flatten(series["returns"]).to_numpy()
    squared_residuals = (
        np.where(is_observed, returns - (returns.sum(axis=1) / counts)[:, None], 0.0)
        ** 2
    )
    variance = squared_residuals.sum(axis=1) / counts

    squared_residuals /= variance[:, None]
    active = np.arange(len(series))
    candidates = np.broadcast_to(_PARAM_GRID, (len(series), *_PARAM_GRID.shape))
    parameters = np.zeros((len(series), 2))
    step_size = np.full(len(series), 0.05)
    loss, forecast = np.zeros((2, len(series)))
    for _ in range(max_steps):
        losses, forecasts = _evaluate_candidates(
            squared_residuals[active], is_observed[active], candidates
        )
        best = np.arange(len(active)), losses.argmin(axis=1)
        parameters[active], loss[active], forecast[active] = (
            candidates[best],
            losses[best],
            forecasts[best],
        )
        step_size[active[best[1] == 0]] /= 2
        active = active[step_size[active] >= _MIN_STEP_SIZE]
        if not len(active):
            break
        trial_points = np.maximum(
            parameters[active, None]
            + step_size[active, None, None] * _SEARCH_DIRECTIONS,
            0.0,
        )
        is_feasible = trial_points.sum(axis=2, keepdims=True) <= _MAX_PERSISTENCE
        candidates = np.where(is_feasible, trial_points, parameters[active, None])
    return pa.record_batch(
        {
            "ticker": series["ticker"],
            "return_count": counts,
            "variance": variance,
            "alpha": parameters[:, 0],
            "beta": parameters[:, 1],
            "loss": loss / counts + np.log(variance),
            "next_volatility": np.sqrt(forecast * variance),
            "converged": step_size < _MIN_STEP_SIZE,
        }
    )


def _evaluate_candidates(
    squared_residuals: np.ndarray, is_observed: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total loss and variance forecast per ticker and candidate, in units of the long-run variance."""
    alpha, beta = np.ascontiguousarray(candidates.transpose(2, 0, 1))
    omega = 1 - alpha - beta
    conditional_variance = np.ones(alpha.shape)
    loss = np.zeros(alpha.shape)
    for squared_residual, mask in zip(
        squared_residuals.T[:, :, None], is_observed.T[:, :, None]
    ):
        loss += mask * (
            np.log(conditional_variance) + squared_residual / conditional_variance
        )
        np.copyto(
            conditional_variance,
            omega + alpha * squared_residual + beta * conditional_variance,
            where=mask,
        )
    return loss, conditional_variance
