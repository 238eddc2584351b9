"""Detect calm and turbulent market regimes with a two-state hidden Markov model (HMM).

Spark aggregates all tickers into a few statistics per date. The model is fitted on one row per date,
so its input size is independent of the number of tickers.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.locations import Location
from barwright.settings import TOLERANCE
from barwright.sources.datasets import Dataset

log = logging.getLogger(__name__)

_CORRELATION_WINDOW_DAYS = 10

_REGIMES = np.array(["calm", "turbulent"])
_INITIAL_TRANSITIONS = np.array([[0.95, 0.05], [0.1, 0.9]])
MAX_STEPS = 500
_CONVERGENCE_TOLERANCE = 1e-4

# Log-likelihood weight of each signal. The first two both reflect market-wide moves, and the rolling
# correlation is highly autocorrelated. At full weight, a single outlier day would form its own regime.
_SIGNAL_WEIGHTS = {
    "median_return": 0.5,
    "log_median_move": 0.5,
    "sign_correlation": 1 / _CORRELATION_WINDOW_DAYS,
}
_VOLATILITY_INDEX = list(_SIGNAL_WEIGHTS).index("log_median_move")


def market_conditions(returns: DataFrame) -> DataFrame:
    """Compute the mean return, mean absolute return (``volatility``) and rolling mean correlation per date.

    A single stock split or bad close can dominate these, so each has a robust counterpart:
    ``median_return``, ``median_move`` and ``sign_correlation`` (the correlation of return signs). The
    medians are approximate, with a relative rank error of at most 1/10,000.
    """
    daily_return = F.col("daily_return")
    ticker_count = F.count(daily_return)

    def sum_products(values: Column) -> Column:
        # The squared sum contains every pairwise product, which avoids a self-join on date.
        sum_sq = F.sum(values * values)
        return F.struct(
            sum_sq.alias("own"),
            F.try_divide(F.pow(F.sum(values), 2) - sum_sq, ticker_count - 1).alias(
                "mutual"
            ),
        )

    def rolling_correlation(name: str) -> Column:
        # An unpartitioned window is safe here because there is only one row per date.
        window = Window.orderBy("date").rowsBetween(
            1 - _CORRELATION_WINDOW_DAYS, Window.currentRow
        )
        return F.try_divide(
            F.sum(f"{name}.mutual").over(window), F.sum(f"{name}.own").over(window)
        )

    daily_stats = returns.groupBy("date").agg(
        ticker_count.alias("tickers"),
        F.avg(daily_return).alias("market_return"),
        F.avg(F.abs(daily_return)).alias("volatility"),
        sum_products(daily_return).alias("correlation"),
        F.percentile_approx(daily_return, 0.5).alias("median_return"),
        F.percentile_approx(F.abs(daily_return), 0.5).alias("median_move"),
        sum_products(F.signum(daily_return)).alias("sign_correlation"),
    )
    return daily_stats.withColumns(
        {
            name: rolling_correlation(name)
            for name in ("correlation", "sign_correlation")
        }
    )


def market_regimes(
    returns: DataFrame, folder: Location, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return ``market_conditions`` with each date's ``regime`` and its probability of being turbulent.

    Labels are inferred from the robust statistics of the full history, including later dates. Writes the
    ``conditions`` and each regime's fitted ``parameters``, with a ``converged`` flag, to ``folder``.
    """
    spark = returns.sparkSession
    conditions = Dataset(folder / "conditions").replace(market_conditions(returns))
    daily_stats = (
        conditions.withColumn("log_median_move", F.log("median_move"))
        .toArrow()
        .sort_by("date")
    )
    signals = np.column_stack(
        [daily_stats[name].to_numpy() for name in _SIGNAL_WEIGHTS]
    )
    # Down-weight dates with few traded tickers, so their regime is mostly inferred from adjacent dates.
    counts = daily_stats["tickers"].to_numpy()
    model = _fit_regimes(
        signals,
        np.outer(counts / counts.max(initial=1), list(_SIGNAL_WEIGHTS.values())),
        max_steps,
    )
    if not model.converged:
        log.warning("the regimes did not converge in %d steps", max_steps)

    parameters = {
        "regime": _REGIMES,
        "converged": [model.converged] * len(_REGIMES),
        "p_stay": model.transitions.diagonal(),
        **{f"mean_{name}": model.means[:, i] for i, name in enumerate(_SIGNAL_WEIGHTS)},
        **{
            f"variance_{name}": model.variances[:, i]
            for i, name in enumerate(_SIGNAL_WEIGHTS)
        },
    }
    Dataset(folder / "parameters").replace(spark.createDataFrame(pa.table(parameters)))
    labels = {
        "date": daily_stats["date"],
        "regime": _REGIMES[model.probabilities.argmax(axis=1)],
        "p_turbulent": model.probabilities[:, 1],
    }
    return conditions.join(spark.createDataFrame(pa.table(labels)), "date")


@dataclass(frozen=True)
class _RegimeModel:
    """A fitted HMM, with the calm regime at index 0.

    ``probabilities`` has shape (dates, regimes), ``transitions`` is indexed by (from regime, to regime),
    and ``means`` and ``variances`` have shape (regimes, signals).
    """

    probabilities: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    converged: bool = True


def _fit_regimes(
    signals: np.ndarray, signal_weights: np.ndarray, max_steps: int
) -> _RegimeModel:
    """Fit a Gaussian HMM by expectation-maximization, initialized by splitting at the mean volatility.

    Both arrays have shape (dates, signals). NaN signals get zero weight.
    """
    # From here on the axes are date, regime and signal.
    values = np.nan_to_num(signals)[:, None]
    weights = (signal_weights * ~np.isnan(signals))[:, None]
    overall_means, overall_variances = _weighted_moments(values, weights)
    is_turbulent = (weights * (values - overall_means))[
        :, 0, _VOLATILITY_INDEX
    ] > TOLERANCE
    probabilities = np.column_stack([~is_turbulent, is_turbulent]).astype(float)
    transitions = _INITIAL_TRANSITIONS
    if not is_turbulent.any():
        return _RegimeModel(
            probabilities,
            transitions,
            *_weighted_moments(values, probabilities[:, :, None] * weights),
        )

    for _ in range(max_steps):
        means, variances = _weighted_moments(
            values, probabilities[:, :, None] * weights
        )
        # A variance floor prevents a regime from collapsing onto a single date.
        variances += overall_variances / 100 + TOLERANCE
        neg_log_likelihood = (
            weights * (np.log(variances) + (values - means) ** 2 / variances)
        ).sum(axis=2) / 2
        likelihoods = np.exp(
            neg_log_likelihood.min(axis=1, keepdims=True) - neg_log_likelihood
        )
        prev_probabilities = probabilities
        probabilities, transitions = _forward_backward(likelihoods, transitions)
        if converged := bool(
            np.abs(probabilities - prev_probabilities).max() < _CONVERGENCE_TOLERANCE
        ):
            break
    order = np.argsort(means[:, _VOLATILITY_INDEX])
    return _RegimeModel(
        probabilities[:, order],
        transitions[np.ix_(order, order)],
        means[order],
        variances[order],
        converged,
    )


def _weighted_moments(
    values: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute weighted means and variances along the date axis."""
    normalized_weights = weights / np.maximum(weights.sum(axis=0), TOLERANCE)
    means = (normalized_weights * values).sum(axis=0)
    return means, (normalized_weights * (values - means) ** 2).sum(axis=0)


def _forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each date's posterior regime probabilities and the re-estimated transition matrix."""
    forward = likelihoods.copy()
    backward = np.ones(likelihoods.shape)
    for day in range(1, len(likelihoods)):
        forward[day] *= forward[day - 1] @ transitions / forward[day - 1].sum()
    for day in reversed(range(1, len(likelihoods))):
        future_likelihood = likelihoods[day] * backward[day]
        backward[day - 1] = transitions @ future_likelihood / future_likelihood.sum()
    pairwise_probs = (
        forward[:-1, :, None] * transitions * (likelihoods * backward)[1:, None]
    )
    # Laplace smoothing keeps every transition probability positive.
    counts = (pairwise_probs / pairwise_probs.sum(axis=(1, 2), keepdims=True)).sum(
        axis=0
    ) + 1
    joint = forward * backward
    return joint / joint.sum(axis=1, keepdims=True), counts / counts.sum(
        axis=1, keepdims=True
    )
