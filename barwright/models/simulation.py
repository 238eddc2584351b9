"""Monte Carlo simulation of portfolio risk, bootstrapped from each portfolio's historical returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.functions.numeric import round_for_comparison

HORIZON_DAYS = 30
MIN_HISTORY_DAYS = 30

# With this many paths, the tail probability at the estimated 5th percentile has a standard error of 0.2%.
NUM_PATHS = 10_000

_LOSS_TOLERANCE = 1e-6
_RISK_SCHEMA = pa.schema(
    {
        "universe_id": pa.int64(),
        "history_days": pa.int64(),
        **dict.fromkeys(["outcome_p5", "drawdown_p5", "loss_chance"], pa.float64()),
    }
)


def simulate_risk(
    performance: DataFrame,
    seed: int = 0,
    horizon: int = HORIZON_DAYS,
    num_paths: int = NUM_PATHS,
    min_history: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Estimate the loss probability and 5th-percentile return and drawdown per universe with enough history.

    Each path compounds ``horizon`` samples drawn with replacement from the universe's ``portfolio_return``
    values. The RNG is seeded only by ``seed`` and the universe ID, so task retries are deterministic.
    """

    def simulate_universe(history: pa.Table) -> pa.Table:
        if len(history) < min_history:
            return _RISK_SCHEMA.empty_table()
        universe_id = history["universe_id"][0].as_py()
        growth_factors = 1 + history.sort_by("date")["change"].to_numpy() / 100
        rng = np.random.default_rng([seed % 2**64, universe_id % 2**64])
        value = np.ones(num_paths)
        peak = np.ones(num_paths)
        min_peak_ratio = np.ones(num_paths)
        for _ in range(horizon):
            value *= rng.choice(growth_factors, num_paths)
            np.maximum(peak, value, out=peak)
            np.fmin(min_peak_ratio, value / peak, out=min_peak_ratio)
        total_return = 100 * value - 100
        drawdown = 100 * min_peak_ratio - 100
        tail_quantiles = np.quantile(
            [total_return, drawdown], 0.05, axis=1, method="inverted_cdf"
        )
        row = (
            universe_id,
            len(history),
            *tail_quantiles,
            (total_return < -_LOSS_TOLERANCE).mean(),
        )
        return pa.table([[field] for field in row], schema=_RISK_SCHEMA)

    # Round off floating-point noise in the mean return, which depends on summation order.
    returns = performance.select(
        "universe_id", "date", round_for_comparison("portfolio_return").alias("change")
    )
    return returns.groupBy("universe_id").applyInArrow(
        simulate_universe, from_arrow_schema(_RISK_SCHEMA)
    )
