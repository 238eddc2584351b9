"""Risk parity weights, at which every ticker in a universe contributes equal risk.

Let ``U`` be the members' standardized return series and ``k`` the fraction of each correlation retained
after shrinkage. The risk exposures ``y`` must satisfy ``y * ((1 - k) y + k U z) = 1`` with ``z = U'y``,
and the weights are ``y`` divided by the standard deviations. Given the portfolio series ``z``, each
exposure has a closed form, so Newton's method runs on ``z``, whose size depends only on the calendar.
The solver only needs sums over members, which are computed in a single task for small universes and
distributed across the cluster for large ones.
"""

import io
import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.correlation.panel import (
    Panel,
    build_return_matrix,
    series_per_block,
    standardize,
    to_unit_vectors,
)
from barwright.correlation.tiles import Holdings
from barwright.locations import Location
from barwright.scaling.joins import lookup_join
from barwright.scaling.scratch import materialize, materialize_and_count
from barwright.sources.datasets import Dataset

log = logging.getLogger(__name__)

# Correlation shrinkage guarantees a unique solution even when members are perfectly (anti-)correlated.
CORRELATION_SHRINK_FACTOR = 0.9

# Largest universe solved in a single task. The effective limit is lower for long calendars.
MAX_MEMBERS_PER_TASK = 4_000

MAX_STEPS = 200

_CONVERGENCE_TOLERANCE = 1e-18
_WEIGHTS_SCHEMA = "universe_id bigint, ticker string, weight double, converged boolean"
_SOLVER_STATE_SCHEMA = "universe_id bigint, search binary, converged boolean"


def risk_parity_weights(
    panel: Panel,
    universes: DataFrame,
    task_members: int = MAX_MEMBERS_PER_TASK,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Compute the ``weight`` of each universe's non-constant members, with a per-universe ``converged`` flag."""
    calendar = panel.calendar

    def solve_universe(members):
        vectors, norms = standardize(build_return_matrix(members, calendar))
        # Project onto the subspace spanned by the members, which reduces dimensions but preserves dot products.
        vectors = np.linalg.qr(vectors.T, mode="r").T
        state = NewtonSearch.start(vectors.shape[1], vectors.shape[1])
        for _ in range(max_steps):
            state = state.advance(state.member_sums(vectors))
            if state.converged:
                break
        weights = _solve_exposures(vectors, state.series) / norms
        return _build_weight_table(members, weights / weights.sum(), state)

    holdings = Holdings.of_panel(universes, panel.moving(), task_members)
    result = (
        holdings.short()
        .groupBy("universe_id")
        .applyInArrow(solve_universe, _WEIGHTS_SCHEMA)
    )
    return (
        result.union(_solve_large_universes(holdings, calendar, max_steps))
        if holdings.has_long_lists
        else result
    )


def store_risk_parity(
    panel: Panel, universes: DataFrame, folder: Location, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Compute the weights, write the ``unconverged`` universes to ``folder``, and warn if there are any."""
    is_unconverged = ~F.col("converged")
    weights, unconverged_count = materialize_and_count(
        risk_parity_weights(panel, universes, max_steps=max_steps), is_unconverged
    )
    report = Dataset(folder / "unconverged")
    report.replace(
        weights.filter(is_unconverged)
        .groupBy("universe_id")
        .agg(F.count("*").alias("members"))
    )
    if unconverged_count:
        log.warning(
            "some lists' weights did not converge; see %s", report.current().path
        )
    return weights.drop("converged")


class NewtonSearch(NamedTuple):
    """State of the fixed-point solver for one universe's portfolio series.

    Curvature is measured along the columns of ``basis``. If they span all dates, every step is an exact
    Newton step. If the calendar is too long for that, subspace iteration rotates the basis towards the
    directions of highest curvature, and the remaining directions get a damped gradient step.
    """

    series: np.ndarray
    residual: np.ndarray
    step: np.ndarray
    damping: float
    basis: np.ndarray
    converged: bool

    @classmethod
    def start(cls, size: int, directions: int) -> "NewtonSearch":
        return cls(
            np.zeros(size),
            np.full(size, np.inf),
            np.zeros(size),
            1.0,
            np.eye(size, directions),
            False,
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "NewtonSearch":
        return cls(*np.load(io.BytesIO(data)).values())

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), *self)
        return buffer.getvalue()

    def member_sums(self, vectors: np.ndarray) -> np.ndarray:
        """Return the implied portfolio series after the next step, column-stacked with the curvature along the basis."""
        exposures = _solve_exposures(vectors, self.series + self.step)
        sensitivity = (
            CORRELATION_SHRINK_FACTOR
            * exposures**2
            / (1 + (1 - CORRELATION_SHRINK_FACTOR) * exposures**2)
        )
        return vectors.T @ np.column_stack(
            [exposures, sensitivity[:, None] * (vectors @ self.basis)]
        )

    def advance(self, sums: np.ndarray) -> "NewtonSearch":
        """Accept the step if it reduces the residual and halve it otherwise, given the total ``member_sums``."""
        series = self.series + self.step
        damping = 1.0
        basis = self.basis
        residual = sums[:, 0] - series
        if residual @ residual >= self.residual @ self.residual:
            series = self.series
            residual = self.residual
            damping = self.damping / 2
        projected_residual = basis.T @ residual
        curvature = basis.T @ sums[:, 1:]
        step = basis @ np.linalg.solve(
            np.eye(len(projected_residual)) + curvature, projected_residual
        )
        if len(projected_residual) < len(series):
            step += (residual - basis @ projected_residual) / (
                1 + np.linalg.eigvalsh(curvature)[0]
            )
            basis = np.linalg.qr(sums[:, 1:]).Q
        if step @ residual <= _CONVERGENCE_TOLERANCE * (1 + series @ series):
            return NewtonSearch(
                series + step, residual, step, damping, basis[:, :0], True
            )
        return NewtonSearch(series, residual, damping * step, damping, basis, False)


def _solve_large_universes(
    holdings: Holdings, calendar: np.ndarray, max_steps: int
) -> DataFrame:
    """Solve all large universes together, running one job per iteration over the blocks of unconverged ones."""
    size = len(calendar)
    directions = series_per_block(calendar, len(calendar))
    members = materialize(
        holdings.rows.filter("blocks > 1").select(
            "universe_id", "block", "ticker", "days", "returns"
        )
    )
    blocks = members.select("universe_id", "block").distinct()

    def load_state(rows):
        data = rows["search"][0].as_py()
        return (
            NewtonSearch.from_bytes(data)
            if data
            else NewtonSearch.start(size, directions)
        )

    def apply_per_block(states, func, schema):
        grouped_members = members.join(states, "universe_id", "left_semi").groupBy(
            "universe_id", "block"
        )
        # Rename the keys to avoid ambiguous column references in the cogroup.
        block_states = blocks.join(states, "universe_id").toDF(
            "list", "part", "search", "converged"
        )
        return grouped_members.cogroup(
            block_states.groupBy("list", "part")
        ).applyInArrow(func, schema)

    def compute_block_sums(block, block_state):
        sums = load_state(block_state).member_sums(to_unit_vectors(block, calendar))
        return pa.table(
            {
                "universe_id": block_state["list"],
                "search": block_state["search"],
                "sums": [sums.tobytes()],
            }
        )

    def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(np.frombuffer(sums.as_buffer()) for sums in batch["sums"])
        state = load_state(batch).advance(total.reshape(size, -1))
        state_columns = {"search": [state.to_bytes()], "converged": [state.converged]}
        yield pa.record_batch(
            {"universe_id": batch["universe_id"][:1], **state_columns}
        )

    def compute_block_weights(block, block_state):
        state, (vectors, norms) = load_state(block_state), standardize(
            build_return_matrix(block, calendar)
        )
        return _build_weight_table(
            block, _solve_exposures(vectors, state.series) / norms, state
        )

    initial_states = blocks.selectExpr(
        "universe_id", "X'' AS search", "false AS converged"
    ).distinct()
    active, active_count = materialize_and_count(initial_states)
    converged = active.limit(0)
    for _ in range(max_steps):
        if not active_count:
            break
        sums = apply_per_block(
            active, compute_block_sums, "universe_id bigint, search binary, sums binary"
        )
        states, active_count = materialize_and_count(
            sums.groupBy("universe_id").applyInArrow(
                update_state, _SOLVER_STATE_SCHEMA
            ),
            ~F.col("converged"),
        )
        active = states.filter("NOT converged")
        converged = converged.union(states.filter("converged"))

    unscaled = materialize(
        apply_per_block(converged.union(active), compute_block_weights, _WEIGHTS_SCHEMA)
    )
    totals = unscaled.groupBy("universe_id").agg(F.sum("weight").alias("total"))
    scaled = lookup_join(unscaled, totals, ["universe_id"]).withColumn(
        "weight", F.col("weight") / F.col("total")
    )
    return scaled.drop("total")


def _build_weight_table(
    members: pa.Table, weights: np.ndarray, state: NewtonSearch
) -> pa.Table:
    weighted = members.select(["universe_id", "ticker"]).append_column(
        "weight", [weights]
    )
    return weighted.append_column(
        "converged", pa.repeat(bool(state.converged), len(members))
    )


def _solve_exposures(vectors: np.ndarray, series: np.ndarray) -> np.ndarray:
    """Return the positive root of each member's quadratic, in a form that avoids catastrophic cancellation."""
    scale = np.sqrt(1 - CORRELATION_SHRINK_FACTOR)
    return (
        np.exp(
            -np.arcsinh(CORRELATION_SHRINK_FACTOR * (vectors @ series) / (2 * scale))
        )
        / scale
    )
