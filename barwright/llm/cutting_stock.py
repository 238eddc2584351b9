"""A cutting-stock solver based on Gilmore-Gomory column generation.

The input is a histogram of widths, so the problem size depends on the bin capacity, not the corpus size.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# The LP solver stops once it is provably within this relative gap, or half a bin, of the optimum.
OPTIMALITY_GAP = 2e-4

_PIVOTS_PER_PRICING = 24
_EPSILON = 1e-9


class Pattern(NamedTuple):
    """A cutting pattern (item count per width) and the number of bins that use it."""

    items: dict[int, int]
    bins: int


def choose_patterns(demand: dict[int, int], capacity: int) -> list[Pattern]:
    """Choose patterns that pack exactly ``demand[width]`` items of each width into a near-minimal number of bins.

    The solution of the LP relaxation is rounded down. The residual demand, less than one bin per
    width, is packed greedily, widest first.
    """
    if not demand:
        return []
    widths = np.array(sorted(demand))
    remaining = np.array([demand[width] for width in widths], np.int64)
    columns, bin_counts = solve_relaxation(widths, remaining, capacity)
    patterns = []

    def add_pattern(column: np.ndarray, max_bins: float) -> None:
        nonzero = np.flatnonzero(column)
        if n_bins := int(min(max_bins, (remaining[nonzero] // column[nonzero]).min())):
            remaining[nonzero] -= n_bins * column[nonzero]
            patterns.append(
                Pattern(
                    dict(zip(widths[nonzero].tolist(), column[nonzero].tolist())),
                    n_bins,
                )
            )

    for column, max_bins in zip(columns, np.floor(bin_counts + 1e-3)):
        add_pattern(column, max_bins)
    while remaining.any():
        add_pattern(_fill_widest_first(widths, remaining, capacity), np.inf)
    return patterns


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the basis, one pattern per row, with each pattern's fractional bin count.

    Uses the revised simplex method. Each width has a dual price, and a pattern enters the basis if
    the total price of its items exceeds its cost of one bin.
    """
    # A small random perturbation breaks ties between leaving patterns, which prevents cycling.
    perturbation = np.random.default_rng(0).uniform(1e-5, 1e-4, len(widths))
    basis, bin_counts = _build_greedy_basis(widths, demand + perturbation, capacity)
    inverse = _invert(basis)
    lower_bound = widths @ demand / capacity
    while True:
        prices = inverse.sum(axis=0)
        candidates = price_patterns(widths, prices, capacity)
        lower_bound = max(lower_bound, bin_counts.sum() / (candidates @ prices).max())
        if bin_counts.sum() - lower_bound <= max(0.5, OPTIMALITY_GAP * lower_bound):
            return basis, bin_counts
        for entering in _iter_improving_patterns(candidates, inverse):
            direction = inverse @ entering
            ratios = np.where(
                direction > 1e-7, bin_counts / np.maximum(direction, 1e-7), np.inf
            )
            leaving = ratios.argmin()
            bin_counts = np.maximum(bin_counts - ratios[leaving] * direction, 0)
            _pivot(inverse, direction, leaving)
            basis[leaving], bin_counts[leaving] = entering, ratios[leaving]


def price_patterns(widths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve an unbounded knapsack for the best pattern containing each width. ``widths`` must be ascending."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(widths)))
    for space, n_feasible in enumerate(
        np.searchsorted(widths, np.arange(capacity + 1), "right")
    ):
        candidate_values = values[space - widths[:n_feasible]] + prices[:n_feasible]
        if n_feasible and candidate_values[best := candidate_values.argmax()] > 0:
            values[space] = candidate_values[best]
            patterns[space] = patterns[space - widths[best]]
            patterns[space, best] += 1
    return patterns[capacity - widths] + np.eye(len(widths))


def _build_greedy_basis(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build an initial feasible basis. Each pattern exhausts one width, so the patterns are linearly independent."""
    basis = np.zeros((len(widths), len(widths)), np.int64)
    bin_counts = np.zeros(len(widths))
    available = np.full(len(widths), capacity)
    for row in range(len(widths)):
        basis[row] = _fill_widest_first(widths, available, capacity)
        ratios = np.where(basis[row] > 0, demand / np.maximum(basis[row], 1), np.inf)
        bin_counts[row], available[ratios.argmin()] = ratios.min(), 0
        demand = np.maximum(demand - bin_counts[row] * basis[row], 0)
    return basis, bin_counts


def _invert(basis: np.ndarray) -> np.ndarray:
    """Invert the matrix whose columns are the patterns by pivoting them in one at a time.

    Avoids ``np.linalg.inv``, which can hang in a process that has forked, such as one that launched Spark.
    """
    inverse = np.eye(len(basis))
    is_free = np.ones(len(basis), bool)
    pivot_indices = []
    for pattern in basis:
        direction = inverse @ pattern
        pivot_index = (np.abs(direction) * is_free).argmax()
        _pivot(inverse, direction, pivot_index)
        is_free[pivot_index] = False
        pivot_indices.append(pivot_index)
    return inverse[pivot_indices]


def _pivot(inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    """Update the basis inverse in place, given the entering pattern's ``direction``."""
    pivot_row = inverse[leaving] / direction[leaving]
    nonzero = np.flatnonzero(np.abs(direction) > 1e-13)
    inverse[nonzero] -= np.outer(direction[nonzero], pivot_row)
    inverse[leaving] = pivot_row


def _iter_improving_patterns(
    candidates: np.ndarray, inverse: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the best improving candidate, repricing each time the caller pivots ``inverse`` in place."""
    for _ in range(_PIVOTS_PER_PRICING):
        values = candidates @ inverse.sum(axis=0)
        if values.max() <= 1 + _EPSILON:
            return
        yield candidates[values.argmax()]


def _fill_widest_first(
    widths: np.ndarray, available: np.ndarray, space: int
) -> np.ndarray:
    column = np.zeros_like(available)
    while len(feasible := np.flatnonzero((column < available) & (widths <= space))):
        widest = feasible[-1]
        column[widest] = min(available[widest], space // widths[widest])
        space -= column[widest] * widths[widest]
    return column
