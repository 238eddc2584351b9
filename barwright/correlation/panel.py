"""Pack returns into one row per ticker and unpack them into matrices inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.bars import Tickers, compute_daily_returns, filter_universe
from barwright.scaling.scratch import materialize_and_count
from barwright.session import run_concurrently

ArrowRows = pa.Table | pa.RecordBatch

# An unpacked series has one cell per date in the calendar. This limits a block to 64 MB.
_MAX_BLOCK_CELLS = 8_000_000


@dataclass(frozen=True)
class Panel:
    """All return series of a market.

    ``series`` has a ``ticker``, parallel arrays of its ``days`` since the epoch and its ``returns``, and
    the aggregates ``return_count``, ``return_sum`` and ``square_sum``. ``calendar`` holds every market
    date in order; it grows by at most 366 entries a year, regardless of the number of tickers.
    """

    series: DataFrame
    calendar: np.ndarray

    @classmethod
    def from_bars(cls, bars: DataFrame, only: Tickers | None = None) -> Panel:
        """Build a panel from raw bars. ``only`` filters the series by ticker; the calendar uses all bars."""
        returns, calendar = run_concurrently(
            bars.sparkSession,
            lambda: compute_daily_returns(bars, only),
            lambda: market_calendar(bars),
        )
        return cls(pack_returns(returns), calendar)

    @classmethod
    def from_returns(
        cls,
        returns: DataFrame,
        only: Tickers | None = None,
        dates: DataFrame | None = None,
    ) -> Panel:
        """Build a panel like ``from_bars``, from stored rows with one ``daily_return`` per ticker and date.

        Pass their dates as ``dates`` to avoid a second scan of ``returns`` for the calendar.
        """
        series = pack_returns(
            returns if only is None else filter_universe(returns, only)
        )
        return cls(series, market_calendar(returns if dates is None else dates))

    def moving(self) -> Panel:
        """Filter out constant series. These are all zeros, since a series' first row has no return."""
        return Panel(self.series.filter("square_sum > 0"), self.calendar)

    def stored(self) -> tuple[Panel, int]:
        """Materialize the panel to shared storage for reuse and return it with its series count."""
        series, series_count = materialize_and_count(self.series)
        return Panel(series, self.calendar), series_count


def market_calendar(df: DataFrame) -> np.ndarray:
    """Return the distinct dates in ``df`` as days since the epoch, in ascending order."""
    days = df.select(F.unix_date("date")).distinct().collect()
    return np.sort(np.array([day for (day,) in days], dtype=np.int32))


def pack_returns(returns: DataFrame) -> DataFrame:
    """Aggregate returns into one ``Panel.series`` row per ticker. Array order is not guaranteed."""
    daily_return = F.col("daily_return")
    return (
        returns.groupBy("ticker")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("date").alias("day"), daily_return)
            ).alias("points"),
            F.count(daily_return).alias("return_count"),
            F.sum(daily_return).alias("return_sum"),
            F.sum(daily_return * daily_return).alias("square_sum"),
        )
        .withColumns(
            {"days": F.col("points.day"), "returns": F.col("points.daily_return")}
        )
        .drop("points")
    )


def build_return_matrix(rows: ArrowRows, calendar: np.ndarray) -> np.ndarray:
    """Build a matrix with one row per packed series and one column per date, with NaN for missing returns."""
    matrix = np.full((len(rows), len(calendar)), np.nan)
    matrix[_get_bar_indices(rows, calendar)] = np.asarray(
        pc.list_flatten(rows["returns"])
    )
    return matrix


def build_bar_mask(rows: ArrowRows, calendar: np.ndarray) -> np.ndarray:
    """Return a mask of the ``build_return_matrix`` cells that have a bar, even if its return is null."""
    mask = np.zeros((len(rows), len(calendar)), dtype=bool)
    mask[_get_bar_indices(rows, calendar)] = True
    return mask


def _get_bar_indices(
    rows: ArrowRows, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    days = rows["days"]
    return np.asarray(pc.list_parent_indices(days)), calendar.searchsorted(
        np.asarray(pc.list_flatten(days))
    )


class StandardizedMatrix(NamedTuple):
    """Centred rows as unit ``vectors``, whose dot products are correlations.

    ``lengths`` holds each row's L2 norm before scaling.
    """

    vectors: np.ndarray
    lengths: np.ndarray


def standardize(matrix: np.ndarray) -> StandardizedMatrix:
    """Centre each row and scale it to unit norm. NaN is treated as 0, and constant rows become NaN."""
    vectors = np.where(np.isnan(matrix), 0.0, matrix)
    # Shift by the first value so a constant row is exactly 0; subtracting the mean can leave rounding error.
    vectors -= vectors[:, :1].copy()
    vectors -= vectors.sum(axis=1, keepdims=True) / max(matrix.shape[1], 1)
    norms = np.sqrt(np.vecdot(vectors, vectors))
    norms[norms == 0] = np.nan
    vectors /= norms[:, None]
    return StandardizedMatrix(vectors, norms)


def to_unit_vectors(rows: ArrowRows, calendar: np.ndarray) -> np.ndarray:
    """Convert packed series to the rows of a standardized matrix."""
    return standardize(build_return_matrix(rows, calendar)).vectors


def series_per_block(calendar: np.ndarray, max_series: int = _MAX_BLOCK_CELLS) -> int:
    """Return the number of series a task should unpack at once. Longer calendars allow fewer."""
    return min(max_series, max(_MAX_BLOCK_CELLS // max(len(calendar), 1), 2))


def iter_standardized_blocks(
    batches: Iterator[pa.RecordBatch], calendar: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, StandardizedMatrix]]:
    """Yield a partition's packed series in blocks of bounded size, each with its standardized matrix."""
    block_size = series_per_block(calendar)
    for batch in batches:
        for start in range(0, len(batch), block_size):
            block = batch.slice(start, block_size)
            yield block, standardize(build_return_matrix(block, calendar))


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def vectors_to_matrix(rows: ArrowRows) -> np.ndarray:
    """Convert the ``vector`` column to a matrix."""
    return np.asarray(pc.list_flatten(rows["vector"])).reshape(len(rows), -1)


def sum_over_series(
    panel: Panel, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``block_fn(vectors)`` over all blocks of a panel, which must have at least one series.

    ``block_fn`` must return the same shape for every block. Each partition computes a partial sum,
    and the partial sums are then aggregated by row in parallel.
    """
    calendar = panel.calendar

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(standardized.vectors)
            for _, standardized in iter_standardized_blocks(batches, calendar)
        )
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"row_no": np.arange(len(total)), "vector": matrix_to_vectors(total)}
            )

    def merge_partial_sums(partials):
        total = vectors_to_matrix(partials).sum(axis=0, keepdims=True)
        return pa.table(
            {"row_no": partials["row_no"][:1], "vector": matrix_to_vectors(total)}
        )

    schema = "row_no bigint, vector array<double>"
    partial_sums = panel.series.select("days", "returns").mapInArrow(
        sum_partition, schema
    )
    totals = (
        partial_sums.groupBy("row_no")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    return vectors_to_matrix(totals.sort_by("row_no"))
