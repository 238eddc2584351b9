"""Partition a universe's ticker pairs into tasks of bounded size.

A large universe is hash-partitioned into blocks by ticker. A tile pairs one block with another, or
with itself, so every ticker pair belongs to exactly one tile. A small universe is a single tile.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.correlation.panel import Panel, series_per_block
from barwright.scaling.groups import find_skewed_groups
from barwright.scaling.joins import lookup_join, salted_join
from barwright.session import run_concurrently
from barwright.settings import DECIMALS

BLOCK_SIZE = 512

# The join copies a ticker's returns to every universe that contains it, so the salting threshold is low.
UNIVERSES_PER_SALT = 5_000

UNIVERSE_ORDER = ("position", "ticker")
TICKER_ORDER = ("ticker",)

PAIR_COLUMNS = "universe_id bigint, ticker1 string, ticker2 string"


def get_universe_members(universes: DataFrame) -> DataFrame:
    """Deduplicate each universe's tickers, keeping the first ``position`` of each."""
    return universes.groupBy("universe_id", "ticker").agg(
        F.min("position").alias("position")
    )


def to_single_universe(tickers: DataFrame) -> DataFrame:
    """Put all tickers in one universe at the same position, so that they sort by name."""
    return tickers.select(
        F.lit(0).cast("bigint").alias("universe_id"),
        F.lit(0).alias("position"),
        "ticker",
    )


def with_blocks(
    df: DataFrame, keys: Sequence[str], skewed_groups: DataFrame, block_size: int
) -> DataFrame:
    """Add each ticker's ``block`` and its group's number of ``blocks``, using ``find_skewed_groups`` output."""
    block_counts = skewed_groups.select(
        *keys, F.ceil(F.col("group_rows") / block_size).cast("int").alias("blocks")
    )
    joined = lookup_join(df, block_counts, keys, "left").fillna(1, "blocks")
    return joined.withColumn(
        "block", F.pmod(F.xxhash64("ticker"), "blocks").cast("int")
    )


def replicate_to_tiles(blocked_df: DataFrame) -> DataFrame:
    """Replicate each row to every ``low_block, high_block`` tile that includes its block."""
    exploded = blocked_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return exploded.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    ).drop("other")


class Tile:
    """The members of one tile. ``rows`` and ``columns`` hold the member indices for each matrix axis."""

    def __init__(self, members: pa.Table, order: Sequence[str]):
        self.members = members.sort_by([(name, "ascending") for name in order])
        blocks = self.members["block"].to_numpy()
        self.rows = np.flatnonzero(blocks == members["low_block"][0].as_py())
        self.columns = np.flatnonzero(blocks == members["high_block"][0].as_py())
        self.is_diagonal = members["low_block"][0] == members["high_block"][0]

    def products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the tile's pairwise dot products from two matrices with one row per member."""
        return left[self.rows] @ right[self.columns].T

    def correlations(self, vectors: np.ndarray) -> np.ndarray:
        """Compute correlations from unit vectors; NaN for self-pairs and members without data."""
        matrix = np.clip(self.products(vectors, vectors), -1.0, 1.0)
        matrix[(self.rows[:, None] == self.columns) | (vectors.size == 0)] = np.nan
        return matrix

    def cells(self, mask: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Return the coordinates of the cells selected by ``mask``, once per pair."""
        full_mask = np.broadcast_to(mask, (len(self.rows), len(self.columns)))
        return np.nonzero(np.triu(full_mask, 1) if self.is_diagonal else full_mask)

    def ends(
        self, cells: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and higher member index of each cell."""
        row_members = self.rows[cells[0]]
        column_members = self.columns[cells[1]]
        return np.minimum(row_members, column_members), np.maximum(
            row_members, column_members
        )

    def pairs(
        self, values: Mapping[str, np.ndarray], mask: np.ndarray | bool = True
    ) -> pa.Table:
        """Build a table of ``PAIR_COLUMNS`` and matrix values for the cells selected by ``mask``."""
        cells = self.cells(mask)
        first, second = self.ends(cells)
        return pa.table(
            {
                "universe_id": self.members["universe_id"].take(first),
                "ticker1": self.members["ticker"].take(first),
                "ticker2": self.members["ticker"].take(second),
                **{
                    name: pa.array(matrix[cells], from_pandas=True)
                    for name, matrix in values.items()
                },
            }
        )


def map_tiles(
    blocked_df: DataFrame,
    func: Callable[[Tile], pa.Table],
    value_schema: str = "correlation double",
    order: Sequence[str] = TICKER_ORDER,
) -> DataFrame:
    """Apply ``func`` to each universe's tiles. It must return ``PAIR_COLUMNS`` plus ``value_schema``."""
    tiles = replicate_to_tiles(blocked_df).groupBy(
        "universe_id", "low_block", "high_block"
    )
    return tiles.applyInArrow(
        lambda members: func(Tile(members, order)), f"{PAIR_COLUMNS}, {value_schema}"
    )


def top_k_mask(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the cells in the top ``k`` of their row or column, breaking ties by lowest index."""
    mask = np.zeros(matrix.shape, dtype=bool)
    sort_keys = -np.round(matrix, DECIMALS)
    for scores, mask_view in ((sort_keys, mask), (sort_keys.T, mask.T)):
        np.put_along_axis(
            mask_view, np.argsort(scores, kind="stable")[:, :k], True, axis=1
        )
    return mask & ~np.isnan(matrix)


class Holdings:
    """Universe members joined to their packed returns and partitioned into blocks.

    ``rows`` has ``universe_id, ticker, position, days, returns, block, blocks``. Members without a
    series are kept only with ``how="left"``. Universe sizes are computed eagerly on construction,
    so that query plans can skip the handling of large universes when there are none.
    """

    def __init__(
        self,
        universes: DataFrame,
        series: DataFrame,
        block_size: int = BLOCK_SIZE,
        how: str = "inner",
        extra_columns: Sequence[str] = (),
    ):
        self.long_lists = find_skewed_groups(universes, ["universe_id"], block_size)
        members = get_universe_members(universes)
        # Spark underestimates array sizes; the merge hint prevents it from broadcasting the series.
        packed = series.select("ticker", "days", "returns", *extra_columns).hint(
            "merge"
        )
        joined, large_universe_count = run_concurrently(
            universes.sparkSession,
            lambda: salted_join(members, packed, ["ticker"], how, UNIVERSES_PER_SALT),
            self.long_lists.count,
        )
        self.has_long_lists = large_universe_count > 0
        if self.has_long_lists:
            self.rows = with_blocks(
                joined, ["universe_id"], self.long_lists, block_size
            )
        else:
            self.rows = joined.withColumns({"blocks": F.lit(1), "block": F.lit(0)})

    @classmethod
    def of_panel(
        cls, universes: DataFrame, panel: Panel, block_size: int, how: str = "inner"
    ) -> Holdings:
        """Build from a panel, reducing ``block_size`` on very long calendars to fit task memory."""
        return cls(
            universes, panel.series, series_per_block(panel.calendar, block_size), how
        )

    def short(self) -> DataFrame:
        """Return the members of universes that fit in one block."""
        return self.rows.where("blocks = 1").select(
            "universe_id", "ticker", "days", "returns"
        )

    def long(self) -> DataFrame:
        """Return the members of universes that span multiple blocks."""
        return self.rows.where("blocks > 1").select(
            "universe_id", "ticker", "days", "returns"
        )
