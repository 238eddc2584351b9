"""Correlation tables with one row per pair of tickers in the same universe.

Unless documented otherwise, series span the full market calendar, a missing bar or null return is
treated as 0, and any correlation involving a constant series is null.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.correlation.panel import (
    Panel,
    build_bar_mask,
    market_calendar,
    pack_returns,
    build_return_matrix,
    series_per_block,
    standardize,
    to_unit_vectors,
)
from barwright.correlation.tiles import (
    BLOCK_SIZE,
    UNIVERSE_ORDER,
    Holdings,
    Tile,
    top_k_mask,
    to_single_universe,
    map_tiles,
)
from barwright.functions.numeric import round_for_comparison
from barwright.operators.bars import (
    get_daily_closes,
    compute_daily_returns,
    filter_universe,
)
from barwright.operators.indicators import with_returns
from barwright.operators.market import with_listing
from barwright.scaling.groups import top_n_per_group
from barwright.scaling.ranking import compute_exact_medians
from barwright.scaling.scratch import materialize
from barwright.session import run_concurrently

# Below this fraction of the sum of squares, a variance from raw sums suffers catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4


def pairwise_correlations(
    panel: Panel, universes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the correlation of every pair in each universe. ``ticker1`` is the one listed first."""
    calendar = panel.calendar

    def correlate(tile: Tile) -> pa.Table:
        return tile.pairs(
            {"correlation": tile.correlations(to_unit_vectors(tile.members, calendar))}
        )

    holdings = Holdings.of_panel(universes, panel, block_size, "left")
    return map_tiles(holdings.rows, correlate, order=UNIVERSE_ORDER)


def incremental_correlations(
    panel: Panel,
    universes: DataFrame,
    changed_tickers: DataFrame,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Compute the rows of ``pairwise_correlations`` that involve at least one of ``changed_tickers``."""
    calendar = panel.calendar

    def correlate(tile: Tile) -> pa.Table:
        is_changed = tile.members["changed"].is_valid().to_numpy()
        mask = is_changed[tile.rows, None] | is_changed[tile.columns]
        matrix = (
            tile.correlations(to_unit_vectors(tile.members, calendar))
            if mask.any()
            else np.zeros(mask.shape)
        )
        return tile.pairs({"correlation": matrix}, mask)

    change_flags = changed_tickers.select(
        "ticker", F.lit(True).alias("changed")
    ).distinct()
    flagged_series = panel.series.join(change_flags, "ticker", "left")
    holdings = Holdings(
        universes,
        flagged_series,
        series_per_block(calendar, block_size),
        "left",
        ["changed"],
    )
    return map_tiles(holdings.rows, correlate, order=UNIVERSE_ORDER)


def common_date_correlations(
    panel: Panel, universes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each pair's covariance and correlation using only dates where both have a return."""
    calendar = panel.calendar

    def correlate(tile: Tile) -> pa.Table:
        count, ss_x, ss_y, ss_xy = _compute_common_date_sums(
            tile, build_return_matrix(tile.members, calendar)
        )
        both_vary = (count > 1) & (ss_x > 0) & (ss_y > 0)
        denominator = np.sqrt(np.where(both_vary, ss_x * ss_y, np.nan))
        degrees_of_freedom = np.where(count > 1, count - 1, np.nan)
        return tile.pairs(
            {
                "common_dates": count.astype(np.int64),
                "covariance": np.where(both_vary, ss_xy, 0.0) / degrees_of_freedom,
                "correlation": np.clip(ss_xy / denominator, -1.0, 1.0),
            }
        )

    holdings = Holdings.of_panel(universes, panel, block_size, "left")
    value_schema = "common_dates bigint, covariance double, correlation double"
    return map_tiles(holdings.rows, correlate, value_schema, UNIVERSE_ORDER)


def _compute_common_date_sums(
    tile: Tile, returns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the count and centred sums of squares and cross products over each pair's common dates."""
    has_return = (~np.isnan(returns)).astype(float)
    values = np.where(has_return, returns, 0.0)
    count = tile.products(has_return, has_return)
    sum_x = tile.products(values, has_return)
    sum_y = tile.products(has_return, values)
    raw_ss_x = tile.products(values**2, has_return)
    raw_ss_y = tile.products(has_return, values**2)
    divisor = np.maximum(count, 1)
    ss_x = raw_ss_x - sum_x**2 / divisor
    ss_y = raw_ss_y - sum_y**2 / divisor
    ss_xy = tile.products(values, values) - sum_x * sum_y / divisor

    # The rare pairs with a constant or near-constant series lose precision; recompute them directly.
    is_unstable = (ss_x < _CANCELLATION_TOLERANCE * raw_ss_x) | (
        ss_y < _CANCELLATION_TOLERANCE * raw_ss_y
    )
    for cell in zip(*tile.cells(is_unstable & (count > 1))):
        pair = returns[[tile.rows[cell[0]], tile.columns[cell[1]]]]
        pair = pair[:, ~np.isnan(pair).any(axis=0)]
        scatter_matrix = np.cov(pair - pair[:, :1]) * (count[cell] - 1)
        ss_x[cell], ss_y[cell], ss_xy[cell] = (
            scatter_matrix[0, 0],
            scatter_matrix[1, 1],
            scatter_matrix[0, 1],
        )
    return count, ss_x, ss_y, ss_xy


def quarterly_correlations(
    panel: Panel, universes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each distinct pair's correlation for every quarter in which both tickers have a bar."""
    calendar = panel.calendar
    months = calendar.astype("datetime64[D]").astype("datetime64[M]")
    quarter_of_day = (months - months.astype(int) % 3).astype("datetime64[D]")
    quarters = np.unique(quarter_of_day)

    def correlate(tile: Tile) -> pa.Table:
        returns = build_return_matrix(tile.members, calendar)
        has_bar = build_bar_mask(tile.members, calendar)
        cells = tile.cells()
        ticker1_idx, ticker2_idx = tile.ends(cells)
        both_traded = np.zeros((len(quarters), len(ticker1_idx)), dtype=bool)
        correlations = np.zeros(both_traded.shape)
        for i, quarter in enumerate(quarters):
            in_quarter = quarter_of_day == quarter
            traded = has_bar[:, in_quarter].any(axis=1)
            both_traded[i] = traded[ticker1_idx] & traded[ticker2_idx]
            correlations[i] = tile.correlations(
                standardize(returns[:, in_quarter]).vectors
            )[cells]
        quarter_idx, pair_idx = np.nonzero(both_traded)
        return (
            tile.pairs({})
            .take(pair_idx)
            .append_column("quarter_start", pa.array(quarters[quarter_idx]))
            .append_column(
                "correlation", pa.array(correlations[both_traded], from_pandas=True)
            )
        )

    holdings = Holdings.of_panel(universes, panel, block_size)
    universe_pairs = map_tiles(
        holdings.rows, correlate, "quarter_start date, correlation double"
    )
    return _deduplicate_pairs(universe_pairs, "quarter_start")


def closest_peers(
    panel: Panel, universes: DataFrame, count: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each ticker's peers with the highest (``similar``) and lowest (``diversifier``) correlations.

    Peers are tickers that share a universe. A ticker's overall top peers also rank among its top
    peers within some tile, so each tile emits only those candidates.
    """
    calendar = panel.calendar

    def select_candidates(tile: Tile) -> pa.Table:
        matrix = tile.correlations(to_unit_vectors(tile.members, calendar))
        candidate_mask = top_k_mask(matrix, count) | top_k_mask(-matrix, count)
        return tile.pairs({"correlation": matrix}, candidate_mask)

    pairs = map_tiles(
        Holdings.of_panel(universes, panel.moving(), block_size).rows, select_candidates
    )
    sign_by_side = F.create_map(
        F.lit("similar"), F.lit(-1), F.lit("diversifier"), F.lit(1)
    )
    candidates = (
        symmetrize_pairs(_deduplicate_pairs(pairs))
        .withColumnsRenamed({"ticker1": "ticker", "ticker2": "peer"})
        .select("*", F.explode(sign_by_side).alias("side", "sign"))
    )
    order = [round_for_comparison("correlation") * F.col("sign"), "peer"]
    return top_n_per_group(candidates, ["ticker", "side"], order, count).select(
        "ticker", "side", "position", "peer", "correlation"
    )


def most_traded_correlations(bars: DataFrame, count: int = 1_000) -> DataFrame:
    """Compute pairwise correlations for the top ``count`` tickers by total volume."""
    total_volume = F.zeroifnull(F.sum(F.col("volume").cast("decimal(20,0)"))).alias(
        "volume"
    )
    closes, calendar = run_concurrently(
        bars.sparkSession, lambda: get_daily_closes(bars), lambda: market_calendar(bars)
    )
    volumes = closes.groupBy("ticker").agg(total_volume)
    top_tickers = materialize(
        to_single_universe(volumes.orderBy(F.desc("volume"), "ticker").limit(count))
    )
    panel = Panel(
        pack_returns(with_returns(filter_universe(closes, top_tickers))), calendar
    )
    # Halve the block size to increase parallelism, since there is only one universe.
    return pairwise_correlations(panel, top_tickers, BLOCK_SIZE // 2).drop(
        "universe_id"
    )


def sector_correlations(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute pairwise sector correlations from each sector's median daily return."""
    # Alias sector as ticker to reuse the ticker-level correlation logic.
    returns = materialize(
        with_listing(compute_daily_returns(bars), listings).select(
            F.col("sector").alias("ticker"), "date", "daily_return"
        )
    )
    medians, sectors, calendar = run_concurrently(
        bars.sparkSession,
        lambda: compute_exact_medians(
            returns, ["ticker", "date"], "daily_return", "daily_return"
        ),
        lambda: materialize(returns.select("ticker").distinct()),
        lambda: market_calendar(returns),
    )
    pairs = pairwise_correlations(
        Panel(pack_returns(medians), calendar), to_single_universe(sectors)
    )
    return pairs.drop("universe_id").toDF("sector1", "sector2", "correlation")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both ticker orders, in a single pass."""
    both_orders = F.stack(F.lit(2), "ticker1", "ticker2", "ticker2", "ticker1").alias(
        "ticker1", "ticker2"
    )
    return pairs.select(*pairs.drop("ticker1", "ticker2").columns, both_orders)


def _deduplicate_pairs(universe_pairs: DataFrame, *keys: str) -> DataFrame:
    return universe_pairs.groupBy("ticker1", "ticker2", *keys).agg(
        F.max("correlation").alias("correlation")
    )
