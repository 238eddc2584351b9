"""Correlation graphs, with tickers as nodes and correlations as edge weights."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.correlation.panel import Panel, to_unit_vectors
from barwright.correlation.tiles import BLOCK_SIZE, Holdings, Tile, map_tiles
from barwright.functions.numeric import round_for_comparison
from barwright.scaling.graphs import (
    TASK_EDGES,
    DisjointSets,
    connected_components,
    minimum_spanning_forest,
)
from barwright.scaling.joins import salted_join
from barwright.scaling.scratch import materialize
from barwright.settings import DECIMALS


def correlation_clusters(
    panel: Panel,
    universes: DataFrame,
    threshold: float = 0.5,
    block_size: int = BLOCK_SIZE,
    task_edges: int = TASK_EDGES,
) -> DataFrame:
    """Group the tickers of all universes into connected components.

    An edge connects two tickers that share a universe and have a correlation of at least ``threshold``.
    """
    holdings = Holdings.of_panel(universes, panel.moving(), block_size)
    edges = _build_tile_spanning_forests(holdings, panel.calendar, threshold).select(
        "ticker1", "ticker2"
    )
    components = connected_components(edges.toDF("source", "target"), task_edges)
    clusters = materialize(
        universes.select("ticker")
        .distinct()
        .join(components.withColumnRenamed("node", "ticker"), "ticker", "left")
        .select("ticker", F.coalesce("component", "ticker").alias("cluster_name"))
    )
    sizes = clusters.groupBy("cluster_name").agg(F.count("*").alias("cluster_size"))
    return salted_join(clusters, sizes, ["cluster_name"]).select(
        *clusters.columns, "cluster_size"
    )


def correlation_spanning_tree(
    panel: Panel, universes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the edges of each universe's maximum spanning tree, weighted by correlation."""
    holdings = Holdings.of_panel(universes, panel.moving(), block_size)
    forests = _build_tile_spanning_forests(holdings, panel.calendar, threshold=-1.0)
    if not holdings.has_long_lists:
        return forests

    forests = materialize(forests)
    candidates = forests.join(
        holdings.long_lists, "universe_id", "left_semi"
    ).withColumns(
        {
            "source": F.concat_ws(":", "universe_id", "ticker1"),
            "target": F.concat_ws(":", "universe_id", "ticker2"),
        }
    )
    merged = minimum_spanning_forest(
        candidates, [-round_for_comparison("correlation"), "ticker1", "ticker2"]
    )
    return forests.join(holdings.long_lists, "universe_id", "left_anti").unionByName(
        merged
    )


def _build_tile_spanning_forests(
    holdings: Holdings, calendar: np.ndarray, threshold: float
) -> DataFrame:
    """Build each tile's maximum spanning forest with Kruskal's algorithm.

    An edge that forms a cycle within a tile also forms one in the full graph. Dropping it changes
    neither components nor spanning trees, and each tile emits fewer edges than it has nodes.
    """

    def build_forest(tile: Tile) -> pa.Table:
        matrix = tile.correlations(to_unit_vectors(tile.members, calendar))
        weights = np.round(matrix, DECIMALS)
        row_idx, col_idx = tile.cells(weights >= threshold)
        sources, targets = tile.ends((row_idx, col_idx))
        edge_order = np.lexsort((targets, sources, -weights[row_idx, col_idx]))
        is_forest_edge = map(
            DisjointSets().link,
            sources[edge_order].tolist(),
            targets[edge_order].tolist(),
        )
        edge_mask = np.zeros(matrix.shape, dtype=bool)
        edge_mask[row_idx[edge_order], col_idx[edge_order]] = list(is_forest_edge)
        return tile.pairs({"correlation": matrix}, edge_mask)

    return map_tiles(holdings.rows, build_forest)
