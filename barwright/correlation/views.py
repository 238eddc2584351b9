"""Ranked and matrix views of a correlation table for dashboards."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.correlation.pairs import symmetrize_pairs
from barwright.correlation.tiles import get_universe_members
from barwright.functions.names import deduplicate_column_names
from barwright.functions.numeric import round_for_comparison
from barwright.scaling.groups import measure_groups
from barwright.scaling.ranking import (
    MAX_WINDOW_ROWS,
    number_large_groups,
    number_small_groups,
)


def ranked_correlations(
    correlations: DataFrame, universes: DataFrame, window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Add each pair's ``position`` in its universe, ordered by correlation descending, nulls last."""
    max_pairs = math.comb(measure_groups(universes, ["universe_id"]).largest, 2)
    add_row_numbers = (
        number_large_groups if max_pairs > window_rows else number_small_groups
    )
    order = [
        round_for_comparison("correlation").desc_nulls_last(),
        "ticker1",
        "ticker2",
    ]
    return add_row_numbers(correlations, ["universe_id"], order).drop("group_rows")


def build_universe_axes(
    universes: DataFrame, window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return each universe's distinct tickers with a 1-based ``row_no`` in universe order."""
    max_universe_size = measure_groups(universes, ["universe_id"]).largest
    add_row_numbers = (
        number_large_groups if max_universe_size > window_rows else number_small_groups
    )
    members = get_universe_members(universes).withColumnRenamed("position", "listed_at")
    numbered = add_row_numbers(members, ["universe_id"], ["listed_at"])
    return numbered.select(
        "universe_id", "ticker", F.col("position").cast("int").alias("row_no")
    )


def correlation_matrix(
    correlations: DataFrame, universes: DataFrame, window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Return each universe's symmetric matrix, one row per cell, with axes numbered in universe order."""
    axes = build_universe_axes(universes, window_rows)
    return (
        _build_matrix_cells(correlations, axes)
        .join(axes.toDF("universe_id", "ticker1", "row_no"), ["universe_id", "ticker1"])
        .select(
            "universe_id", "row_no", "column_no", "ticker1", "ticker2", "correlation"
        )
    )


def with_heatmap_rows(
    members: DataFrame, correlations: DataFrame, axes: DataFrame
) -> DataFrame:
    """Add each member's matrix row as the array column ``heatmap_row``, which supports any universe size.

    ``correlations`` must contain every pair in each universe, even if its value is null.
    """
    sorted_values = F.sort_array(F.collect_list(F.struct("column_no", "correlation")))[
        "correlation"
    ]
    cells = _build_matrix_cells(correlations, axes).withColumnRenamed(
        "ticker1", "ticker"
    )
    heatmap_rows = cells.groupBy("universe_id", "ticker").agg(
        sorted_values.alias("heatmap_row")
    )
    return members.join(heatmap_rows, ["universe_id", "ticker"])


def wide_correlation_matrix(
    correlations: DataFrame, universes: DataFrame, universe_id: int
) -> DataFrame:
    """Return one universe's matrix with a ``ticker`` column and one column per member, in universe order."""
    in_universe = F.col("universe_id") == universe_id
    axes = build_universe_axes(universes.filter(in_universe))
    tickers = [
        member.ticker
        for member in sorted(axes.collect(), key=lambda member: member.row_no)
    ]
    return (
        with_heatmap_rows(axes, correlations.filter(in_universe), axes)
        .orderBy("row_no")
        .selectExpr("ticker", *(f"heatmap_row[{i}]" for i in range(len(tickers))))
        .toDF(*deduplicate_column_names(["ticker", *tickers]))
    )


def _build_matrix_cells(correlations: DataFrame, axes: DataFrame) -> DataFrame:
    """Return the symmetrized pairs plus the diagonal, with the ``column_no`` of ``ticker2``."""
    columns = axes.toDF("universe_id", "ticker2", "column_no")
    diagonal = columns.withColumns(
        {"ticker1": F.col("ticker2"), "correlation": F.lit(1.0)}
    )
    return (
        symmetrize_pairs(correlations)
        .join(columns, ["universe_id", "ticker2"])
        .unionByName(diagonal)
    )
