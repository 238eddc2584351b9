"""Tests for correlations and derived analytics against hand-computed values and brute-force references."""

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from barwright.correlation import dendrogram, networks, pairs, portfolios, tiles, views
from barwright.correlation.dendrogram import correlation_dendrogram
from barwright.correlation.panel import Panel, series_per_block
from barwright.correlation.search import Banding, find_correlated_pairs
from barwright.operators.bars import get_daily_closes
from barwright.queries import correlations as queries
from barwright.scaling.scratch import materialize
from barwright.sources.tables import read_table, build_universe
from tests import brute_force
from tests.builders import make_bar, day, collect_sorted_rows, series, table
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def small(spark):
    """Return a three-ticker panel and a universe in non-alphabetical order. ZED has no bar on the third day."""
    bars = series(ACME=[100, 110, 99, 99, 118.8], BOLT=[200, 190, 171, 162.45, 129.96])
    bars += [
        make_bar("ZED", day(offset), close)
        for offset, close in [(0, 50), (1, 45), (3, 54), (4, 51.3)]
    ]
    return Panel.from_bars(table(spark, "bars", bars)), build_universe(
        spark, ["ACME", "ZED", "BOLT"]
    )


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    panel = Panel.from_bars(read_table(spark, odd_dir, "bars"))
    return Panel(materialize(panel.series), panel.calendar), read_table(
        spark, odd_dir, "universes"
    )


def assert_has_rows(actual: DataFrame, expected: list[tuple]) -> None:
    actual_table = actual.toArrow()
    expected_records = [dict(zip(actual.columns, row)) for row in expected]
    assert_same_rows(
        actual_table, pa.Table.from_pylist(expected_records, actual_table.schema)
    )


def test_missing_returns_count_as_zero(small):
    assert collect_sorted_rows(
        pairs.pairwise_correlations(*small).drop("universe_id")
    ) == [
        ("ACME", "BOLT", pytest.approx(-0.549399, abs=1e-6)),
        ("ACME", "ZED", pytest.approx(-0.423077, abs=1e-6)),
        ("ZED", "BOLT", pytest.approx(0.260242, abs=1e-6)),
    ]


def test_common_date_correlations_exclude_missing_returns(small):
    assert collect_sorted_rows(
        pairs.common_date_correlations(*small), "ticker1", "ticker2", "correlation"
    ) == [
        ("ACME", "BOLT", pytest.approx(-0.547723, abs=1e-6)),
        ("ACME", "ZED", pytest.approx(-0.777714, abs=1e-6)),
        ("ZED", "BOLT", pytest.approx(0.359211, abs=1e-6)),
    ]


def test_correlation_is_null_when_returns_are_constant_on_common_dates(spark):
    bars = table(spark, "bars", series(STEADY=[27, 36, 48, 64, 10], SHORT=[5, 6, 4, 7]))
    result_df = pairs.common_date_correlations(
        Panel.from_bars(bars), build_universe(spark, ["STEADY", "SHORT"])
    )
    assert collect_sorted_rows(
        result_df, "common_dates", "covariance", "correlation"
    ) == [(3, 0.0, None)]


def test_empty_panel_returns_all_pairs_with_null_correlation(spark, small):
    empty_panel = Panel.from_bars(table(spark, "bars", []))
    assert (
        collect_sorted_rows(
            pairs.pairwise_correlations(empty_panel, small[1]), "correlation"
        )
        == [(None,)] * 3
    )


def test_wide_matrix_follows_universe_order(odd):
    panel, universes = odd
    correlations = pairs.pairwise_correlations(panel, universes)
    wide = (
        views.wide_correlation_matrix(correlations, universes, 1)
        .toArrow()
        .to_pandas()
        .set_index("ticker")
    )
    assert list(wide.index) == [name.removesuffix("_2") for name in wide.columns]
    assert list(wide.columns[:5]) == ["QZVORA", "XELDRU", "ACME", "BRK.B", "acme_2"]
    np.testing.assert_array_equal(wide, wide.T)
    np.testing.assert_array_equal(np.diag(wide), 1.0)
    assert wide.loc["MISSPELT"].count() == 1


@pytest.mark.parametrize(
    "operator",
    [
        pairs.pairwise_correlations,
        pairs.common_date_correlations,
        pairs.quarterly_correlations,
        pairs.closest_peers,
        networks.correlation_clusters,
        networks.correlation_spanning_tree,
        portfolios.portfolio_diversification,
    ],
)
def test_results_are_independent_of_block_size(odd, operator):
    assert_same_rows(operator(*odd, block_size=3), operator(*odd))


def test_long_history_ticker_reduces_block_size_without_affecting_correctness(spark):
    closes = pd.DataFrame(
        np.random.default_rng(5).uniform(90, 110, (40, 220))
    ).add_prefix("T")
    long_history = [make_bar("OLD", day(-offset), 1.0) for offset in range(1, 40_000)]
    panel = Panel.from_bars(table(spark, "bars", series(**closes) + long_history))
    assert series_per_block(panel.calendar) < closes.shape[1]

    matrix = np.corrcoef(
        np.vstack([np.zeros((len(long_history), 220)), closes.pct_change().fillna(0)]).T
    )
    expected = [
        (0, f"T{a}", f"T{b}", matrix[a, b]) for a, b in combinations(range(220), 2)
    ]
    assert_has_rows(
        pairs.pairwise_correlations(panel, build_universe(spark, list(closes))),
        expected,
    )


def test_portfolio_performance_is_independent_of_block_size(spark, odd_dir, odd):
    inputs = get_daily_closes(read_table(spark, odd_dir, "bars")), odd[1]
    assert_same_rows(
        portfolios.portfolio_performance(*inputs, 3),
        portfolios.portfolio_performance(*inputs),
    )


@pytest.mark.parametrize("view", [views.ranked_correlations, views.correlation_matrix])
def test_row_numbering_is_independent_of_window_row_limit(odd, view):
    inputs = materialize(pairs.pairwise_correlations(*odd)), odd[1]
    assert_same_rows(view(*inputs, window_rows=2), view(*inputs))


@pytest.mark.parametrize(
    ("query", "slow_way"),
    [
        (queries.correlation_spanning_tree, brute_force.spanning_tree),
        (queries.correlation_dendrogram, brute_force.dendrogram),
    ],
)
def test_query_matches_brute_force(spark, data_dir, query, slow_way):
    series_by_universe = brute_force.load_series_by_universe(data_dir)
    expected = [
        (universe_id, *row)
        for universe_id, returns in series_by_universe.items()
        for row in slow_way(returns)
    ]
    assert_has_rows(query(spark, data_dir), expected)


def test_multi_pass_dendrogram_preserves_merge_order(odd):
    assert_same_rows(
        correlation_dendrogram(*odd, task_groups=5), correlation_dendrogram(*odd)
    )


def test_later_dendrogram_pass_compares_only_pairs_affected_by_merges(
    spark, monkeypatch
):
    pair_counts = []

    def map_tiles_spy(blocked, compute):
        pairs_df = tiles.map_tiles(
            blocked, lambda tile: tile.pairs({"correlation": tile.products(ones, ones)})
        )
        pair_counts.append(pairs_df.count())
        return tiles.map_tiles(blocked, compute)

    # Eight correlated pairs, in decreasing order of correlation; the first pass merges four of them.
    rng = np.random.default_rng(4)
    ones = np.ones((16, 1))
    log_returns = rng.normal(0, 0.01, (200, 8)).repeat(2, axis=1)
    log_returns[:, 1::2] += rng.normal(0, 0.001, (200, 8)) * np.arange(1, 9)
    closes = pd.DataFrame(100 * np.exp(log_returns.cumsum(axis=0))).add_prefix("T")
    panel = Panel.from_bars(table(spark, "bars", series(**closes.to_dict("list"))))
    inputs = Panel(materialize(panel.series), panel.calendar), build_universe(
        spark, list(closes)
    )

    monkeypatch.setattr(dendrogram, "map_tiles", map_tiles_spy)
    assert_same_rows(
        correlation_dendrogram(*inputs, task_groups=8), correlation_dendrogram(*inputs)
    )
    assert pair_counts[:2] == [comb(16, 2), comb(12, 2) - comb(8, 2)]


def test_approximate_search_finds_all_correlated_pairs(spark, large_dir):
    eligible_tickers = (
        brute_force.returns(large_dir).count().loc[lambda count: count >= 30].index
    )
    non_constant_series = brute_force.load_non_constant_series(large_dir).filter(
        eligible_tickers
    )
    matrix = np.corrcoef(non_constant_series.T)
    expected = [
        (non_constant_series.columns[i], non_constant_series.columns[j], matrix[i, j])
        for i, j in zip(*np.nonzero(np.triu(matrix.round(9) >= 0.9, 1)))
    ]
    assert len(expected) > 20
    assert_has_rows(queries.approx_correlated_pairs(spark, large_dir), expected)


def test_search_splits_oversized_buckets_and_keeps_recall_near_threshold(spark):
    rng = np.random.default_rng(3)
    log_returns = rng.normal(0, 0.01, (60, 300))
    log_returns[:, :200] = log_returns[:, :1] + 0.33 * log_returns[:, 100:]
    closes = pd.DataFrame(100 * np.exp(log_returns.cumsum(axis=0))).add_prefix("T")
    matrix = closes.pct_change().fillna(0).corr()
    expected = {
        pair for pair in combinations(sorted(closes), 2) if matrix.at[pair] >= 0.9
    }

    panel = Panel.from_bars(table(spark, "bars", series(**closes)))
    actual = collect_sorted_rows(
        find_correlated_pairs(panel, bucket_block=25), "ticker1", "ticker2"
    )
    assert len(actual) == len(set(actual)) >= 0.99 * len(expected) > 5_000
    assert set(actual) <= expected


@pytest.mark.parametrize("tickers", [0, 1_000, 10**6, 10**9])
def test_banding_meets_target_miss_rate_for_any_ticker_count(tickers):
    banding = Banding.choose(tickers, threshold=0.9, miss_rate=1e-4)
    collision_probability = 1 - np.arccos(0.9) / np.pi
    assert (1 - collision_probability**banding.planes) ** banding.bands <= 1e-4
