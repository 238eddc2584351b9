"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

from itertools import combinations

import numpy as np
import pandas as pd

from barwright.queries import sql
from tests.comparison import run_sql


def returns(data_dir: str) -> pd.DataFrame:
    """Return daily returns pivoted to one row per market date and one column per ticker, with NaN where missing."""
    returns_pdf = run_sql(
        f"WITH {sql.DEDUPED_BARS_CTE}, {sql.RETURNS_CTE} SELECT * FROM returns",
        data_dir,
    ).to_pandas()
    return returns_pdf.pivot(index="date", columns="ticker", values="daily_return")


def load_non_constant_series(data_dir: str) -> pd.DataFrame:
    """Load the return series, fill missing values with zero and drop constant series."""
    filled = returns(data_dir).fillna(0.0)
    return filled.loc[:, filled.nunique() > 1]


def load_series_by_universe(data_dir: str) -> dict[int, pd.DataFrame]:
    """Group ``load_non_constant_series`` by universe, sorting tickers and omitting universes with no series."""
    series = load_non_constant_series(data_dir)
    universes = (
        run_sql("SELECT * FROM universes", data_dir)
        .to_pandas()
        .groupby("universe_id")
        .ticker
    )
    members = {
        universe_id: sorted(set(tickers) & set(series))
        for universe_id, tickers in universes
    }
    return {
        universe_id: series[tickers]
        for universe_id, tickers in members.items()
        if tickers
    }


def spanning_tree(series: pd.DataFrame) -> list[tuple]:
    correlations = series.corr()
    components = {ticker: {ticker} for ticker in series}
    edges = []
    for first, second in sorted(
        combinations(series, 2), key=lambda pair: -round(correlations.at[pair], 9)
    ):
        if second not in components[first]:
            edges.append((first, second, correlations.at[first, second]))
            merged = components[first] | components[second]
            components |= dict.fromkeys(merged, merged)
    return edges


def dendrogram(series: pd.DataFrame) -> list[tuple]:
    correlations = series.corr().to_numpy()
    merges = []
    clusters = {ticker: [i] for i, ticker in enumerate(series)}
    while len(clusters) > 1:
        similarity = {
            (first, second): correlations[
                np.ix_(clusters[first], clusters[second])
            ].mean()
            for first, second in combinations(clusters, 2)
        }
        first, second = min(similarity, key=lambda pair: -round(similarity[pair], 9))
        clusters[first] += clusters.pop(second)
        merges.append(
            (
                len(merges) + 1,
                first,
                second,
                similarity[first, second],
                len(clusters[first]),
            )
        )
    return merges


def evaluate_garch(daily_returns: pd.Series, alpha, beta) -> tuple:
    """Return the GARCH(1,1) loss and next-day volatility. ``alpha`` and ``beta`` may be scalars or arrays."""
    residuals = daily_returns - daily_returns.mean()
    long_run_variance = variance = (residuals**2).mean()
    loss = 0.0
    for residual in residuals:
        loss = loss + np.log(variance) + residual**2 / variance
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * residual**2
            + beta * variance
        )
    return loss / len(residuals), np.sqrt(variance)


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )
