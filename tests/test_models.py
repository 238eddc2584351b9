"""Tests that validate fitted models by held-out accuracy or optimality conditions."""

import datetime
import logging
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from barwright.correlation.panel import Panel
from barwright.models import (
    direction,
    factors,
    garch,
    regimes,
    risk_parity,
    segments,
    simulation,
    volatility,
)
from barwright.operators.bars import get_daily_closes, compute_daily_returns
from barwright.operators.indicators import with_indicators
from barwright.queries import models as queries
from barwright.queries import sql
from barwright.queries.defaults import TEST_START_DATE
from barwright.sources.datasets import Dataset
from barwright.sources.tables import read_table, build_universe
from tests import brute_force
from tests.builders import day, lists, collect_sorted_rows, series, table
from tests.comparison import assert_same_rows, run_sql

DIRECTION_ROWS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.KPIS_CTE}
SELECT ticker, date, if(lead(date) OVER w < DATE '{TEST_START_DATE}', 'train', 'test') AS split,
       lead(daily_return) OVER w > 0 AS went_up, daily_return
FROM kpis WINDOW w AS ({sql.TICKER_DATE_WINDOW})
QUALIFY went_up IS NOT NULL AND daily_return + sharpe_ratio IS NOT NULL
"""

VOLATILITY_ROWS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.KPIS_CTE}
SELECT ticker, date,
       CASE WHEN lead(date, 30) OVER w < DATE '{TEST_START_DATE}' THEN 'train'
            WHEN date >= DATE '{TEST_START_DATE}' THEN 'test' ELSE 'gap' END AS split,
       volatility_30d, lead(volatility_30d, 30) OVER w AS future_volatility
FROM kpis WINDOW w AS ({sql.TICKER_DATE_WINDOW}) QUALIFY volatility_30d > 0 AND future_volatility > 0
"""


def compute_kpis(spark, data_dir):
    return with_indicators(get_daily_closes(read_table(spark, data_dir, "bars")))


def log_loss(went_up, p_up) -> float:
    return -np.log(np.where(went_up, p_up, 1 - p_up)).mean()


def test_direction_model_beats_base_rate_and_generalizes(spark, large_dir, folder):
    result = direction.predict_next_direction(
        compute_kpis(spark, large_dir), TEST_START_DATE, folder
    )
    expected = run_sql(DIRECTION_ROWS_SQL, large_dir)
    predictions = result.predictions.toArrow()
    assert_same_rows(predictions.drop("p_up"), expected.drop("daily_return"))

    scored = predictions.to_pandas().merge(expected.to_pandas())
    train, test = (scored[scored.split == split] for split in ("train", "test"))
    assert scored.p_up.between(0, 1, inclusive="neither").all()
    assert log_loss(train.went_up, train.p_up) < log_loss(
        train.went_up, train.went_up.mean()
    )
    auc = brute_force.roc_auc(test.went_up, test.p_up)
    assert auc > brute_force.roc_auc(test.went_up, -test.daily_return) - 0.01

    test_metrics = result.quality.where("split = 'test'").first()
    assert test_metrics.auc == pytest.approx(auc, abs=1e-3)
    assert test_metrics.log_loss == pytest.approx(log_loss(test.went_up, test.p_up))


def test_direction_model_has_no_test_data_leakage(spark, sample_dir, folder):
    kpis = compute_kpis(spark, sample_dir)
    direction.predict_next_direction(kpis, TEST_START_DATE, folder / "all")
    direction.predict_next_direction(
        kpis.where(F.col("date") < TEST_START_DATE), TEST_START_DATE, folder / "early"
    )
    first_model, second_model = (
        LogisticRegressionModel.load((run / "model").path) for run in folder.children()
    )
    np.testing.assert_allclose(
        first_model.coefficients, second_model.coefficients, atol=1e-6
    )


def test_volatility_forecast_beats_persistence_baseline(spark, large_dir, folder):
    result = volatility.forecast_volatility(
        compute_kpis(spark, large_dir), TEST_START_DATE, folder
    )
    predictions = result.predictions.toArrow()
    assert_same_rows(
        predictions.drop("forecast"), run_sql(VOLATILITY_ROWS_SQL, large_dir)
    )

    metrics_by_split = {row.split: row for row in result.quality.collect()}
    for split, rows in predictions.to_pandas().groupby("split"):
        model_error, baseline_error = (
            (np.log(estimate / rows.future_volatility) ** 2).mean(skipna=False)
            for estimate in (rows.forecast, rows.volatility_30d)
        )
        assert model_error < 0.9 * baseline_error
        assert metrics_by_split[split].model_error == pytest.approx(model_error)


def test_models_fall_back_to_baseline_without_training_data(spark, odd_dir):
    early_cutoff = datetime.date(2000, 1, 1)
    predictions = queries.predict_next_direction(spark, odd_dir, early_cutoff)
    assert set(collect_sorted_rows(predictions, "p_up")) == {(0.5,)}
    forecasts = queries.forecast_volatility(spark, odd_dir, early_cutoff).toArrow()
    assert len(forecasts) and forecasts["forecast"].equals(forecasts["volatility_30d"])


def test_models_return_valid_predictions_on_dirty_data(spark, odd_dir):
    p_up = queries.predict_next_direction(spark, odd_dir).toArrow()["p_up"].to_numpy()
    forecast = (
        queries.forecast_volatility(spark, odd_dir).toArrow()["forecast"].to_numpy()
    )
    assert ((p_up > 0) & (p_up < 1)).all()
    assert (np.isfinite(forecast) & (forecast > 0)).all()


def test_garch_fit_is_at_least_as_good_as_grid_search(spark, data_dir):
    returns = brute_force.returns(data_dir)
    fitted = queries.garch_volatility(spark, data_dir).collect()
    eligible = (returns.count() >= 100) & (returns.nunique() > 1)
    assert sorted(row.ticker for row in fitted) == list(returns.columns[eligible])

    grid = (
        np.array(
            [
                (alpha, beta)
                for alpha in range(10)
                for beta in range(10)
                if alpha + beta < 10
            ]
        )
        / 10
    )
    for row in fitted:
        daily_returns = returns[row.ticker].dropna()
        assert (row.return_count, row.variance) == (
            len(daily_returns),
            pytest.approx(daily_returns.var(ddof=0)),
        )
        assert min(row.alpha, row.beta) >= 0 and row.alpha + row.beta < 1
        assert (row.loss, row.next_volatility) == pytest.approx(
            brute_force.evaluate_garch(daily_returns, row.alpha, row.beta)
        )
        assert (
            row.loss
            <= brute_force.evaluate_garch(daily_returns, *grid.T)[0].min() + 1e-9
        )


def test_segments_are_compact_and_numbered_by_increasing_volatility(
    spark, data_dir, folder
):
    actual = segments.risk_segments(
        compute_daily_returns(read_table(spark, data_dir, "bars")), folder
    ).toPandas()
    returns = brute_force.returns(data_dir)
    eligible = returns.loc[:, (returns.count() >= 30) & (returns.nunique() > 1)]
    assert sorted(actual.ticker) == list(eligible)
    np.testing.assert_allclose(actual.volatility, eligible.std()[actual.ticker])
    np.testing.assert_allclose(
        actual.reward, (eligible.mean() / eligible.std())[actual.ticker]
    )

    features = pd.concat(
        [np.log(actual.volatility), actual.reward, actual.worst_drawdown], axis=1
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(actual.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids.volatility.is_monotonic_increasing
    assert (distances.argmin(axis=1) + 1 == actual.segment).mean() >= 0.99
    assert (
        distances[actual.index, actual.segment - 1].sum()
        <= 0.6 * (features**2).to_numpy().sum()
    )
    stored_centroids = (
        Dataset(folder / "centres").read().orderBy("segment").select(*segments.FEATURES)
    )
    np.testing.assert_allclose(stored_centroids.collect(), centroids, atol=1e-9)


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_few_distinct_series_get_one_segment_each(spark, folder, kinds):
    closes = {f"T{i}": [100, 101 + 3 ** (i % kinds)] * 20 for i in range(10)}
    segmented = segments.risk_segments(
        compute_daily_returns(table(spark, "bars", series(**closes))), folder
    )
    assert collect_sorted_rows(segmented, "ticker", "segment") == [
        (f"T{i}", i % kinds + 1) for i in range(10)
    ]


@pytest.mark.parametrize("directions", [factors.SUBSPACE_DIM, 40])
def test_factors_are_the_leading_principal_components(
    spark, data_dir, folder, directions
):
    panel = Panel.from_bars(read_table(spark, data_dir, "bars"))
    actual = factors.return_factors(panel, folder, directions=directions).toPandas()
    non_constant = brute_force.load_non_constant_series(data_dir)
    scores = actual.pivot(index="date", columns="factor_no", values="score")
    assert list(scores.index) == list(non_constant.index)
    np.testing.assert_allclose(scores.T @ scores, np.eye(3), atol=1e-9)
    variance_ratios = (
        np.linalg.eigvalsh(non_constant.corr())[::-1][:3] / non_constant.shape[1]
    )
    np.testing.assert_allclose(
        actual.groupby("factor_no").explained.first(), variance_ratios, rtol=1e-5
    )

    loadings = Dataset(folder / "loadings").read().where("factor_no = 1").toPandas()
    np.testing.assert_allclose(
        loadings.loading, non_constant.corrwith(scores[1])[loadings.ticker], atol=1e-6
    )


def test_three_non_constant_series_yield_no_factors(spark, folder):
    bars = table(
        spark,
        "bars",
        series(A=[1, 2, 3, 2, 1], B=[2, 1, 2, 3, 1], C=[1, 3, 1, 2, 2], FLAT=[1] * 5),
    )
    assert factors.return_factors(Panel.from_bars(bars), folder).isEmpty()


def test_risk_parity_equalizes_risk_contributions(spark, data_dir):
    actual = queries.risk_parity_weights(spark, data_dir).toPandas()
    all_weights = actual.set_index(["universe_id", "ticker"]).weight
    returns_by_universe = brute_force.load_series_by_universe(data_dir)
    assert len(all_weights) == sum(
        returns.shape[1] for returns in returns_by_universe.values()
    )
    for universe_id, returns in returns_by_universe.items():
        weights = all_weights[universe_id][returns.columns]
        risk_contributions = weights * (
            (returns.cov() * (0.9 + 0.1 * np.eye(len(weights)))) @ weights
        )
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-9
        )


def test_distributed_weights_match_single_task_weights(spark, odd_dir):
    inputs = Panel.from_bars(read_table(spark, odd_dir, "bars")), read_table(
        spark, odd_dir, "universes"
    )
    distributed_weights = risk_parity.risk_parity_weights(*inputs, task_members=10)
    assert_same_rows(distributed_weights, risk_parity.risk_parity_weights(*inputs))


def test_large_universe_of_constant_or_missing_series_has_no_weights(spark, odd_dir):
    panel = Panel.from_bars(read_table(spark, odd_dir, "bars"))
    universe = build_universe(spark, ["FLAT", "MISSPELT", "SINGLE"])
    assert risk_parity.risk_parity_weights(panel, universe, task_members=2).isEmpty()


def test_unconverged_universes_are_reported(spark, odd_dir, folder, caplog):
    inputs = Panel.from_bars(read_table(spark, odd_dir, "bars")), read_table(
        spark, odd_dir, "universes"
    )
    risk_parity.store_risk_parity(*inputs, folder, max_steps=1)
    assert collect_sorted_rows(
        Dataset(folder / "unconverged").read(), "universe_id"
    ) == [(1,), (2,), (3,), (4,)]
    assert "did not converge" in caplog.text


def test_regimes_detect_synthetic_high_volatility_period(spark, folder):
    rng = np.random.default_rng(4)
    expected_turbulent = (np.arange(300) >= 120) & (np.arange(300) < 180)
    market_returns = rng.normal(0, np.where(expected_turbulent, 0.03, 0.005))
    log_returns = market_returns[:, None] + rng.normal(0, 0.01, (300, 20))
    closes = pd.DataFrame(100 * np.exp(log_returns.cumsum(axis=0))).add_prefix("T")
    closes.loc[40, "T0"] *= 100

    labelled = regimes.market_regimes(
        compute_daily_returns(table(spark, "bars", series(**closes))), folder
    )
    turbulent = np.array(
        [
            regime == "turbulent"
            for _, regime in collect_sorted_rows(labelled, "date", "regime")
        ]
    )
    assert (turbulent == expected_turbulent).mean() > 0.95
    assert (
        min(row.p_stay for row in Dataset(folder / "parameters").read().collect()) > 0.9
    )


def test_every_date_gets_a_regime(spark, data_dir):
    daily_regimes = queries.market_regimes(spark, data_dir).toPandas()
    assert sorted(daily_regimes.date) == list(brute_force.returns(data_dir).index)
    assert daily_regimes.p_turbulent.between(0, 1).all()
    mean_move_by_regime = daily_regimes.groupby("regime").median_move.mean()
    assert mean_move_by_regime["turbulent"] > mean_move_by_regime["calm"]


def test_market_conditions_do_not_clip_extreme_returns(spark):
    returns = compute_daily_returns(
        table(spark, "bars", series(A=[1, 100], B=[10, 11], C=[10, 9]))
    )
    metrics = collect_sorted_rows(
        regimes.market_conditions(returns),
        "date",
        "market_return",
        "volatility",
        "median_return",
    )
    assert metrics[1][1:] == pytest.approx((3_300, 9_920 / 3, 10))


def test_models_report_non_convergence_at_iteration_limit(spark, odd_dir, folder):
    bars = read_table(spark, odd_dir, "bars")
    returns = compute_daily_returns(bars)
    assert set(
        collect_sorted_rows(garch.fit_garch(returns, max_steps=1), "converged")
    ) == {(False,)}
    assert set(collect_sorted_rows(garch.fit_garch(returns), "converged")) == {(True,)}
    regimes.market_regimes(returns, folder, max_steps=1)
    segments.risk_segments(returns, folder, max_steps=1)
    assert not any(
        Dataset(folder / name).read().first().converged
        for name in ("parameters", "centres")
    )
    with pytest.raises(factors.ConvergenceError):
        factors.return_factors(
            Panel.from_bars(bars), folder, directions=4, max_passes=1
        )


def test_saved_model_is_reused_for_scoring_in_later_run(spark, odd_dir, folder, caplog):
    caplog.set_level(logging.INFO, "barwright")
    initial_forecasts = queries.forecast_volatility(spark, odd_dir, output=folder.path)
    saved_model_forecasts = queries.forecast_volatility(
        spark, odd_dir, datetime.date(2000, 1, 1), folder.path
    )
    assert_same_rows(
        saved_model_forecasts.drop("split"), initial_forecasts.drop("split")
    )
    assert "model_error" in caplog.text


def test_job_count_does_not_scale_with_number_of_large_universes(spark, odd_dir):
    panel, _ = Panel.from_bars(read_table(spark, odd_dir, "bars")).stored()

    def count_jobs(universe_count):
        universes = table(
            spark, "universes", lists(*[["ACME", "XELDRU", "GAPPY"]] * universe_count)
        )
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"{universe_count} long lists"
        )
        risk_parity.risk_parity_weights(panel, universes, task_members=2, max_steps=2)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{universe_count} long lists"
            )
        )

    assert count_jobs(12) < 1.5 * count_jobs(1)


def test_low_rank_hessian_converges_to_full_rank_solution():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60, 300)) + rng.normal(size=300)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    solvers = [risk_parity.NewtonSearch.start(300, rank) for rank in (300, 10)]
    for _ in range(risk_parity.MAX_STEPS):
        solvers = [
            solver if solver.converged else solver.advance(solver.member_sums(vectors))
            for solver in solvers
        ]
    assert all(solver.converged for solver in solvers)
    np.testing.assert_allclose(*(solver.series for solver in solvers), atol=1e-7)


def test_simulated_risk_matches_binomial_distribution_regardless_of_row_order(spark):
    returns = {1: [10.0, -10.0] * 15, 2: [1.0] * 30, 3: [1.0] * 29}
    rows = [
        (universe_id, day(i), value)
        for universe_id, values in returns.items()
        for i, value in enumerate(values)
    ]
    performance = spark.createDataFrame(
        rows, "universe_id long, date date, portfolio_return double"
    )
    binomial_risk, constant_risk = actual = collect_sorted_rows(
        simulation.simulate_risk(performance)
    )
    assert actual == collect_sorted_rows(
        simulation.simulate_risk(performance.orderBy(F.desc("date")))
    )
    assert constant_risk == pytest.approx((2, 30, 100 * 1.01**30 - 100, 0, 0))
    # 4.9% of paths have at most 10 up days, and paths with at most 15 up days end in a loss.
    assert binomial_risk[2] in [
        pytest.approx(100 * 1.1**up_days * 0.9 ** (30 - up_days) - 100)
        for up_days in (10, 11)
    ]
    assert binomial_risk[3] <= binomial_risk[2] + 1e-6
    assert binomial_risk[4] == pytest.approx(
        sum(math.comb(30, up_days) for up_days in range(16)) / 2**30, abs=0.02
    )
