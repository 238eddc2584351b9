"""Tests for indicator invariants and hand-calculated expected values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.functions.indicators import rsi_zone
from barwright.functions.series import Series
from barwright.operators import indicators
from barwright.operators.bars import (
    prepare_time_series,
    get_daily_bars,
    get_daily_closes,
)
from barwright.operators.smoothing import exponential_averages, wilder_rsi
from barwright.settings import IndicatorSettings
from barwright.sources.tables import read_table
from tests.builders import make_bar, day, collect_sorted_rows, series, table
from tests.comparison import assert_same_rows
from tests.odd_market import HISTORY


def compute_kpis(spark, closes) -> dict[str, list]:
    kpis = indicators.with_indicators(table(spark, "bars", series(ACME=closes)))
    return kpis.orderBy("date").toArrow().to_pydict()


def close_to(expected):
    return pytest.approx(expected, abs=1e-6)


def test_early_rows_use_partial_window_frames(spark):
    kpis = compute_kpis(spark, [100, 110, 99, 99, 118.8])
    assert kpis["daily_return"] == close_to([None, 10, -10, 0, 20])
    assert kpis["ma7"] == kpis["ma30"] == close_to([100, 105, 103, 102, 105.36])
    assert kpis["volatility_30d"] == close_to([None, None, 14.142136, 10, 12.909944])
    assert kpis["sharpe_ratio"] == close_to(
        [None, None, -0.000006, -0.000008, 0.387292]
    )
    assert kpis["max_drawdown"] == close_to([0, 0, -10, -10, 0])
    assert kpis["rsi"] == close_to([100, 100, 50, 50, 75])


def test_window_frames_span_7_14_and_30_rows(spark):
    kpis = compute_kpis(
        spark, [100 + i + 3 * (i % 4) - 20 * (i >= 32) for i in range(40)]
    )
    expected = {
        6: [3.703704, 106.857143, 106.857143, 4.476903, 0.445114, 0, 72.781414],
        7: [3.571429, 109.142857, 108, 4.13016, 0.537085, 0, 76.041937],
        13: [
            3.571429,
            114.285714,
            110.571429,
            4.651021,
            0.268905,
            -3.333333,
            64.096866,
        ],
        14: [3.448276, 114.857143, 111.2, 4.506987, 0.312326, 0, 66.122443],
        15: [3.333333, 117.142857, 112, 4.371408, 0.351379, 0, 65.74885],
        29: [3.125, 130.285714, 118.8, 4.336205, 0.243279, -2.941176, 56.643909],
        30: [3.030303, 130.857143, 120, 4.276022, 0.262101, 0, 65.944135],
        31: [2.941176, 133.142857, 121.2, 4.25576, 0.255056, 0, 65.61776],
        32: [-20, 130.857143, 121.333333, 5.703168, 0.050952, -20, 45.109676],
        39: [3.225806, 121.142857, 123.866667, 5.50338, 0.109854, -8.571429, 52.412401],
    }
    for row_index, values in expected.items():
        assert [
            kpis[name][row_index] for name in indicators.get_indicator_names()
        ] == close_to(values)


def test_flat_prices_have_zero_volatility_and_null_sharpe_ratio(spark):
    kpis = compute_kpis(spark, [10, 10, 10, 10])
    assert kpis["volatility_30d"] == [None, None, 0, 0]
    assert kpis["sharpe_ratio"] == [None] * 4
    assert kpis["rsi"] == [100] * 4


def test_return_after_zero_close_is_null_instead_of_raising(spark):
    kpis = compute_kpis(spark, [10, 0, 5, 6])
    assert kpis["daily_return"] == close_to([None, -100, None, 20])
    assert kpis["sharpe_ratio"] == close_to([None, None, None, -0.471405])
    assert kpis["max_drawdown"] == close_to([0, -100, -50, -40])
    assert kpis["rsi"] == close_to([100, 0, 0, 16.666667])


def test_null_close_propagates_to_current_and_next_return(spark):
    kpis = compute_kpis(spark, [10, None, 12, 9])
    assert kpis["daily_return"] == [None, None, None, -25]
    assert kpis["max_drawdown"] == [0, None, 0, -25]
    assert kpis["rsi"] == [100, 100, 100, 0]


def test_window_sizes_rates_and_column_names_are_configurable(spark):
    prices = table(spark, "bars", series(ACME=[100, 110, 99, 118.8])).select(
        "ticker", "date", "close"
    )
    settings = IndicatorSettings(
        1, 2, risk_rows=2, rsi_rows=2, periods_per_year=12, risk_free_annual=60
    )
    columns = Series(key="fund", time="month", price="value", returns="change")
    kpis = indicators.with_indicators(
        prices.toDF("fund", "month", "value"), settings, columns
    )
    latest = kpis.orderBy(F.desc("month")).first()
    assert [latest.change, latest.ma1, latest.ma2, latest.rsi] == close_to(
        [20, 118.8, 108.9, 66.666667]
    )
    assert [latest.volatility_2d, latest.sharpe_ratio] == close_to([21.213203, 0])


def test_rsi_at_thresholds_is_neutral(spark):
    levels = spark.createDataFrame(
        [(29.9,), (30 - 1e-12,), (70 + 1e-12,), (70.1,)], "rsi double"
    )
    zones = [
        zone
        for _, zone in collect_sorted_rows(levels.withColumn("zone", rsi_zone("rsi")))
    ]
    assert zones == ["oversold", "neutral", "neutral", "overbought"]


def test_deduplication_keeps_entire_highest_volume_bar(spark):
    duplicates = [
        make_bar("ACME", day(0), 9.0, volume=None),
        make_bar("ACME", day(0), 8.0, volume=1),
        make_bar("ACME", day(0), None, volume=2, open=5.0),
        make_bar("ACME", day(0), None, volume=2, open=6.0),
    ]
    deduplicated = get_daily_bars(table(spark, "bars", duplicates * 2))
    assert collect_sorted_rows(deduplicated, "open", "close", "volume") == [
        (6.0, None, 2)
    ]


def test_skew_handling_does_not_change_results(spark, odd_dir):
    bars = read_table(spark, odd_dir, "bars")
    assert_same_rows(
        prepare_time_series(bars, series_rows=1), prepare_time_series(bars)
    )


def test_indicators_have_no_lookahead_bias(spark, odd_dir):
    bars = read_table(spark, odd_dir, "bars")
    before_cutoff = F.col("date") < HISTORY[60]
    kpis = indicators.with_indicators(get_daily_bars(bars.repartition(5)))
    assert_same_rows(
        indicators.with_indicators(get_daily_bars(bars.filter(before_cutoff))),
        kpis.filter(before_cutoff),
    )


def test_scaling_prices_changes_only_moving_averages(spark, odd_dir):
    closes = get_daily_closes(read_table(spark, odd_dir, "bars"))
    scaled_closes = closes.withColumn("close", F.col("close") * 4)
    kpis, scaled_kpis = map(indicators.with_indicators, (closes, scaled_closes))
    assert_same_rows(
        kpis.drop("close", "ma7", "ma30"), scaled_kpis.drop("close", "ma7", "ma30")
    )


def test_smoothing_carries_state_across_batches(spark):
    closes = np.concatenate(
        [100 + np.sin(np.arange(11_000)), np.full(1_000, 100.0)]
    ).tolist()
    bars = table(spark, "bars", series(ACME=closes))
    rsi_values = wilder_rsi(bars).orderBy("date").toArrow()["smoothed_rsi"].to_pylist()
    assert rsi_values[:14] == [None] * 14
    assert rsi_values[-1] == pytest.approx(rsi_values[11_000])

    expected_ema = closes[0]
    for close in closes[1:10_001]:
        expected_ema += 2 / 31 * (close - expected_ema)
    assert exponential_averages(bars).filter(
        F.col("date") == day(10_000)
    ).first().ema30 == close_to(expected_ema)
