"""Query tests on small synthetic inputs with hand-calculated results, mostly for boundary conditions.

Day 0 is Monday, 1 January 2024.
"""

import datetime

import pyarrow.parquet as pq
import pytest

from barwright.correlation.pairs import most_traded_correlations
from barwright.queries.listing import discover_queries
from barwright.schemas import INPUT_SCHEMAS
from barwright.sources.tables import table_path
from tests.builders import (
    make_arrow_table,
    at,
    make_bar,
    day,
    make_delivery,
    lists,
    collect_sorted_rows,
    series,
    table,
    make_vendor_file,
)

WEEKDAYS = [{"date": day(offset)} for offset in range(19) if offset % 7 < 5]


@pytest.fixture
def run(spark, tmp_path):
    """Run a query with the given tables and parameters, returning sorted rows rounded to six decimals."""

    def run_query(name, *columns, **kwargs):
        for source in kwargs.keys() & INPUT_SCHEMAS.keys():
            pq.write_table(
                make_arrow_table(source, kwargs.pop(source)),
                table_path(tmp_path, source),
            )
        rows = collect_sorted_rows(
            discover_queries()[name](spark, str(tmp_path), **kwargs), *columns
        )
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query


def test_most_traded_tickers_are_ranked_by_deduplicated_volume_then_name(spark):
    volumes = {
        "A": [None, None],
        "B": [4, 3],
        "C": [7, None],
        "D": [1, 9],
        "E": [0, 8],
        "F": [3, 3],
    }
    rows = [
        make_bar(ticker, day(i), i + 1, volume=ticker_volumes[i])
        for ticker, ticker_volumes in volumes.items()
        for i in (0, 1)
    ]
    conflicting_bar = make_bar("F", day(0), 1, volume=2)
    pairs = most_traded_correlations(
        table(spark, "bars", [*rows, conflicting_bar]), count=3
    )
    assert collect_sorted_rows(pairs, "ticker1", "ticker2") == [
        ("B", "D"),
        ("B", "E"),
        ("D", "E"),
    ]


def test_prices_before_ex_date_are_adjusted_by_latest_action_revision(run):
    actions = [
        (1, day(1), "split", 3),
        (2, day(1), "split", 2),
        (3, day(3), "dividend", 5),
        (4, day(4), "dividend", 45),
        (5, day(9), "split", 0.5),
        (6, day(2), "Split", 7),
    ]
    rows = [
        dict(zip(["action_id", "ex_date", "kind", "amount"], action), ticker="A")
        for action in actions
    ]
    columns = "date", "factor", "adjusted_close", "adjusted_return"
    assert run(
        "adjusted_prices",
        *columns,
        bars=series(A=[100, 50, None, 45]),
        corporate_actions=rows,
    ) == [
        (day(0), 0.9, 90, None),
        (day(1), 1.8, 90, 0),
        (day(2), 1.8, None, None),
        (day(3), 2, 90, None),
    ]


def test_value_at_risk_requires_thirty_prior_returns_and_strict_breach(run):
    closes = [1_000, 500, 400, 360, *[360] * 27, 288, 216, *[216] * 8, None]
    result = run(
        "value_at_risk",
        "date",
        "sample_size",
        "var_95",
        "shortfall",
        "breach",
        bars=series(A=closes),
    )
    assert result[:2] == [(day(31), 30, -20, -35, False), (day(32), 31, -20, -35, True)]
    assert result[-1] == (day(41), 40, -25, -37.5, None)


def test_backtest_holds_position_from_row_after_crossover(run):
    # The 7-row moving average is above the long one from the close of 120 through the close of 130.
    closes = [*[100] * 7, 120, 0, 130, 1, 2]
    result = run("crossover_backtest", bars=series(A=closes))
    assert result[0] == ("A", 7, 30, 2, 1, round(1 / 120, 6), 0.02)
    assert result[3] == ("A", 14, 30, 0, 0, 1, 0.02)


def test_six_tickers_fill_five_quintiles_with_ties_broken_by_name(run):
    months = [datetime.date(2024, month, 15) for month in (1, 7, 8)]
    closes = {
        "A": (100, 90, 99),
        "C": (100, 110, 55),
        "B": (100, 110, 143),
        "LATE": (0, 100, 100),
    }
    closes |= {"D": (100, 120, 120), "E": (100, 130, 130), "F": (100, 200, 100)}
    bars = [
        make_bar(ticker, date, close)
        for ticker, ticker_closes in closes.items()
        for date, close in zip(months, ticker_closes)
    ]
    result = run(
        "momentum_quintiles",
        "quintile",
        "tickers",
        "mean_momentum",
        "mean_outcome",
        bars=bars,
    )
    assert result == [
        (1, 2, 0, 20),
        (2, 1, 10, -50),
        (3, 1, 20, 0),
        (4, 1, 30, 0),
        (5, 1, 100, -50),
    ]


def test_gap_spans_weekend_and_saturday_bar_is_forward_filled(run):
    bars = [
        make_bar("A", day(2), 1),
        make_bar("A", day(3), None),
        make_bar("A", day(5), 7),
        make_bar("A", day(9), 2),
    ]
    assert run("calendar_gaps", bars=bars, trading_days=WEEKDAYS) == [
        ("A", day(4), day(8), 3)
    ]
    expected = [(2, 1, 2), (3, 1, 2), (4, 1, 2), (7, 7, 5), (8, 7, 5), (9, 2, 9)]
    assert run("fill_calendar") == [
        ("A", day(offset), close, day(source_offset), source_offset < offset)
        for offset, close, source_offset in expected
    ]


def test_beta_is_regression_slope_over_common_dates(run):
    bars = series(
        QZVORA=[100, 110, 99, 99],
        DOUBLE=[100, 121, 98.01, 98.9901],
        STEADY=[1, 2, 4, 8],
        BRIEF=[1, 2],
    )
    assert run("market_beta", bars=bars) == [
        ("BRIEF", 1, None, None, None),
        ("DOUBLE", 3, 2, 1, 1),
        ("STEADY", 3, 0, 100, None),
    ]


def test_weekly_bars_span_monday_to_sunday_and_ignore_nulls(run):
    bars = [
        make_bar("A", day(0), 10, open=None),
        make_bar("A", day(4), 8),
        make_bar("A", day(6), None),
        make_bar("A", day(7), 12),
    ]
    assert run("period_bars", bars=bars) == [
        ("A", "month", day(0), 8, 12, 8, 12, 4_000, 4, None),
        ("A", "week", day(0), 8, 10, 8, 8, 3_000, 3, None),
        ("A", "week", day(7), 12, 12, 12, 12, 1_000, 1, 50),
    ]


def test_matching_peak_ends_drawdown_without_setting_new_peak(run):
    assert run("drawdown_episodes", bars=series(A=[10, 8, 8, 0, 10, 9])) == [
        ("A", day(0), day(1), day(4), -20, 2),
        ("A", day(4), day(5), None, -10, 1),
    ]
    assert run("worst_drawdown")[-1] == ("A", day(5), day(0), -10, -100)


def test_rsi_of_exactly_seventy_is_neutral(run):
    # The returns are +70, -30 and -100, so the RSI values are 100, 100, 70 and 35.
    assert run("rsi_episodes", bars=series(A=[100, 170, 119, 0], B=[2, 1, 1])) == [
        ("A", day(0), day(1), "overbought", 2, 100, False),
        ("B", day(0), day(0), "overbought", 1, 100, False),
        ("B", day(1), day(2), "oversold", 2, 0, True),
    ]
    assert run("market_breadth")[1:3] == [
        (day(1), 2, 1, 1, 0, 1, 1, 0),
        (day(2), 2, 0, 1, 1, 0, 1, -1),
    ]


def test_initial_moving_average_divergence_is_not_a_crossover(run):
    bars = series(A=[*[10] * 7, 17, 3, 3, 24])
    assert run("ma_crossovers", "date", "direction", "ma7", bars=bars) == [
        (day(9), "down", 9),
        (day(10), "up", 11),
    ]


def test_stale_price_run_requires_five_rows_and_ends_at_null(run):
    result = run(
        "stale_price_runs", bars=series(A=[*[1] * 4, None, *[1] * 5, *[2] * 5])
    )
    assert result == [
        ("A", day(5), day(9), 5, 1, False),
        ("A", day(10), day(14), 5, 2, True),
    ]


def test_coverage_counts_entries_tickers_and_common_dates(run):
    bars = series(A=[1, None, 1], B=[1, 1]) * 2
    result = run(
        "universe_coverage", bars=bars, universes=lists(["A", "B", "A"], ["A", "a"])
    )
    assert result == [(1, 3, 2, 0, 1, 5, 2), (2, 2, 2, 1, 0, 3, 0)]


def test_kpi_profile_range_bounds_are_inclusive(run):
    profile = {
        name: stats
        for _, name, *stats in run("profile_kpis", bars=series(A=[10, 0], B=[10, -5]))
    }
    assert profile["close"] == [4, 0, -5, 10, 1]
    assert profile["daily_return"] == [4, 2, -150, -100, 1]
    assert profile["sharpe_ratio"] == [4, 4, None, None, 0]


def test_delivery_at_8am_refresh_cutoff_is_on_time(run):
    evening = at(day(0), 21)
    cutoff = at(day(1), 8)
    after_cutoff = at(day(1), 8, 1)
    feed = [
        make_delivery(1, "ON_TIME", day(0), 5, evening, cutoff),
        make_delivery(2, "LATE", day(0), 5, evening, after_cutoff),
        make_delivery(3, "REVISED", day(0), 4, evening),
        make_delivery(4, "REVISED", day(0), 5, evening, after_cutoff),
    ]
    assert run("restated_since_refresh", bar_feed=feed) == [
        ("LATE", day(0), "late", None, 5, None, after_cutoff),
        ("REVISED", day(0), "restated", 4, 5, 25, after_cutoff),
    ]


def test_peak_leaving_lookback_window_changes_later_drawdowns(run):
    content = "Date,Close\n2023-10-01,99\n2023-10-02,20\n2023-10-03,10\n2025-09-30,25\n2025-10-01,5"
    result = run(
        "refresh_next_day",
        vendor_files=[make_vendor_file(1, "A", content)],
        universes=lists(["A"]),
    )
    assert result == [("A", 3, 1, 1, 1)]


def test_sector_correlations_use_median_ticker_return(run):
    bars = series(
        A=[1, 2, 1], B=[1, 2, 1], WILD=[1, 1, 90], C=[2, 1, 2], FLAT=[1, 1, 1]
    )
    listings = [{"ticker": ticker, "sector": "food"} for ticker in ("A", "B", "WILD")]
    result = run(
        "sector_correlations",
        bars=bars,
        listings=[*listings, {"ticker": "FLAT", "sector": "idle"}],
    )
    # The two non-constant return series are 0, 100, -50 and 0, -50, 100.
    assert result == [
        ("food", "idle", None),
        ("food", "unknown", round(-13 / 14, 6)),
        ("idle", "unknown", None),
    ]


def test_reports_download_outcomes_and_detects_revisions(run):
    files = [
        make_vendor_file(
            1, "A", "Date,Close\n2024-01-01,10\n2024-01-02,10\nbroken", fetched_day=3
        ),
        make_vendor_file(
            2, "A", "Date,Close\n2024-01-01,10\n2024-01-02,12", fetched_day=4
        ),
        make_vendor_file(3, "A", None),
    ]
    result = run(
        "vendor_file_report",
        "file_id",
        "bar_count",
        "rejected_lines",
        "outcome",
        vendor_files=files,
    )
    assert result == [(1, 2, 1, "partial"), (2, 2, 0, "complete"), (3, 0, 0, "failed")]
    assert run("revised_downloads") == [("A", day(1), 2, 10, 12, 20)]


def test_true_range_uses_previous_valid_close(run):
    bars = [
        make_bar("A", day(0), 10, volume=0),
        make_bar("A", day(1), 99, high=50),
        make_bar("A", day(2), 14, high=15, low=13, volume=100),
        make_bar("A", day(3), 11, high=12, low=10, volume=200),
    ]
    assert run("range_volume_indicators", bars=bars) == [
        ("A", day(0), 0, None, None, 0),
        ("A", day(2), 2.5, 80, 14, 100),
        ("A", day(3), 3, 20, 12, -100),
    ]
