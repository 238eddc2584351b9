"""Tests for dashboard queries with edge-case parameters."""

import pytest

from barwright.operators import serving
from barwright.operators.indicators import with_indicators
from tests.builders import at, day, collect_sorted_rows, series, table


@pytest.fixture(scope="module")
def bars(spark):
    return table(
        spark,
        "bars",
        series(**{"O'HARA": [4, 5, None], "BRK.B": [1, 2], "a`b": [3, 3, 3, 3]}),
    )


def test_ticker_filter_is_exact_and_prevents_sql_injection(bars):
    kpis = with_indicators(bars)
    history = serving.ticker_history(kpis, "O'HARA").collect()
    assert [(row.position, row.date) for row in history] == [
        (1, day(0)),
        (2, day(1)),
        (3, day(2)),
    ]
    assert serving.ticker_history(kpis, "x' OR '1'='1").isEmpty()
    assert serving.price_trend(kpis, "o'hara").isEmpty()


def test_snapshot_preserves_null_in_latest_row(bars):
    snapshot = serving.latest_snapshot(with_indicators(bars))
    assert ("O'HARA", day(2), None) in collect_sorted_rows(
        snapshot, "ticker", "date", "close"
    )


def test_pivot_accepts_any_ticker_list(bars):
    pivoted = serving.returns_pivot(bars, ["NOBODY", "BRK.B", "a`b", "BRK.B"])
    assert pivoted.columns == ["date", "nobody", "brk.b", "a`b"]
    assert [tuple(row)[1:] for row in pivoted.orderBy("date").collect()] == [
        (None, None, None),
        (None, 100, 0),
        (None, None, 0),
        (None, None, 0),
    ]
    assert serving.returns_pivot(bars, []).count() == 4


def test_bar_becomes_visible_at_8am_next_day(spark, bars):
    request_times = [
        at(day(1), 8, -1),
        at(day(1), 8),
        at(day(2), 8, -1),
        at(day(300), 0),
    ]
    requests = [
        {"request_id": i, "requested_at": timestamp, "ticker": "BRK.B"}
        for i, timestamp in enumerate(request_times)
    ]
    joined = serving.join_requests_to_kpis(
        table(spark, "page_requests", requests * 2), with_indicators(bars)
    )
    assert collect_sorted_rows(joined, "request_id", "close") == [
        (0, None),
        (1, 1),
        (2, 1),
        (3, 2),
    ]
