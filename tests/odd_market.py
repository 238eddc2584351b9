"""A small market dataset covering the data quality issues and edge cases that the jobs must handle.

All tickers, companies, prices and corrupted downloads are synthetic test data.
"""

import datetime
from itertools import count, cycle
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from barwright.queries.defaults import BENCHMARK
from barwright.schemas import INPUT_SCHEMAS
from barwright.sources.tables import table_path
from tests.builders import (
    make_arrow_table,
    at,
    make_bar,
    make_delivery,
    lists,
    make_vendor_file,
)

_HOLIDAYS = ["2024-12-25", "2025-01-01", "2025-07-04"]
_DAYS = np.arange("2024-11-01", "2025-10-11", dtype="datetime64[D]")
SESSIONS = _DAYS[np.is_busday(_DAYS, holidays=_HOLIDAYS)].tolist()
HISTORY = [date for date in SESSIONS if date < datetime.date(2025, 10, 1)]
SATURDAY = datetime.date(2025, 3, 8)

# The last two tickers sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TICKERS = ["BRK.B", "acme", " ACME", "O'HARA", "0700", "Ａ", "𝐀"]
RANDOM_WALK_TICKERS = [BENCHMARK, "XELDRU", "ACME", *EDGE_CASE_TICKERS]


def write_edge_case_market(folder: Path) -> str:
    rng = np.random.default_rng(7)
    bars = _make_bars(rng)
    tables = {
        "bars": [bars[i] for i in rng.permutation(len(bars))],
        "bar_feed": _make_feed(rng),
        "vendor_files": _make_vendor_files(),
        "universes": _make_universes(),
        "listings": _make_listings(),
        "corporate_actions": _make_corporate_actions(),
        "page_requests": _make_requests(rng),
        "trading_days": [
            {"date": d, "opens_at": at(d, 14.5), "closes_at": at(d, 21)}
            for d in SESSIONS
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), table_path(folder, name))
    return str(folder)


def write_empty_market(folder: Path) -> str:
    for name in INPUT_SCHEMAS:
        pq.write_table(make_arrow_table(name, []), table_path(folder, name))
    return str(folder)


def _make_bars(rng: np.random.Generator) -> list[dict]:
    market_returns = rng.normal(0, 0.01, len(HISTORY))

    def simulate_closes(idiosyncratic_vol: float) -> list[float]:
        log_returns = market_returns + rng.normal(0, idiosyncratic_vol, len(HISTORY))
        return np.round(100 * np.exp(log_returns.cumsum()), 2).tolist()

    closes = {
        ticker: simulate_closes(0.004 * i)
        for i, ticker in enumerate(RANDOM_WALK_TICKERS)
    }
    closes |= {
        "TWIN": closes["ACME"],
        "DOUBLE": [2 * close for close in closes["ACME"]],
        "FLAT": [10.0] * len(HISTORY),
        "BLANK": [None] * 20,
        "SINGLE": [5.0],
        "DOUBLING": [2.0**i for i in range(45)],
        "RAMP": [5000 + i / 100 for i in range(40)],
        "SEESAW": [10.0, 8.0, 8.0, 10.0, 10.0, 7.0] * 25,
        "SUNK": [0.0, -1.0, -2.0, -1.0, 0.0, 3.0, 1.0],
        "DIRTY": simulate_closes(0.01),
    }
    closes["DIRTY"][40:70:5] = [None, 0.0, -50.0, 10_000.0, None, None]
    closes["DIRTY"][100:112] = [90.0] * 5 + [None] + [90.0] * 6
    rows = [
        make_bar(ticker, date, close, volume=int(rng.integers(1, 2**33)))
        for ticker, ticker_closes in closes.items()
        for date, close in zip(HISTORY, ticker_closes)
    ]
    closes_with_gaps = [
        (date, close)
        for date, close in zip(HISTORY, simulate_closes(0.01))
        if date.month != 3 and date.day % 7
    ]
    rows += [
        make_bar("GAPPY", date, close)
        for date, close in [*closes_with_gaps, (SATURDAY, 95.0)]
    ]
    rows += [
        make_bar("LATE", date, close)
        for date, close in zip(HISTORY[-35:], simulate_closes(0.01))
    ]
    conflicting_bars = [
        make_bar("XELDRU", HISTORY[5], 1.0, volume=0),
        make_bar("XELDRU", HISTORY[6], 1.0, volume=None),
        make_bar("XELDRU", HISTORY[7], 101.0, volume=2**40),
        make_bar("XELDRU", HISTORY[7], 102.0, volume=2**40, high=90.0),
        make_bar("XELDRU", HISTORY[7], 102.0, volume=2**40, high=None),
        make_bar("XELDRU", HISTORY[-1], None, volume=2**40),
        make_bar("SINGLE", HISTORY[0], 6.0, volume=-1),
    ]
    return rows + rows[::50] + conflicting_bars


def _make_feed(rng: np.random.Generator) -> list[dict]:
    ids, rows = count(1), []
    for ticker in [BENCHMARK, "ACME", "acme", "DIRTY", "NEW", None]:
        for date in SESSIONS[-12:]:
            for hours in rng.choice([14, 14.5, 14.6, 14.75, 15, 20.9, 21], 6):
                close = rng.choice(
                    [np.nan, None, 0.0, 70.0, 70.0, *rng.integers(50, 150, 5)]
                )
                delay = rng.choice(
                    [-2, 0, 0.5, 600, 601, 11 * 3600, 11 * 3600 + 1, 40 * 86400]
                )
                timestamps = at(date, hours), at(date, hours, delay)
                rows.append(
                    make_delivery(
                        next(ids), ticker, date, close, *timestamps, open=None
                    )
                )
    # This time falls in the daylight saving gap of the test session's time zone.
    dst_gap_time = at(datetime.date(2025, 10, 5), 2.2)
    rows += [
        make_delivery(next(ids), "DIRTY", HISTORY[55], 100.0, dst_gap_time),
        make_delivery(next(ids), "FLAT", HISTORY[-1], 10.5, dst_gap_time),
        make_delivery(next(ids), "FLAT", HISTORY[-2], 9.5, None, dst_gap_time),
        make_delivery(next(ids), "GAPPY", SATURDAY, 95.0, dst_gap_time),
        make_delivery(next(ids), "ACME", None, 1.0, dst_gap_time),
    ]
    rows += rows[::9]
    return [rows[i] for i in rng.permutation(len(rows))]


def _make_vendor_files() -> list[dict]:
    multiindex_header = ",".join(
        f"\"('{name}', 'BRK.B')\"" for name in ["Adj Close", "Close", "Volume"]
    )
    contents = [
        (
            "ACME",
            "Date,Close,High,Low,Open,Volume\n2023-10-01,99,1,1,1,1\n2023-10-02,50,51,49,50,10\n",
        ),
        (
            "ACME",
            "Date,Close\n2023-10-03,40\n2023-10-04,45\n\n2025-09-30,60\n2025-10-01,61\n2025-10-02,1",
        ),
        (
            "ACME",
            "DATE,VOLUME,CLOSE\r\n2023-10-04 00:00:00-05:00,7.9,44\r\n2023-10-04,-7.9,43\r\n\r\n",
        ),
        (
            "XELDRU",
            "Price,Close,Open\nTicker,X,X\nDate,,\n2023-10-03,NaN,N/A\n2023-10-04,1e2,inf\n",
        ),
        (
            "XELDRU",
            "Date,Close\n2024-02-30,1\n2024/01/05,1\nNaT,1\n2024-01-05\n2024-01-05,1,2\n2024-01-08,",
        ),
        (
            "BRK.B",
            f"\"('Date', '')\",{multiindex_header}\n2023-10-03T00:00:00+09:00,1,2,3.0\n2023-10-04,1,.5,1e3\n",
        ),
        ("SINGLE", "date,close\n2023-10-02,1"),
        ("UNTRACKED", "Date,Close\n2024-01-02,1\nbroken\n"),
        ("FLAT", "Date,Close,High,Low,Open,Volume"),
        ("FLAT", "<html>\n<body>Busy, try later</body>\n</html>"),
        ("FLAT", ""),
        ("FLAT", None),
    ]
    return [
        make_vendor_file(i, ticker, content)
        for i, (ticker, content) in enumerate(contents)
    ]


def _make_universes() -> list[dict]:
    return lists(
        [
            *RANDOM_WALK_TICKERS,
            "TWIN",
            "DOUBLE",
            "GAPPY",
            "DIRTY",
            "FLAT",
            "MISSPELT",
            "ACME",
        ],
        ["LATE", "DOUBLING", "RAMP", "SEESAW", "SUNK", "SINGLE", "BLANK", BENCHMARK],
        ["TWIN", "ACME", "GAPPY"],
        ["XELDRU"],
        ["FLAT", "MISSPELT"],
    )


def _make_listings() -> list[dict]:
    tickers = [*RANDOM_WALK_TICKERS[:-2], "TWIN", "FLAT", "GAPPY", "DIRTY"]
    details = zip(
        tickers,
        cycle(["NORTH", "SOUTH", None]),
        cycle(["food", "all", "énergie", None]),
    )
    rows = [
        {
            "ticker": ticker,
            "company": f"{ticker} Ltd",
            "exchange": exchange,
            "sector": sector,
        }
        for ticker, exchange, sector in details
    ]
    successors = {f"OLD{i}": f"OLD{i + 1}" for i in range(9)} | {
        "OLD9": "LATE",
        "LATE": "GAPPY",
        "RAMP": "OLD4",
        "SINGLE": "SUNK",
        "LOST": "NOWHERE",
        "SELF": "SELF",
        "PING": "PONG",
        "PONG": "PING",
        "SEESAW": "PING",
    }
    rows += [
        {"ticker": ticker, "successor": successor}
        for ticker, successor in successors.items()
    ]
    return [*rows, {"ticker": "BLANK", "sector": "shells"}]


def _make_corporate_actions() -> list[dict]:
    actions = [
        ("ACME", HISTORY[50], "split", 3.0),
        ("ACME", HISTORY[50], "split", 2.0),
        ("ACME", HISTORY[50], "dividend", 1.0),
        ("ACME", HISTORY[0], "dividend", 1.0),
        ("ACME", SESSIONS[-1], "dividend", 2.0),
        ("ACME", SATURDAY, "dividend", 1_000.0),
        ("ACME", None, "split", 2.0),
        ("ACME", HISTORY[80], "Split", 2.0),
        ("XELDRU", HISTORY[20], "split", 2.0),
        ("XELDRU", HISTORY[20], "split", None),
        ("DIRTY", HISTORY[41], "dividend", 1.0),
        ("DIRTY", HISTORY[46], "dividend", 1.0),
        ("DIRTY", HISTORY[55], "split", 0.0),
        ("DOUBLING", HISTORY[3], "split", 0.5),
        ("NOBODY", HISTORY[3], "split", 2.0),
    ]
    columns = INPUT_SCHEMAS["corporate_actions"].names
    rows = [dict(zip(columns, (i, *action))) for i, action in enumerate(actions)]
    return rows + rows[:3]


def _make_requests(rng: np.random.Generator) -> list[dict]:
    tickers = [BENCHMARK, "ACME", "acme", "XELDRU", "SINGLE", "", None, "x' OR '1'='1"]
    timestamps = [
        at(HISTORY[0], 12),
        at(HISTORY[2], 8),
        at(HISTORY[2], 8, -1),
        at(SESSIONS[-3], 0, 60),
    ]
    timestamps += [
        at(date, rng.choice([8.1, 14.5, 14.75, 15, 15.1, 21.2]))
        for date in SESSIONS[-12:] * 3
    ]
    requests = [(ticker, timestamp) for ticker in tickers for timestamp in timestamps]
    rows = [
        {"request_id": i, "requested_at": timestamp, "ticker": ticker}
        for i, (ticker, timestamp) in enumerate(requests)
    ]
    return rows + rows[::7]
