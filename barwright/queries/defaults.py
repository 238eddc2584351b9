"""Default parameters for the built-in queries."""

import datetime

AS_OF = datetime.date(2025, 10, 1)

# Default dashboard tickers. The first tracks the market and serves as the benchmark.
DEFAULT_TICKERS = ("QZVORA", "XELDRU", "BRUQIN", "MYVTOK", "TOLZEK")
BENCHMARK = DEFAULT_TICKERS[0]

# Train/test cutoff: models train on data available before this date and are tested from this date onward.
TEST_START_DATE = datetime.date(2025, 4, 1)
