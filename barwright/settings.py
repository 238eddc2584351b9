"""Market conventions and defaults shared by all jobs."""

from dataclasses import dataclass

# The refresh retains two years of bars and runs at 08:00 UTC on the day after a trading session.
LOOKBACK_DAYS = 730
REFRESH_HOUR = 8

# Trading days per year, and the annual risk-free rate as a fraction.
TRADING_DAYS_PER_YEAR = 252
RISK_FREE_ANNUAL = 0.02

# RSI is overbought above the upper threshold and oversold below the lower one.
RSI_OVERBOUGHT = 70
RSI_OVERSOLD = 30

# Rankings and threshold checks use nine decimal places so floating-point error cannot affect results.
DECIMALS = 9
TOLERANCE = 1e-9


@dataclass(frozen=True)
class IndicatorSettings:
    """Window sizes (in rows) and rates used to compute the seven indicators."""

    short_rows: int = 7
    long_rows: int = 30
    risk_rows: int = 30
    rsi_rows: int = 14
    periods_per_year: int = TRADING_DAYS_PER_YEAR
    risk_free_annual: float = RISK_FREE_ANNUAL
    period_letter: str = "d"

    @property
    def volatility_column(self) -> str:
        return f"volatility_{self.risk_rows}{self.period_letter}"

    @property
    def longest_frame(self) -> int:
        return max(self.short_rows, self.long_rows, self.risk_rows, self.rsi_rows)


DAILY_INDICATORS = IndicatorSettings()
WEEKLY_INDICATORS = IndicatorSettings(
    short_rows=4, long_rows=13, risk_rows=13, periods_per_year=52, period_letter="w"
)
