"""Resample daily rows to weekly and monthly periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import percent_change
from barwright.functions.series import WEEKLY
from barwright.functions.times import explode_periods
from barwright.operators.indicators import with_indicators
from barwright.settings import WEEKLY_INDICATORS, IndicatorSettings


def first_non_null_by_date(column: str) -> Column:
    """Return an aggregate expression for the earliest non-null value by date."""
    return F.min_by(column, F.when(F.isnotnull(column), F.col("date")))


def latest(column: str) -> Column:
    """Return an aggregate expression for the latest non-null value by date."""
    return F.max_by(column, F.when(F.isnotnull(column), F.col("date")))


def period_bars(
    daily_bars: DataFrame, period_kinds: tuple[str, ...] = ("week", "month")
) -> DataFrame:
    """Aggregate bars by ticker and period, adding the return since the previous period of the same kind."""
    periods = (
        daily_bars.select("*", explode_periods("date", *period_kinds))
        .groupBy("ticker", "period_kind", "period_start")
        .agg(
            first_non_null_by_date("open").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            latest("close").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").cast("int").alias("bar_count"),
        )
    )
    period_window = Window.partitionBy("ticker", "period_kind").orderBy("period_start")
    return periods.withColumn(
        "period_return", percent_change("close", F.lag("close").over(period_window))
    )


def weekly_kpis(
    closes: DataFrame, settings: IndicatorSettings = WEEKLY_INDICATORS
) -> DataFrame:
    """Compute all seven indicators from each week's last close, omitting weeks without a close."""
    weekly_closes = (
        closes.filter(F.isnotnull("close"))
        .groupBy("ticker", F.trunc("date", "week").alias(WEEKLY.time))
        .agg(F.max_by("close", "date").alias("close"))
    )
    return with_indicators(weekly_closes, settings, WEEKLY)
