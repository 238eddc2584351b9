"""Align each ticker's dates with the trading calendar.

The calendar has one row per date regardless of the number of tickers, so it is always broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.series import DAILY
from barwright.operators.bars import prepare_time_series
from barwright.schemas import BAR_KEY


def with_calendar_flag(df: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Add an ``on_calendar`` flag indicating whether the row's date is a trading day."""
    sessions = trading_days.select("date", F.lit(True).alias("on_calendar"))
    return df.join(F.broadcast(sessions), "date", "left").fillna(False, "on_calendar")


def date_bitmap_index() -> Column:
    """Return the index of the 64-day bitmap word that contains the row's date."""
    return F.shiftright(F.unix_date("date"), 6).alias("word")


def build_date_bitmaps(bars: DataFrame) -> DataFrame:
    """Aggregate a date bitmap (``bits``), ``last_date`` and ``row_count`` per ticker and ``date_bitmap_index``.

    Unions and intersections of date sets can then be computed with bitwise aggregates, on about
    1/40 of the rows.
    """
    return bars.groupBy("ticker", date_bitmap_index()).agg(
        F.bit_or(F.expr("shiftleft(1L, unix_date(date) & 63)")).alias("bits"),
        F.max("date").alias("last_date"),
        F.count("*").alias("row_count"),
    )


def calendar_gaps(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find runs of consecutive missing trading days between each ticker's first and last bar."""
    dates = with_calendar_flag(prepare_time_series(bars, precedence=()), trading_days)
    # Only a bar on a trading day ends a gap, so the running count of those bars serves as the gap ID.
    candidate_gaps = dates.select(
        "ticker",
        F.count_if("on_calendar").over(DAILY.so_far).alias("gap_no"),
        F.date_add("date", 1).alias("first_day"),
        F.date_sub(DAILY.following("date"), 1).alias("last_day"),
    )
    return (
        _expand_to_trading_days(candidate_gaps, trading_days)
        .groupBy("ticker", "gap_no")
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            F.count("*").cast("int").alias("missing_days"),
        )
        .drop("gap_no")
    )


def fill_calendar(closes: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Forward-fill closes over every trading day from each ticker's first date to its last."""
    date_ranges = closes.select(
        "ticker",
        DAILY.latest("close").alias("close"),
        DAILY.latest(F.when(F.isnotnull("close"), F.col("date"))).alias("source_date"),
        F.col("date").alias("first_day"),
        F.coalesce(F.date_sub(DAILY.following("date"), 1), "date").alias("last_day"),
    )
    is_forward_filled = F.coalesce(F.col("source_date") < F.col("date"), F.lit(False))
    return _expand_to_trading_days(date_ranges, trading_days).select(
        *BAR_KEY, "close", "source_date", is_forward_filled.alias("carried")
    )


def _expand_to_trading_days(
    date_ranges: DataFrame, trading_days: DataFrame
) -> DataFrame:
    """Explode each range into one row per trading ``date`` from ``first_day`` to ``last_day``, inclusive."""
    exploded = date_ranges.filter("first_day <= last_day").withColumn(
        "date", F.explode(F.sequence("first_day", "last_day"))
    )
    return exploded.join(F.broadcast(trading_days.select("date")), "date", "left_semi")
