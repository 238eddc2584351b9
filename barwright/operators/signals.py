"""Moving average and RSI trading signals, and their historical performance."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.indicators import rsi_zone
from barwright.functions.numeric import percent_change
from barwright.functions.series import DAILY
from barwright.operators.bars import filter_positive_closes
from barwright.operators.indicators import with_moving_averages, with_rsi
from barwright.scaling.ranking import compute_exact_medians
from barwright.scaling.scratch import materialize
from barwright.schemas import BAR_KEY
from barwright.settings import DAILY_INDICATORS, TOLERANCE


def ma_crossovers(
    closes: DataFrame, short_rows: int = 7, long_rows: int = 30
) -> DataFrame:
    """Return the rows where the short moving average crosses the long moving average."""
    trends = with_moving_averages(closes, (short_rows, long_rows)).withColumn(
        "direction", _trend_direction(short_rows, long_rows)
    )
    return (
        trends.filter(F.isnotnull("direction"))
        .withColumn("before", DAILY.previous("direction"))
        .filter(F.col("direction") != F.col("before"))
        .select(*BAR_KEY, "direction", "close", f"ma{short_rows}", f"ma{long_rows}")
    )


def crossover_backtest(
    closes: DataFrame,
    short_lengths: Sequence[int] = (7, 14),
    long_lengths: Sequence[int] = (30, 60, 120),
) -> DataFrame:
    """Backtest holding a ticker only when its short average was above its long average at the previous close.

    Each moving average is computed once for the whole parameter grid, and rows are exploded per
    parameter pair only in the final aggregation.
    """
    grid = list(product(short_lengths, long_lengths))
    signals = F.array(
        *(_trend_direction(short, long).eqNullSafe("up") for short, long in grid)
    )
    positions = (
        _with_composed_moving_averages(
            filter_positive_closes(closes), sorted({*short_lengths, *long_lengths})
        )
        .withColumn("signals", signals)
        .select(
            *BAR_KEY,
            "close",
            (F.col("close") / DAILY.previous("close")).alias("step"),
            DAILY.previous("signals").alias("held"),
            DAILY.previous("signals", 2).alias("held_before"),
        )
    )
    grid_points = F.posexplode(F.lit([list(point) for point in grid])).alias(
        "point", "lengths"
    )
    is_held, was_held = (
        F.get(name, "point").eqNullSafe(True) for name in ("held", "held_before")
    )
    return (
        positions.select("*", grid_points)
        .groupBy(
            "ticker",
            F.col("lengths")[0].alias("short_rows"),
            F.col("lengths")[1].alias("long_rows"),
        )
        .agg(
            F.count_if(is_held).alias("held_rows"),
            F.count_if(is_held & ~was_held).alias("entries"),
            F.product(F.when(is_held, F.col("step")).otherwise(1.0)).alias("growth"),
            (F.max_by("close", "date") / F.min_by("close", "date")).alias(
                "hold_growth"
            ),
        )
    )


def _with_composed_moving_averages(
    closes: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Add moving averages like ``with_moving_averages``, optimized for many or long window frames.

    Closes must be non-null. Spark recomputes a sliding sum for every row, so only base lengths (those
    not divisible by another length) use a window frame. The rest add up lagged base sums.
    """
    base_lengths = {
        length: min(base for base in lengths if length % base == 0)
        for length in lengths
    }
    rolling_sums = {
        f"sum{base}": F.sum("close").over(DAILY.last(base))
        for base in base_lengths.values()
    }

    def build_average(length: int, base: int) -> Column:
        lagged_sums = (
            F.lag(f"sum{base}", offset, 0.0).over(DAILY.ordered)
            for offset in range(base, length, base)
        )
        return sum(lagged_sums, F.col(f"sum{base}")) / F.least("row_no", F.lit(length))

    with_sums = closes.withColumns({**rolling_sums, "row_no": DAILY.row_number()})
    return with_sums.withColumns(
        {
            f"ma{length}": build_average(length, base)
            for length, base in base_lengths.items()
        }
    )


def _trend_direction(short_rows: int, long_rows: int) -> Column:
    """Return ``up`` if the short average is above the long one, ``down`` if below, or null within tolerance."""
    spread = F.col(f"ma{short_rows}") - F.col(f"ma{long_rows}")
    threshold = F.abs(f"ma{long_rows}") * TOLERANCE
    return F.when(spread > threshold, "up").when(spread < -threshold, "down")


def with_rsi_zone(closes: DataFrame) -> DataFrame:
    """Add the ``rsi`` and ``rsi_zone`` columns."""
    return with_rsi(closes).withColumn("rsi_zone", rsi_zone("rsi"))


def rsi_episodes(closes: DataFrame) -> DataFrame:
    """Return each run of consecutive overbought or oversold rows, with its length and most extreme RSI."""
    with_runs = with_rsi_zone(closes).withColumns(
        {"start_date": DAILY.run_start("rsi_zone"), "last": DAILY.among_last()}
    )
    extreme_rsi = F.when(F.col("rsi_zone") == "overbought", F.max("rsi")).otherwise(
        F.min("rsi")
    )
    return (
        with_runs.filter(F.col("rsi_zone") != "neutral")
        .groupBy("ticker", "start_date", "rsi_zone")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("row_count"),
            extreme_rsi.alias("extreme_rsi"),
            F.max("last").alias("ongoing"),
        )
        .select(
            "ticker",
            "start_date",
            "end_date",
            "rsi_zone",
            "row_count",
            "extreme_rsi",
            "ongoing",
        )
    )


def rsi_alerts(closes: DataFrame) -> DataFrame:
    """Return a ``sell`` alert when a ticker becomes overbought and a ``buy`` alert when it becomes oversold."""
    action = F.when(F.col("rsi_zone") == "overbought", "sell").otherwise("buy")
    entries = (
        with_rsi_zone(closes).withColumn("signal", _is_zone_entry()).filter("signal")
    )
    return entries.select(*BAR_KEY, action.alias("action"), "rsi")


def compute_rsi_signal_outcomes(
    closes: DataFrame, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Aggregate market-wide forward returns ``horizon`` rows after a full-window RSI enters a zone."""
    has_full_window = DAILY.row_number() > DAILY_INDICATORS.rsi_rows
    forward_closes = (
        F.struct(
            F.lit(horizon).alias("horizon"),
            DAILY.following("close", horizon).alias("later_close"),
        )
        for horizon in horizons
    )
    keys = ["rsi_zone", "horizon"]
    outcomes = materialize(
        with_rsi_zone(closes)
        .withColumns(
            {
                "signal": _is_zone_entry() & has_full_window,
                "later": F.array(*forward_closes),
            }
        )
        .filter("signal AND close > 0")
        .select("rsi_zone", "close", F.inline("later"))
        .filter("later_close > 0")
        .select(*keys, percent_change("later_close", "close").alias("outcome"))
    )
    totals = outcomes.groupBy(*keys).agg(
        F.count("*").alias("signals"),
        F.count_if(F.col("outcome") > 0).alias("gains"),
        F.avg("outcome").alias("mean_outcome"),
    )
    return totals.join(
        compute_exact_medians(outcomes, keys, "outcome", "median_outcome"), keys
    )


def _is_zone_entry() -> Column:
    zone = F.col("rsi_zone")
    return (zone != "neutral") & (zone != DAILY.previous(zone))
