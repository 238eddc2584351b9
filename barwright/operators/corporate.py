"""Corporate actions: splits, dividends, ticker renames and takeovers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import percent_change, snap_to_zero
from barwright.functions.series import Series
from barwright.operators.calendars import build_date_bitmaps
from barwright.operators.indicators import with_indicators
from barwright.scaling.graphs import resolve_link_chains
from barwright.scaling.joins import salted_join
from barwright.schemas import BAR_KEY


def get_effective_actions(actions: DataFrame) -> DataFrame:
    """Return the splits and dividends in effect after restatements, with the ex-date as ``date``."""
    return (
        actions.filter(F.col("kind").isin("split", "dividend") & F.isnotnull("ex_date"))
        .groupBy("ticker", F.col("ex_date").alias("date"), "kind")
        .agg(F.max_by("amount", "action_id").alias("amount"))
        .filter(F.col("amount") > 0)
    )


def adjusted_prices(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust closes so that splits and dividends do not appear as losses.

    Actions and bars are unioned into one timeline per ticker to avoid a range join. An ascending
    window finds the close preceding each dividend, and a descending window gives each bar the
    cumulative product of all later multipliers. An action precedes the bar on its ex-date.
    """
    # A union of co-partitioned inputs preserves partitioning, so the closes are not shuffled again.
    timeline = closes.select(*BAR_KEY, "close").unionByName(
        get_effective_actions(actions).repartition("ticker"), allowMissingColumns=True
    )
    by_ticker = Window.partitionBy("ticker")
    asc_window = by_ticker.orderBy("date", F.asc_nulls_last("kind"))
    desc_window = by_ticker.orderBy(F.desc("date"), F.desc_nulls_first("kind"))
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)

    kind = F.col("kind")
    amount = F.col("amount")
    prev_close = F.col("close_before")
    multiplier = (
        F.when(kind == "split", 1 / amount)
        .when((kind == "dividend") & (prev_close > amount), 1 - amount / prev_close)
        .otherwise(1.0)
    )
    adjusted_return = percent_change(
        "adjusted_close", F.lead("adjusted_close").over(desc_window)
    )
    return (
        timeline.withColumn(
            "close_before",
            F.last("close", True).over(asc_window.rowsBetween(*cumulative_frame)),
        )
        .withColumn(
            "factor",
            F.product(multiplier).over(desc_window.rowsBetween(*cumulative_frame)),
        )
        .filter(kind.isNull())
        .withColumn("adjusted_close", F.col("close") * F.col("factor"))
        .withColumn("change", adjusted_return)
        .select(
            *BAR_KEY,
            "close",
            "factor",
            "adjusted_close",
            snap_to_zero("change").alias("adjusted_return"),
        )
    )


def compute_adjusted_kpis(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the seven indicators on adjusted closes, so splits cause no false drawdowns or volatility spikes."""
    series = Series(price="adjusted_close", returns="adjusted_return")
    return with_indicators(
        adjusted_prices(closes, actions).drop("close", "factor"), series=series
    )


def resolve_ticker_renames(listings: DataFrame, bars: DataFrame) -> DataFrame:
    """Resolve each listed ticker to its current symbol, and count the distinct dates in their combined history.

    ``status`` is ``resolved`` if the successor chain ends at a listed ticker, ``unlisted`` if it
    ends at a ticker missing from ``listings``, and ``loop`` if it contains a cycle.
    """
    edges = listings.filter(F.isnotnull("successor")).select("ticker", "successor")
    chain_ends = resolve_link_chains(edges.toDF("source", "target"))

    def with_final_ticker(df: DataFrame) -> DataFrame:
        is_unchanged = F.isnull("source")
        return df.join(chain_ends, F.col("ticker") == F.col("source"), "left").select(
            *df.columns,
            F.when(is_unchanged, F.col("ticker"))
            .otherwise(F.col("target"))
            .alias("final_ticker"),
            F.when(is_unchanged, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
        )

    date_counts = (
        with_final_ticker(build_date_bitmaps(bars))
        .groupBy("final_ticker", "word")
        .agg(F.bit_count(F.bit_or("bits")).alias("dates"))
        .select("final_ticker", "dates", F.lit(False).alias("listed"))
    )
    symbol_stats = (
        date_counts.union(listings.select("ticker", F.lit(0), F.lit(True)))
        .groupBy("final_ticker")
        .agg(F.sum("dates").alias("history_dates"), F.max("listed").alias("listed"))
    )
    status = (
        F.when(F.isnull("final_ticker"), "loop")
        .when(F.col("listed"), "resolved")
        .otherwise("unlisted")
    )
    history_dates = F.when(F.isnotnull("final_ticker"), F.zeroifnull("history_dates"))
    resolved = with_final_ticker(listings.select("ticker"))
    return salted_join(resolved, symbol_stats, ["final_ticker"], "left").select(
        "ticker",
        status.alias("status"),
        "final_ticker",
        "hops",
        history_dates.alias("history_dates"),
    )
