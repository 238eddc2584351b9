"""Cross-sectional analytics over the whole market.

A date, month or sector covers a large share of all tickers, so no operator here sends a whole group
to a single task: limits are applied before the shuffle, and ranks and medians are distributed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import percent_change, round_for_comparison
from barwright.functions.times import month_start
from barwright.operators.bars import get_daily_closes, filter_positive_closes
from barwright.operators.indicators import compute_latest_indicators, with_sharpe_ratio
from barwright.operators.signals import with_rsi_zone
from barwright.scaling.groups import top_n_per_group
from barwright.scaling.ranking import (
    count_smaller_values,
    compute_exact_medians,
    with_row_number,
)
from barwright.scaling.scratch import materialize
from barwright.schemas import BAR_KEY

# The listing columns to group by at each grain of the sector report.
GRAINS = {
    "exchange_sector": ("exchange", "sector"),
    "exchange": ("exchange",),
    "sector": ("sector",),
    "market": (),
}


def with_listing(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``company``, ``exchange`` and ``sector``; a missing exchange or sector defaults to ``unknown``."""
    details = listings.select("ticker", "company", "exchange", "sector")
    return df.join(details, "ticker", "left").fillna("unknown", ["exchange", "sector"])


def find_sector_leaders(
    bars: DataFrame, listings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` tickers per sector by Sharpe ratio on the latest market date."""
    is_latest_date = F.col("date") == bars.agg(F.max("date")).scalar()
    candidates = (
        compute_latest_indicators(get_daily_closes(bars))
        .filter(is_latest_date)
        .dropna(subset="sharpe_ratio")
    )
    order_by = [round_for_comparison("sharpe_ratio").desc(), "ticker"]
    return top_n_per_group(
        with_listing(candidates, listings), ["sector"], order_by, top_n
    ).select(
        "sector",
        "position",
        "ticker",
        "company",
        "close",
        "volatility_30d",
        "sharpe_ratio",
    )


def find_top_movers(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and ``top_n`` losers for each date."""
    daily_return = F.col("daily_return")
    movers = returns.filter(daily_return != 0).withColumn(
        "side", F.when(daily_return > 0, "gainer").otherwise("loser")
    )
    order_by = [round_for_comparison(F.abs(daily_return)).desc(), "ticker"]
    return top_n_per_group(movers, ["date", "side"], order_by, top_n).select(
        "date", "side", "position", "ticker", "close", "daily_return"
    )


def compute_sharpe_percentiles(closes: DataFrame, num_buckets: int = 200) -> DataFrame:
    """For each ticker and date, compute the percentage of other tickers with a lower Sharpe ratio.

    ``num_buckets`` only controls the parallelism within a date.
    """
    ratios = with_sharpe_ratio(closes).select(*BAR_KEY, "sharpe_ratio").dropna()
    rounded_sharpe = round_for_comparison("sharpe_ratio")
    bucket = F.floor(F.tanh(rounded_sharpe) * (num_buckets / 2))
    percentile = F.try_divide(100 * F.col("smaller"), F.col("group_rows") - 1)
    return count_smaller_values(ratios, ["date"], rounded_sharpe, bucket).select(
        *ratios.columns,
        F.col("group_rows").alias("peers"),
        F.zeroifnull(percentile).alias("percentile")
    )


def market_breadth(closes: DataFrame) -> DataFrame:
    """Count tickers by price direction and RSI zone per date, and add the advance-decline line."""
    daily_return = F.col("daily_return")
    zone = F.col("rsi_zone")
    daily_counts = (
        with_rsi_zone(closes)
        .groupBy("date")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(daily_return > 0).alias("advancers"),
            F.count_if(daily_return < 0).alias("decliners"),
            F.count_if(daily_return == 0).alias("unchanged"),
            F.count_if(zone == "overbought").alias("overbought"),
            F.count_if(zone == "oversold").alias("oversold"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per date.
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        Window.orderBy("date")
    )
    return daily_counts.withColumn("advance_decline_line", advance_decline_line)


def compute_sector_rollup(returns: DataFrame, listings: DataFrame) -> DataFrame:
    """Aggregate monthly trading activity and returns at each of the ``GRAINS``; ``all`` marks a subtotal."""
    base_keys = ["month_start", "exchange", "sector"]
    enriched = materialize(
        with_listing(returns, listings).select(
            month_start("date"),
            "exchange",
            "sector",
            "ticker",
            (F.col("close") * F.col("volume")).alias("traded_value"),
            "daily_return",
        )
    )
    # Each ticker has one exchange and one sector, so pre-aggregating by ticker and month avoids a distinct count.
    ticker_months = enriched.groupBy(*base_keys, "ticker").agg(
        F.count("*").alias("bar_count"),
        F.sum("traded_value").alias("traded_value"),
        F.sum("daily_return").alias("return_sum"),
        F.count("daily_return").alias("return_count"),
    )
    group_keys = ["month_start", "grain", "exchange", "sector"]
    totals = (
        _expand_to_grains(ticker_months)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("tickers"),
            F.sum("bar_count").alias("bar_count"),
            F.sum("traded_value").alias("traded_value"),
            F.try_divide(F.sum("return_sum"), F.sum("return_count")).alias(
                "mean_return"
            ),
        )
    )
    medians = compute_exact_medians(
        _expand_to_grains(enriched), group_keys, "daily_return", "median_return"
    )
    return totals.join(medians, group_keys, "left")


def _expand_to_grains(df: DataFrame) -> DataFrame:
    expanded = df.withColumn("grain", F.explode(F.lit(list(GRAINS))))
    for name in ("exchange", "sector"):
        is_group_key = F.col("grain").isin(
            [grain for grain, columns in GRAINS.items() if name in columns]
        )
        expanded = expanded.withColumn(
            name, F.when(is_group_key, F.col(name)).otherwise("all")
        )
    return expanded


def momentum_quintiles(closes: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Rank tickers into quintiles by trailing return and compute each quintile's mean next-month return."""
    month_ends = (
        filter_positive_closes(closes)
        .groupBy("ticker", month_start("date"))
        .agg(F.max_by("close", "date").alias("close"))
        .withColumn("month_no", F.year("month_start") * 12 + F.month("month_start"))
    )
    month_window = Window.partitionBy("ticker").orderBy("month_no")
    entry_close, start_close = (
        F.max("close").over(month_window.rangeBetween(-n, -n))
        for n in (1, lookback_months + 1)
    )
    candidates = (
        month_ends.withColumns({"entry": entry_close, "start": start_close})
        .select(
            "month_start",
            "ticker",
            percent_change("entry", "start").alias("momentum"),
            percent_change("close", "entry").alias("outcome"),
        )
        .dropna()
    )
    ranked = with_row_number(
        candidates, ["month_start"], [round_for_comparison("momentum"), "ticker"]
    )
    quintile = F.expr("int(1 + 5 * (position - 1) DIV group_rows)").alias("quintile")
    return ranked.groupBy("month_start", quintile).agg(
        F.count("*").alias("tickers"),
        F.avg("momentum").alias("mean_momentum"),
        F.avg("outcome").alias("mean_outcome"),
    )
