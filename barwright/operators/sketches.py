"""Approximate aggregations using mergeable sketches, which shuffle a fixed number of bytes per group and task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.times import month_start, explode_periods
from barwright.schemas import BAR_KEY


def estimate_return_quantiles(
    returns: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate daily return percentiles per month, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "daily_return", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        returns.filter(F.isnotnull("daily_return"))
        .groupBy(month_start("date"))
        .agg(F.count("*").alias("return_count"), estimates.alias("estimates"))
        .select(
            "*", F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
        )
        .select(
            "month_start",
            F.col("key").alias("pct"),
            "return_count",
            F.col("value").alias("estimate"),
        )
    )


def estimate_feed_coverage(feed: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct tickers and bars received per day, week and month, with about 0.8% standard error.

    HyperLogLog sketches are built once per day, then merged for weeks and months.
    """
    key_hashes = {
        "tickers": F.xxhash64("ticker"),
        "distinct_bars": F.xxhash64(*BAR_KEY),
    }
    daily_sketches = (
        feed.dropna(subset=BAR_KEY)
        .groupBy(F.col("received_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(key_hash, precision_bits).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
    )
    return (
        daily_sketches.select("*", explode_periods("day", "day", "week", "month"))
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in key_hashes
            ),
        )
    )


def estimate_frequent_tickers(feed: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return, per month, every ticker with at least ``min_share`` of the feed's rows, and none below half that.

    A frequent-items sketch with ``m`` slots has an error of at most ``3.5 / m`` of the rows. It is sized
    for an error of ``min_share / 8``, and the filter threshold is midway between the two bounds.
    """
    top_k = F.call_function(
        "approx_top_k",
        F.col("ticker"),
        F.lit(int(2 / min_share)),
        F.lit(int(28 / min_share)),
    )
    return (
        feed.filter(F.isnotnull("ticker"))
        .groupBy(month_start("received_at"))
        .agg(F.count("*").alias("month_rows"), top_k.alias("frequent"))
        .select("*", F.inline("frequent").alias("ticker", "estimated_rows"))
        .filter(F.col("estimated_rows") >= F.col("month_rows") * (0.75 * min_share))
        .select("month_start", "ticker", "month_rows", "estimated_rows")
    )
