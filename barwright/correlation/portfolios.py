"""Equal-weighted portfolio metrics for each universe. Cost is linear in the number of members."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.correlation.panel import Panel, pack_returns
from barwright.correlation.tiles import BLOCK_SIZE, Holdings
from barwright.functions.indicators import running_peak
from barwright.functions.numeric import (
    clamp,
    zero_padded_variance,
    percent_change,
    snap_to_zero,
)
from barwright.functions.series import Series
from barwright.operators.bars import filter_positive_closes
from barwright.operators.indicators import with_returns
from barwright.settings import TOLERANCE

START_VALUE = 100.0

_PORTFOLIO_SERIES = Series(
    key="universe_id", price="portfolio_value", returns="portfolio_return"
)


def portfolio_performance(
    closes: DataFrame, universes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute daily return, value and drawdown, rebalancing daily across members that have a return."""
    returns = with_returns(filter_positive_closes(closes)).filter(
        F.isnotnull("daily_return")
    )
    portfolio_returns = (
        _explode_returns(
            _repartition_by_block(
                Holdings(universes, pack_returns(returns), block_size)
            )
        )
        .groupBy("universe_id", F.date_from_unix_date("day").alias("date"))
        .agg(
            F.count("*").cast("int").alias("members"),
            F.avg("daily_return").alias("portfolio_return"),
        )
    )
    growth = F.product(1 + F.col("portfolio_return") / 100).over(
        _PORTFOLIO_SERIES.so_far
    )
    return (
        portfolio_returns.withColumn("portfolio_value", START_VALUE * growth)
        .withColumn(
            "peak", F.greatest(running_peak(_PORTFOLIO_SERIES), F.lit(START_VALUE))
        )
        .withColumns(
            {
                "portfolio_return": snap_to_zero("portfolio_return"),
                "drawdown": snap_to_zero(percent_change("portfolio_value", "peak")),
            }
        )
        .drop("peak")
    )


def portfolio_diversification(
    panel: Panel, universes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each universe's volatilities, diversification ratio and mean pairwise correlation."""
    portfolio_volatility = F.col("portfolio_volatility")
    raw_ratio = F.when(
        F.col("members") > 1, F.col("mean_volatility") / portfolio_volatility
    )
    ratio = F.when(portfolio_volatility >= TOLERANCE, F.greatest(raw_ratio, F.lit(1.0)))
    return (
        universes.select("universe_id")
        .distinct()
        .join(
            _compute_universe_risk(panel, universes, block_size), "universe_id", "left"
        )
        .select(
            "universe_id",
            F.zeroifnull("members").alias("members"),
            "mean_volatility",
            portfolio_volatility,
            ratio.alias("diversification_ratio"),
            clamp("mean_correlation", -1.0, 1.0).alias("mean_correlation"),
        )
    )


def _compute_universe_risk(
    panel: Panel, universes: DataFrame, block_size: int
) -> DataFrame:
    """Compute the volatilities and mean correlation of each universe that has a non-constant member.

    No pairwise join is needed: the variance of the sum of ``n`` unit-variance series is ``n`` plus
    the sum of the off-diagonal entries of their correlation matrix.
    """
    num_days = len(panel.calendar)
    sum_sq_deviations = F.col("square_sum") - F.pow("return_sum", 2) / num_days
    series = panel.moving().series.withColumn(
        "deviation", F.sqrt(sum_sq_deviations / (num_days - 1))
    )
    members = _repartition_by_block(
        Holdings(universes, series, block_size, extra_columns=["deviation"])
    )

    # Count per-member values only on the member's first exploded row, so one pass computes all sums.
    is_first_point = F.col("point_no") == 0
    daily_sums = (
        _explode_returns(members)
        .groupBy("universe_id", "day")
        .agg(
            F.count_if(is_first_point).alias("members"),
            F.sum(F.when(is_first_point, F.col("deviation"))).alias("deviations"),
            F.sum("daily_return").alias("plain"),
            F.sum(F.col("daily_return") / F.col("deviation")).alias("scaled"),
        )
    )
    member_count = F.sum("members")
    correlation_sum = zero_padded_variance("scaled", num_days) - member_count
    return daily_sums.groupBy("universe_id").agg(
        member_count.cast("int").alias("members"),
        (F.sum("deviations") / member_count).alias("mean_volatility"),
        (F.sqrt(zero_padded_variance("plain", num_days)) / member_count).alias(
            "portfolio_volatility"
        ),
        F.try_divide(correlation_sum, member_count * (member_count - 1)).alias(
            "mean_correlation"
        ),
    )


def _repartition_by_block(holdings: Holdings) -> DataFrame:
    """Co-locate each block's members before exploding, so daily sums aggregate within a partition."""
    keys = ["universe_id", "block"] if holdings.has_long_lists else ["universe_id"]
    return holdings.rows.repartition(*keys)


def _explode_returns(members: DataFrame) -> DataFrame:
    exploded = members.select("*", F.posexplode("days").alias("point_no", "day"))
    return exploded.withColumn("daily_return", F.get("returns", "point_no"))
