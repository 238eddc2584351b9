"""Streaming jobs that monitor the live feed: candles, price alerts and delivery lag.

The candle and lag jobs deduplicate deliveries no matter how late a duplicate arrives, so their state
stores retain every delivery ID on disk.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from barwright.functions.numeric import (
    finite_or_null,
    percent_change,
    round_for_comparison,
)
from barwright.functions.series import DAILY
from barwright.functions.times import floor_minutes, seconds_between
from barwright.locations import Location
from barwright.operators.bars import get_daily_closes, filter_positive_closes
from barwright.operators.feed import VERSION_ORDER, get_priced_deliveries
from barwright.scaling.joins import as_of_join
from barwright.schemas import BAR_KEY, DATE, DOUBLE, LONG, TIMESTAMP_NTZ, STRING, schema
from barwright.sources.datasets import Dataset, KeyedDataset, read_version
from barwright.streaming.job import StreamJob, foreach_batch_writer

_CANDLES_SCHEMA = schema(
    ticker=STRING,
    window_start=TIMESTAMP_NTZ,
    first_price=DOUBLE,
    high_price=DOUBLE,
    low_price=DOUBLE,
    last_price=DOUBLE,
    deliveries=LONG,
)
_LAG_SCHEMA = schema(
    hour_start=TIMESTAMP_NTZ,
    deliveries=LONG,
    repeats=LONG,
    unusable=LONG,
    late=LONG,
    mean_lag=DOUBLE,
    max_lag=DOUBLE,
)
_BASE_CLOSES_SCHEMA = schema(ticker=STRING, date=DATE, close=DOUBLE, next_date=DATE)
_PRICE_ALERTS_SCHEMA = schema(
    ticker=STRING,
    date=DATE,
    direction=STRING,
    delivery_id=LONG,
    received_at=TIMESTAMP_NTZ,
    close=DOUBLE,
    base_close=DOUBLE,
    move=DOUBLE,
)


def _upsert_writer(
    aggregated_stream: DataFrame, target: KeyedDataset
) -> DataStreamWriter:
    """Return a sink that upserts the aggregate rows updated by each micro-batch."""
    return foreach_batch_writer(aggregated_stream, target.upsert).outputMode("update")


class IntradayCandles(StreamJob):
    """Builds price candles from intraday updates to each daily bar, and revises them when updates arrive late."""

    def __init__(self, root: Location, trading_days: DataFrame, minutes: int = 15):
        super().__init__(root)
        self.trading_days = trading_days
        self.minutes = minutes
        self.candles = KeyedDataset(
            root / "candles", _CANDLES_SCHEMA, ["ticker", "window_start"]
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        # The calendar is safe to broadcast: it has one row per date regardless of feed size.
        session_quotes = (
            get_priced_deliveries(feed)
            .join(F.broadcast(self.trading_days), "date")
            .filter("quoted_at >= opens_at AND quoted_at < closes_at")
            .select("ticker", "close", *VERSION_ORDER)
            .dropDuplicates(["delivery_id"])
        )
        window_start = floor_minutes("quoted_at", self.minutes).alias("window_start")
        candles = session_quotes.groupBy("ticker", window_start).agg(
            F.min_by("close", F.struct(*VERSION_ORDER)).alias("first_price"),
            F.max("close").alias("high_price"),
            F.min("close").alias("low_price"),
            F.max_by("close", F.struct(*VERSION_ORDER)).alias("last_price"),
            F.count("*").alias("deliveries"),
        )
        return _upsert_writer(candles, self.candles)

    def result(self) -> DataFrame:
        return self.candles.read()


class FeedLag(StreamJob):
    """Reports lag and counts of distinct, duplicate, unusable and late deliveries per arrival hour."""

    def __init__(self, root: Location, late_seconds: float = 600):
        super().__init__(root)
        self.late_seconds = late_seconds
        self.hours = KeyedDataset(root / "hours", _LAG_SCHEMA, ["hour_start"])

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        is_incomplete = F.isnull("ticker") | F.isnull("date") | F.isnull("quoted_at")
        deliveries = feed.select(
            "delivery_id",
            floor_minutes("received_at", 60).alias("hour_start"),
            (is_incomplete | finite_or_null("close").isNull()).alias("unusable"),
            seconds_between("quoted_at", "received_at").alias("lag"),
        )
        # Union the deduplicated rows with a null-ID copy of every row to get both distinct and total counts.
        combined = deliveries.dropDuplicates(["delivery_id"]).unionByName(
            deliveries.select("hour_start"), allowMissingColumns=True
        )
        hourly_stats = combined.groupBy("hour_start").agg(
            F.count("delivery_id").alias("deliveries"),
            (F.count_if(F.isnull("delivery_id")) - F.count("delivery_id")).alias(
                "repeats"
            ),
            F.count_if("unusable").alias("unusable"),
            F.count_if(F.col("lag") > self.late_seconds).alias("late"),
            F.avg("lag").alias("mean_lag"),
            F.max("lag").alias("max_lag"),
        )
        return _upsert_writer(hourly_stats, self.hours)

    def result(self) -> DataFrame:
        return self.hours.read()


class PriceAlerts(StreamJob):
    """Alerts once per ticker, day and direction when a price moves at least ``percent`` from the prior stored close.

    The alert records the earliest qualifying delivery by arrival time. Corrections do not retract alerts.
    """

    def __init__(self, root: Location, bars: DataFrame, percent: float = 5):
        super().__init__(root)
        self.bars = bars
        self.percent = percent
        self.base_closes = Dataset(
            root / "base_closes", _BASE_CLOSES_SCHEMA, bucketed=True
        )
        self.last_closes = Dataset(
            root / "last_closes", _BASE_CLOSES_SCHEMA, bucketed=True
        )
        self.alerts = KeyedDataset(
            root / "alerts",
            _PRICE_ALERTS_SCHEMA,
            [*BAR_KEY, "direction"],
            precedence=["received_at", "delivery_id"],
            pick=F.min_by,
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        if not self.last_closes.exists():
            closes = filter_positive_closes(get_daily_closes(self.bars))
            stored_closes = self.base_closes.replace(
                closes.withColumn("next_date", DAILY.following("date"))
            )
            self.last_closes.replace(stored_closes.filter(F.isnull("next_date")))
        prices = get_priced_deliveries(feed).select(
            *BAR_KEY, "delivery_id", "received_at", "close"
        )
        return foreach_batch_writer(
            prices, lambda batch: self.alerts.upsert(self._moves(batch))
        )

    def _moves(self, prices: DataFrame) -> DataFrame:
        """Return the prices whose change from the prior close reaches the threshold.

        Live prices are compared with the ticker's latest close. Older closes are read only for late data.
        """
        min_dates = prices.groupBy("ticker").agg(F.min("date").alias("oldest"))
        latest_closes = read_version(
            self.last_closes.current(), _BASE_CLOSES_SCHEMA, prices
        ).join(min_dates, "ticker")
        late_tickers = latest_closes.filter("oldest <= date").select("ticker", "oldest")
        # A close superseded before the ticker's earliest price date can never match in the as-of join.
        older_closes = read_version(
            self.base_closes.current(), _BASE_CLOSES_SCHEMA, late_tickers
        ).join(late_tickers, "ticker")
        closes = latest_closes.unionByName(older_closes.filter("next_date >= oldest"))
        change_pct = round_for_comparison("move")
        direction = F.when(change_pct >= self.percent, "up").when(
            change_pct <= -self.percent, "down"
        )
        return (
            as_of_join(prices, closes, "ticker", "date", F.date_sub("date", 1))
            .withColumn("base_close", F.col("known.close"))
            .withColumn("move", percent_change("close", "base_close"))
            .withColumn("direction", direction)
            .filter(F.isnotnull("direction"))
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
