"""Batch jobs that incrementally apply the vendor feed to stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.times import month_start
from barwright.locations import Location
from barwright.operators import feed as operators
from barwright.operators.bars import get_daily_bars, deduplicate_bars
from barwright.operators.indicators import get_indicator_names, with_indicators
from barwright.scaling.groups import deduplicate_by_key
from barwright.scaling.scratch import materialize, scratch_folder
from barwright.schemas import BAR_FEED_SCHEMA, BAR_KEY, BARS_SCHEMA, DOUBLE, schema
from barwright.session import run_concurrently
from barwright.sources.datasets import Dataset, KeyedDataset

KPIS_SCHEMA = schema(*BARS_SCHEMA, **dict.fromkeys(get_indicator_names(), DOUBLE))


class BarStore:
    """Stores the latest version of each bar and quarantines deliveries with null keys.

    Stored rows include the vendor's version, so merges are idempotent and batches can arrive out of order.
    """

    def __init__(self, root: Location):
        self.spark = root.spark
        self.bars = KeyedDataset(
            root / "bars",
            operators.VERSIONED_BARS_SCHEMA,
            BAR_KEY,
            operators.VERSION_ORDER,
        )
        self.quarantine = KeyedDataset(
            root / "quarantine", BAR_FEED_SCHEMA, ["delivery_id"]
        )

    def seed(self, bars: DataFrame) -> None:
        """Initialize the store from a raw layer."""
        self.bars.replace(operators.with_null_version_columns(deduplicate_bars(bars)))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert one batch of the feed."""
        run_concurrently(
            self.spark,
            lambda: self.bars.upsert(operators.get_keyed_deliveries(deliveries)),
            lambda: self.quarantine.upsert(
                operators.get_null_key_deliveries(deliveries)
            ),
        )


def split_into_monthly_batches(feed: DataFrame) -> list[DataFrame]:
    """Split a backlog into one batch per arrival month, oldest first.

    A single pass drops versions superseded within the same month and writes the rest partitioned
    by month, so no batch has to scan the whole feed.
    """
    month = month_start("received_at")
    unkeyed_id = F.when(F.isnull("ticker") | F.isnull("date"), F.col("delivery_id"))
    tagged = feed.select("*", month, unkeyed_id.alias("unkeyed_id"))
    deduplicated = deduplicate_by_key(
        tagged, [*BAR_KEY, "month_start", "unkeyed_id"], operators.VERSION_ORDER
    )
    staged = Dataset(scratch_folder(feed.sparkSession, "backlog")).replace(
        deduplicated, ["month_start"]
    )
    months = sorted(
        start for (start,) in staged.select("month_start").distinct().collect()
    )
    return [
        staged.filter(F.col("month_start") == start).select(*feed.columns)
        for start in months
    ]


class KpiStore:
    """Stores each bar's indicators and updates them as bars are added or corrected."""

    def __init__(self, root: Location):
        self.kpis = KeyedDataset(root / "kpis", KPIS_SCHEMA, BAR_KEY)

    def seed(self, bars: DataFrame) -> None:
        """Initialize the store from a raw layer."""
        self.kpis.replace(with_indicators(get_daily_bars(bars)))

    def apply(self, feed: DataFrame) -> DataFrame:
        """Upsert and return the rows added or affected by the feed's latest versions.

        The table does not track row versions. If batches can arrive out of order, merge them into a
        ``BarStore`` first and pass its rows.
        """
        return self.kpis.upsert(
            operators.recompute_affected_kpis(self.kpis.read(), feed)
        )


def reconcile(bars: DataFrame, feed: DataFrame, differences: Dataset) -> DataFrame:
    """Write the bars that differ between the raw layer and the feed, and return verdict counts per date."""
    comparison = materialize(operators.compare_with_feed(bars, feed))
    differences.replace(
        comparison.filter(F.col("verdict") == "differing").drop("verdict")
    )
    return operators.count_verdicts_by_date(comparison)
