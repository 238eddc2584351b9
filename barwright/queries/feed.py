"""Queries on the vendor's feed of new and corrected bars."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators.feed import find_restated_bars, build_version_history
from barwright.plans.feed import (
    BarStore,
    KpiStore,
    split_into_monthly_batches,
    reconcile,
)
from barwright.queries import sql
from barwright.scaling.scratch import scratch_folder
from barwright.session import run_concurrently
from barwright.sources.datasets import Dataset
from barwright.sources.tables import read_table

UPSERT_FEED_BARS_SQL = f"WITH {sql.MERGED_BARS_CTE} SELECT * FROM kept"


def upsert_feed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored bars in monthly batches, then replay the first batch.

    The replay simulates a duplicate delivery by a scheduler. The merge is idempotent, so nothing changes.
    """
    store = BarStore(scratch_folder(spark, "bars"))
    _, batches = run_concurrently(
        spark,
        lambda: store.seed(read_table(spark, data_dir, "bars")),
        lambda: split_into_monthly_batches(read_table(spark, data_dir, "bar_feed")),
    )
    for batch in batches + batches[:1]:
        store.merge(batch)
    return store.bars.read().drop("quoted_at")


UPDATE_KPIS_FROM_FEED_SQL = (
    f"WITH {sql.MERGED_BARS_CTE}, {sql.KPIS_CTE} SELECT * FROM kpis"
)


def update_kpis_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the KPI table from the bars, incrementally update rows affected by the feed, and return the table."""
    store = KpiStore(scratch_folder(spark, "kpis"))
    store.seed(read_table(spark, data_dir, "bars"))
    store.apply(read_table(spark, data_dir, "bar_feed"))
    return store.kpis.read()


BAR_VERSION_HISTORY_SQL = f"""
WITH {sql.DELIVERIES_CTE},
starts AS (
    SELECT * FROM (SELECT *, (open, high, low, close, volume) AS bar FROM deliveries)
    WHERE quoted_at IS NOT NULL
    QUALIFY bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY ticker, date ORDER BY quoted_at, delivery_id)
)
SELECT ticker, date, row_number() OVER w::INT AS version_no, delivery_id, open, high, low, close,
       volume, quoted_at AS valid_from, lead(quoted_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY ticker, date ORDER BY quoted_at, delivery_id)
"""


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 audit table of all bar changes."""
    history = Dataset(scratch_folder(spark, "versions"))
    return history.replace(
        build_version_history(read_table(spark, data_dir, "bar_feed"))
    )


RESTATED_SINCE_REFRESH_SQL = f"""
WITH {sql.LATEST_VERSIONS_CTE},
known AS (
    SELECT * FROM deliveries WHERE received_at <= date + INTERVAL 32 HOURS
    QUALIFY row_number() OVER (PARTITION BY ticker, date {sql.LATEST_VERSION_ORDER}) = 1
)
SELECT ticker, date, CASE WHEN k.delivery_id IS NULL THEN 'late' ELSE 'restated' END AS kind,
       k.close AS known_close, l.close AS final_close,
       (l.close - k.close) / nullif(k.close, 0) * 100 AS change_pct, l.received_at AS final_received_at
FROM latest l LEFT JOIN known k USING (ticker, date)
WHERE k.delivery_id IS NULL OR k.close IS DISTINCT FROM l.close
"""


def restated_since_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that arrived, or had their close restated, after the next morning's refresh."""
    return find_restated_bars(read_table(spark, data_dir, "bar_feed"))


RECONCILE_FEED_WITH_BARS_SQL = f"""
WITH {sql.DEDUPED_BARS_CTE}, {sql.LATEST_VERSIONS_CTE},
sides AS (
    SELECT date, k.ticker IS NOT NULL AS stored, l.ticker IS NOT NULL AS delivered,
           (k.open, k.high, k.low, k.close, k.volume)
               IS NOT DISTINCT FROM (l.open, l.high, l.low, l.close, l.volume) AS alike
    FROM kept k FULL JOIN latest l USING (ticker, date)
)
SELECT date, count(*) FILTER (stored AND delivered AND alike) AS matching,
       count(*) FILTER (stored AND delivered AND NOT alike) AS differing,
       count(*) FILTER (NOT delivered) AS only_in_bars, count(*) FILTER (NOT stored) AS only_in_feed
FROM sides GROUP BY date
"""


def reconcile_feed_with_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw bars with the latest feed versions, counting matching, differing and missing rows per date."""
    bars, feed = (read_table(spark, data_dir, name) for name in ("bars", "bar_feed"))
    return reconcile(bars, feed, Dataset(scratch_folder(spark, "differences")))
