"""Operators for the vendor feed, where each delivery is one version of a daily bar."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import finite_or_null, percent_change
from barwright.functions.series import DAILY
from barwright.functions.times import published_at
from barwright.operators.bars import ROWS_PER_TASK, deduplicate_bars
from barwright.operators.indicators import compute_trailing_indicators
from barwright.scaling.groups import (
    find_skewed_groups,
    deduplicate_by_key,
    repartition_by_row_count,
)
from barwright.scaling.joins import with_change_lower_bound
from barwright.scaling.ranking import MAX_WINDOW_ROWS, number_large_groups
from barwright.scaling.scratch import materialize_and_count
from barwright.schemas import (
    BAR_KEY,
    OHLCV_COLUMNS,
    BARS_SCHEMA,
    LONG,
    TIMESTAMP_NTZ,
    PRICE_COLUMNS,
    schema,
)

# Order versions by the vendor's event time, never by arrival time.
VERSION_ORDER = ("quoted_at", "delivery_id")

VERSIONED_BARS_SCHEMA = schema(*BARS_SCHEMA, delivery_id=LONG, quoted_at=TIMESTAMP_NTZ)


def get_keyed_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries with a non-null bar key, replacing non-finite prices with null."""
    return feed.dropna(subset=BAR_KEY).withColumns(
        {name: finite_or_null(name) for name in PRICE_COLUMNS}
    )


def get_null_key_deliveries(feed: DataFrame) -> DataFrame:
    """Return the distinct deliveries with a null ticker or date."""
    return feed.filter(F.isnull("ticker") | F.isnull("date")).distinct()


def get_priced_deliveries(feed: DataFrame) -> DataFrame:
    """Return deliveries with a non-null bar key and a finite close."""
    return get_keyed_deliveries(feed).filter(F.isnotnull("close"))


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each bar, without filling its nulls from older versions."""
    return deduplicate_by_key(
        get_keyed_deliveries(feed).select(*VERSIONED_BARS_SCHEMA.names),
        BAR_KEY,
        VERSION_ORDER,
    )


def with_null_version_columns(history: DataFrame) -> DataFrame:
    """Add null version columns to stored rows so that any delivery supersedes them."""
    return history.withColumns(
        {
            name: F.lit(None).cast(VERSIONED_BARS_SCHEMA[name].dataType)
            for name in VERSION_ORDER
        }
    )


def build_version_history(
    feed: DataFrame, window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each bar, with version numbers and validity intervals.

    Deliveries are normally ordered with a window. Skewed keys with more than ``window_rows``
    deliveries are handled separately with a distributed sort.
    """
    deliveries = (
        get_keyed_deliveries(feed)
        .filter(F.isnotnull("quoted_at"))
        .select(*VERSIONED_BARS_SCHEMA.names)
    )
    skewed_keys, skewed_key_count = materialize_and_count(
        find_skewed_groups(deliveries, BAR_KEY, window_rows)
    )
    if skewed_key_count:
        versions = _build_versions_with_window(
            deliveries.join(skewed_keys, BAR_KEY, "left_anti")
        ).unionByName(
            _build_versions_with_join(
                deliveries.join(skewed_keys, BAR_KEY, "left_semi")
            )
        )
    else:
        versions = _build_versions_with_window(deliveries)
    return versions.select(
        *BAR_KEY,
        F.col("position").cast("int").alias("version_no"),
        "delivery_id",
        *OHLCV_COLUMNS,
        F.col("quoted_at").alias("valid_from"),
        "valid_to",
    )


def _build_versions_with_window(deliveries: DataFrame) -> DataFrame:
    # A duplicate delivery sorts next to its original with the same values, so it creates no new version.
    version_window = Window.partitionBy(*BAR_KEY).orderBy(*VERSION_ORDER)
    values = F.struct(*OHLCV_COLUMNS)
    lagged = deliveries.withColumn("before", F.lag(values).over(version_window))
    return (
        lagged.filter(~values.eqNullSafe(F.col("before")))
        .drop("before")
        .withColumns(
            {
                "position": F.row_number().over(version_window),
                "valid_to": F.lead("quoted_at").over(version_window),
            }
        )
    )


def _build_versions_with_join(deliveries: DataFrame) -> DataFrame:
    values = F.struct(*OHLCV_COLUMNS)
    lagged = _with_offset_value(deliveries.distinct(), -1, values.alias("before"))
    changes = lagged.filter(~values.eqNullSafe(F.col("before"))).drop(
        "before", "position"
    )
    return _with_offset_value(changes, 1, F.col("quoted_at").alias("valid_to"))


def _with_offset_value(deliveries: DataFrame, offset: int, value: Column) -> DataFrame:
    """Emulate ``lag`` or ``lead`` with a self-join on row number, so no task has to hold a whole group."""
    numbered = number_large_groups(deliveries, BAR_KEY, VERSION_ORDER).drop(
        "group_rows"
    )
    shifted = numbered.select(
        *BAR_KEY, (F.col("position") - offset).alias("position"), value
    )
    return numbered.join(shifted, [*BAR_KEY, "position"], "left")


def find_restated_bars(feed: DataFrame) -> DataFrame:
    """Find bars that arrived too ``late`` for their refresh, or whose close was ``restated`` after it."""
    version = F.struct(*VERSION_ORDER, "close", "received_at")
    is_on_time = F.col("received_at") <= published_at("date")
    bars = (
        get_keyed_deliveries(feed)
        .groupBy(*BAR_KEY)
        .agg(
            F.max(F.when(is_on_time, version)).alias("known"),
            F.max(version).alias("final"),
        )
    )
    known_close = F.col("known.close")
    final_close = F.col("final.close")
    kind = F.when(F.isnull("known"), "late").when(
        ~known_close.eqNullSafe(final_close), "restated"
    )
    return bars.filter(kind.isNotNull()).select(
        *BAR_KEY,
        kind.alias("kind"),
        known_close.alias("known_close"),
        final_close.alias("final_close"),
        percent_change(final_close, known_close).alias("change_pct"),
        F.col("final.received_at").alias("final_received_at"),
    )


def compare_with_feed(bars: DataFrame, feed: DataFrame) -> DataFrame:
    """Reconcile bars with the feed, returning a ``verdict`` per key and both sides' values if ``differing``."""
    values = F.struct(*OHLCV_COLUMNS)
    stored = deduplicate_bars(bars).select(*BAR_KEY, values.alias("in_bars"))
    delivered = get_latest_versions(feed).select(*BAR_KEY, values.alias("in_feed"))
    stored_values = F.col("in_bars")
    feed_values = F.col("in_feed")
    verdict = (
        F.when(feed_values.isNull(), "only_in_bars")
        .when(stored_values.isNull(), "only_in_feed")
        .when(stored_values == feed_values, "matching")
        .otherwise("differing")
    )
    return stored.join(delivered, BAR_KEY, "full").select(
        *BAR_KEY,
        verdict.alias("verdict"),
        F.when(stored_values != feed_values, stored_values).alias("in_bars"),
        F.when(stored_values != feed_values, feed_values).alias("in_feed"),
    )


def count_verdicts_by_date(comparison: DataFrame) -> DataFrame:
    """Count the bars with each ``compare_with_feed`` verdict per date."""
    verdicts = ("matching", "differing", "only_in_bars", "only_in_feed")
    return comparison.groupBy("date").agg(
        *(
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in verdicts
        )
    )


def recompute_affected_kpis(kpis: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the indicator rows to upsert, starting at each ticker's first changed bar.

    All later rows are recomputed because a corrected peak can affect every subsequent drawdown.
    Replaying a feed that has already been applied returns no rows.
    """
    affected = with_change_lower_bound(
        kpis, get_keyed_deliveries(feed), "ticker", "date"
    ).filter(F.isnotnull("horizon"))
    # Rows before the lower bound are neither compared nor returned, so only their closes need to be shuffled.
    in_change_range = F.col("date") >= F.col("horizon")
    pruned = affected.withColumns(
        {
            name: F.when(in_change_range, F.col(name))
            for name in OHLCV_COLUMNS
            if name != "close"
        }
    )
    stored = pruned.select(*BARS_SCHEMA.names, F.lit(False).alias("delivered"))
    delivered = get_latest_versions(feed).select(
        *BARS_SCHEMA.names, F.lit(True).alias("delivered")
    )
    # Sort each delivered bar directly after the stored bar it replaces.
    merge_window = Window.partitionBy("ticker").orderBy("date", "delivered")
    bar = F.struct("date", *OHLCV_COLUMNS)
    merged = (
        repartition_by_row_count(
            stored.union(delivered),
            "ticker",
            stored.count() + feed.count(),
            ROWS_PER_TASK,
        )
        .withColumns(
            {
                "replaced": F.lead("date").over(merge_window).eqNullSafe(F.col("date")),
                "changed": F.col("delivered")
                & ~F.lag(bar).over(merge_window).eqNullSafe(bar),
            }
        )
        .filter("NOT replaced")
    )
    since_first_change = F.max("changed").over(DAILY.so_far)
    return compute_trailing_indicators(merged, since_first_change).drop(
        "delivered", "replaced", "changed"
    )
