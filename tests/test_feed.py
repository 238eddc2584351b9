"""Tests for applying the vendor feed in batches."""

from pyspark.sql import functions as F

from barwright.operators.feed import build_version_history
from barwright.plans.feed import (
    BarStore,
    KpiStore,
    split_into_monthly_batches,
    reconcile,
)
from barwright.queries.feed import UPSERT_FEED_BARS_SQL
from barwright.sources.datasets import Dataset
from barwright.sources.tables import read_table
from tests.builders import at, day, make_delivery, collect_sorted_rows, series, table
from tests.comparison import assert_same_rows, run_sql


def test_merge_is_order_independent_and_idempotent(spark, odd_dir, folder):
    store = BarStore(folder)
    store.seed(read_table(spark, odd_dir, "bars"))
    batches = split_into_monthly_batches(read_table(spark, odd_dir, "bar_feed"))
    assert len(batches) == 3
    for batch in [*reversed(batches), batches[1]]:
        store.merge(batch)
    assert_same_rows(
        store.bars.read().drop("quoted_at"), run_sql(UPSERT_FEED_BARS_SQL, odd_dir)
    )
    null_key_rows = run_sql(
        "SELECT DISTINCT * FROM bar_feed WHERE ticker IS NULL OR date IS NULL", odd_dir
    )
    assert_same_rows(store.quarantine.read(), null_key_rows)


def test_peak_correction_updates_all_later_rows_idempotently(spark, folder):
    store = KpiStore(folder)
    store.seed(
        table(
            spark,
            "bars",
            series(ACME=[50, 50, 200, *[50] * 60], BOLT=[1, 2, 3], CALM=[1, 2]),
        )
    )
    now = at(day(70), 9)
    corrections = [
        make_delivery(1, "ACME", day(2), 100, now),
        make_delivery(2, "BOLT", day(1), 2, now),
    ]
    feed = table(spark, "bar_feed", corrections)

    assert collect_sorted_rows(store.apply(feed), "ticker", "date") == [
        ("ACME", day(i)) for i in range(2, 63)
    ]
    assert (
        store.kpis.read().filter(F.col("date") == day(62)).first().max_drawdown == -50
    )
    assert store.apply(feed).isEmpty()
    assert store.kpis.read().count() == 68


def test_version_history_for_hot_key_matches_window_result(spark, odd_dir):
    feed = read_table(spark, odd_dir, "bar_feed")
    assert_same_rows(
        build_version_history(feed, window_rows=6), build_version_history(feed)
    )


def test_reverting_to_earlier_values_creates_new_version(spark):
    polls = [
        (1, 10, 15),
        (2, 10, 16),
        (3, float("nan"), 17),
        (4, None, 17),
        (5, 10, 17),
    ]
    deliveries = [
        make_delivery(i, "ACME", day(0), close, at(day(0), hour))
        for i, close, hour in polls
    ]
    feed = table(spark, "bar_feed", deliveries)
    assert collect_sorted_rows(
        build_version_history(feed), "version_no", "delivery_id", "close", "valid_to"
    ) == [
        (1, 1, 10, at(day(0), 17)),
        (2, 3, None, at(day(0), 17)),
        (3, 5, 10, None),
    ]


def test_reconcile_stores_both_sides_of_mismatch(spark, folder):
    deliveries = [make_delivery(i, "ACME", day(i), 2, at(day(9), 9)) for i in (1, 2, 3)]
    differences = Dataset(folder)
    reconcile(
        table(spark, "bars", series(ACME=[1, 2, 3])),
        table(spark, "bar_feed", deliveries),
        differences,
    )
    assert collect_sorted_rows(
        differences.read(), "date", "in_bars.high", "in_feed.low"
    ) == [(day(2), 3, 2)]
