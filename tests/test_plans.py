"""Tests for physical plans: minimal shuffles, pruned scans, and no Python UDFs where built-ins suffice."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.bars import prepare_time_series, get_daily_bars
from barwright.operators.feed import recompute_affected_kpis
from barwright.operators.indicators import with_indicators
from barwright.operators.quality import stale_price_runs
from barwright.plans.feed import KpiStore
from barwright.plans.refresh import extract, refresh
from barwright.queries.defaults import AS_OF
from barwright.queries.listing import discover_queries
from barwright.schemas import LONG, schema
from barwright.session import default_settings
from barwright.sources.datasets import KeyedDataset
from barwright.sources.tables import read_table
from barwright.sources.vendor_files import deduplicate_lines, parse_tracked_files
from tests.builders import at, day, make_delivery, collect_sorted_rows, series, table
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df: DataFrame) -> str:
        with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
            df.select("*").explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_all_indicators_share_one_shuffle_and_one_sort(spark, sample_dir, plan_of):
    plan = plan_of(
        with_indicators(get_daily_bars(read_table(spark, sample_dir, "bars")))
    )
    assert (count_shuffles(plan), plan.count("- Sort ")) == (1, 1)
    assert not re.search("Python|Arrow", plan)


def test_only_skewed_tickers_are_pre_aggregated_before_shuffle(
    spark, sample_dir, plan_of
):
    bars = read_table(spark, sample_dir, "bars")
    time_series = prepare_time_series(bars, series_rows=400)
    downstream_plan, upstream_plan = plan_of(time_series).split("partial_max")
    assert "Union" in downstream_plan and count_shuffles(upstream_plan) == 0
    assert_same_rows(time_series, prepare_time_series(bars))


@pytest.mark.parametrize(
    "name",
    [
        "calendar_gaps",
        "crossover_backtest",
        "drawdown_episodes",
        "exponential_averages",
        "fill_calendar",
        "latest_snapshot",
        "ma_crossovers",
        "performance_summary",
        "period_bars",
        "restated_since_refresh",
        "rsi_episodes",
        "stale_price_runs",
        "value_at_risk",
        "weekly_kpis",
        "wilder_rsi",
    ],
)
def test_query_needs_one_shuffle(spark, sample_dir, plan_of, name):
    assert count_shuffles(plan_of(discover_queries()[name](spark, sample_dir))) == 1


def test_stale_runs_are_detected_without_aggregation(spark, plan_of):
    closes = series(
        ACME=[1, 1, 2, 2, 2, None, None, None, 2, 2, 2, 2], BOLT=[2, 2, 2, 3]
    )
    runs = stale_price_runs(get_daily_bars(table(spark, "bars", closes)), min_rows=3)
    assert "Aggregate" not in plan_of(runs)
    assert collect_sorted_rows(runs) == [
        ("ACME", day(2), day(4), 3, 2, False),
        ("ACME", day(8), day(11), 4, 2, True),
        ("BOLT", day(0), day(2), 3, 2, False),
    ]


def test_price_trend_pushes_down_ticker_filter_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(discover_queries()["price_trend"](spark, sample_dir))
    assert "EqualTo(ticker,QZVORA)" in plan
    assert "struct<date:date,close:double,volume:bigint,ticker:string>" in plan
    assert "stddev" not in plan


@pytest.mark.parametrize(
    "name", ["daily_top_movers", "screen_sector_leaders", "closest_peers"]
)
def test_top_n_queries_apply_partial_limit_before_shuffle(
    spark, sample_dir, plan_of, name
):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(discover_queries()[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name", ["answer_page_requests", "adjusted_prices", "ranked_correlations"]
)
def test_query_avoids_cartesian_and_broadcast_joins(spark, sample_dir, plan_of, name):
    assert not re.search(
        "Cartesian|Broadcast", plan_of(discover_queries()[name](spark, sample_dir))
    )


def test_small_universes_filter_scan_and_series_are_never_broadcast(
    spark, sample_dir, capsys
):
    discover_queries()["correlations_common_dates"](spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("Broadcast") > plan.index("REPARTITION") > plan.index("collect_list")
    )


def test_extract_parses_tracked_files_once(spark, sample_dir, lake, plan_of):
    files, universes = (
        read_table(spark, sample_dir, name) for name in ("vendor_files", "universes")
    )
    plan = plan_of(deduplicate_lines(parse_tracked_files(files, universes), AS_OF))
    assert plan.count("content:string") == 1 and plan.index("LeftSemi") > plan.rindex(
        "Generate"
    )

    read_count = spark.sparkContext.accumulator(0)
    instrumented = files.withColumn(
        "content",
        F.arrow_udf(lambda batch: read_count.add(len(batch)) or batch, "string")(
            "content"
        ),
    )
    extract(instrumented, universes, lake, AS_OF)
    assert 0 < read_count.value <= files.count()


def test_refresh_skips_group_size_check_for_validated_layer(
    spark, odd_dir, lake, monkeypatch
):
    monkeypatch.delattr("barwright.operators.bars.measure_groups")
    assert refresh(
        *(read_table(spark, odd_dir, name) for name in ("vendor_files", "universes")),
        lake,
        AS_OF,
    )


def test_read_aggregates_only_upserted_keys(spark, folder, capsys):
    dataset = KeyedDataset(folder, schema(key=LONG, version=LONG), ["key"], ["version"])
    dataset.replace(spark.range(1_000).selectExpr("id AS key", "1L AS version"))
    dataset.upsert(spark.range(3).selectExpr("id AS key", "id AS version"))
    dataset.read().explain()
    merge_branch, passthrough_branch = re.split(
        r"\n   \+- (?=.*LeftAnti)", capsys.readouterr().out
    )
    assert "LeftSemi" in merge_branch and not re.search(
        r"Aggregate|\bExchange", passthrough_branch
    )


def test_feed_update_avoids_shuffle_join_on_earlier_rows(spark, folder, plan_of):
    store = KpiStore(folder)
    store.seed(table(spark, "bars", series(ACME=[1, 2, 3, 4], BOLT=[5, 6])))
    feed = table(
        spark, "bar_feed", [make_delivery(1, "ACME", day(2), 9, at(day(5), 9))]
    )
    assert "SortMergeJoin" not in plan_of(
        recompute_affected_kpis(store.kpis.read(), feed)
    )

    store.apply(feed)
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan_nodes = re.findall(
            r"BroadcastHashJoin|\bExchange|-full", plan_of(store.kpis.read())
        )
    assert {
        parent for parent, node in zip(plan_nodes, plan_nodes[1:]) if node == "-full"
    } == {"BroadcastHashJoin"}
    recomputed = with_indicators(
        get_daily_bars(table(spark, "bars", series(ACME=[1, 2, 9, 4], BOLT=[5, 6])))
    )
    assert_same_rows(store.kpis.read(), recomputed)
