"""Tests for serving directly from lake files, reclaiming superseded files, and point-in-time snapshots."""

from pathlib import Path

import pytest

from barwright.cli import main
from barwright.correlation.views import wide_correlation_matrix
from barwright.plans import refresh as job
from barwright.plans.lake import Lake
from barwright.plans.published import PublishedLake
from barwright.plans.snapshots import SnapshotTable, build_snapshots_as_of
from barwright.sources.datasets import MissingDataset
from barwright.sources.tables import build_universe
from tests.builders import (
    make_bar,
    day,
    lists,
    collect_sorted_rows,
    series,
    table,
    make_vendor_file,
)
from tests.counters import count_rows_read


def publish(lake, **closes):
    bars = table(lake.spark, "bars", series(**closes))
    job.refresh_from_raw(
        bars, table(lake.spark, "universes", lists(["ACME", "acme", "GONE"])), lake
    )


@pytest.fixture(scope="module")
def root(spark):
    """Return the root of a published lake whose database has been dropped from the catalog."""
    lake = Lake.scratch(spark)
    publish(lake, ACME=[1, 2, 1], acme=[2, 4, 2], **{f"T{i}": [1] for i in range(40)})
    spark.sql(f"DROP DATABASE {lake.database} CASCADE")
    return lake.root


def test_ticker_history_reads_one_bucket_without_catalog(root):
    published_lake = PublishedLake(root)
    history = published_lake.ticker_history("ACME")
    assert [(row.position, row.close) for row in history.collect()] == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert (
        len(history.inputFiles()),
        len(published_lake.table("kpis").inputFiles()),
    ) == (1, 8)
    assert published_lake.ticker_history("NOBODY").isEmpty()


def test_catalog_table_uses_bucket_pruning(lake, capsys):
    publish(lake, ACME=[1, 2])
    lake.table("kpis").filter("ticker = 'ACME'").groupBy("ticker").count().explain(
        "formatted"
    )
    assert "SelectedBucketsCount: 1 out of 8" in capsys.readouterr().out


def test_cli_serves_heatmap_without_modifying_lake(spark, root, tmp_path):
    lake_dir = Path(root.path.removeprefix("file:"))
    paths_before = sorted(lake_dir.rglob("*"))
    assert (
        main(["heatmap", "1", "--lake", root.path, "--save", str(tmp_path / "heatmap")])
        == 0
    )
    assert main(["history", "ACME", "--lake", root.path]) == 0
    heatmap = spark.read.parquet(str(tmp_path / "heatmap"))
    assert heatmap.columns == ["ticker", "ACME", "acme_2", "GONE"]
    assert collect_sorted_rows(heatmap)[:2] == [
        ("ACME", 1, pytest.approx(1), None),
        ("GONE", None, None, 1),
    ]
    assert paths_before and sorted(lake_dir.rglob("*")) == paths_before


def test_wide_correlation_matrix_supports_large_universes(spark):
    tickers = [f"T{i}" for i in range(2_001)]
    pairs = (
        spark.range(2_001**2)
        .selectExpr("id div 2001 AS first", "id % 2001 AS second")
        .filter("first < second")
    )
    correlations = pairs.selectExpr(
        "0L", "'T' || first", "'T' || second", "(second - first) / 4000"
    )
    column_names = "universe_id", "ticker1", "ticker2", "correlation"
    matrix = wide_correlation_matrix(
        correlations.toDF(*column_names), build_universe(spark, tickers), 0
    )
    assert matrix.columns == ["ticker", *tickers]
    assert matrix.filter("ticker = 'T2000'").first()[1:] == (
        *((2_000 - i) / 4_000 for i in range(2_000)),
        1,
    )


def test_only_completed_refresh_is_served(spark, lake):
    bars = table(spark, "bars", series(BOLT=[1]))
    other_universe = build_universe(spark, ["BOLT"])
    job.transform(bars, other_universe, lake)
    with pytest.raises(MissingDataset, match="nothing is published"):
        PublishedLake(lake.root)
    publish(lake, ACME=[1, 2])
    job.transform(bars, other_universe, lake)
    lake.reclaim()
    dashboards = PublishedLake(lake.root).dashboards()
    assert collect_sorted_rows(dashboards, "row_no", "ticker", "history_rows") == [
        (1, "ACME", 2),
        (2, "acme", 0),
        (3, "GONE", 0),
    ]


def test_reclaim_deletes_only_superseded_files_from_current_run(lake):
    publish(Lake(lake.root, lake.database), ACME=[1])
    previous_run_version = lake.kpis.current()
    publish(lake, ACME=[1, 2])
    unmanaged_file = lake.kpis.current() / "_note"
    unmanaged_file.create_text("left here by somebody else")
    publish(lake, ACME=[1, 2, 3])

    reclaimed = lake.reclaim()
    assert reclaimed.files > 0 and reclaimed.bytes > 0 and lake.reclaim() == (0, 0)
    v1, v2, _ = lake.kpis.versions()
    assert (
        v1 == previous_run_version
        and v2.children() == [unmanaged_file]
        and len(lake.correlations.versions()) == 2
    )
    assert lake.table("kpis").count() == lake.table("correlations").count() == 3


def write_all_tables(lake, bars):
    df = table(lake.spark, "bars", bars)
    lake.raw.replace(df)
    lake.kpis.replace(df)
    lake.correlations.replace(df.select("ticker"), attachments={"lists": df})


def test_usage_is_measured_without_full_scan(spark, lake):
    write_all_tables(lake, series(ACME=[1] * 500, BOLT=[1] * 500))
    conf_before = spark.conf.getAll
    assert count_rows_read(spark, lambda: lake.usage().collect()) < 100
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize(
    ("versions", "counts", "dates"),
    [
        (
            [series(ACME=[1, 2, 3]), [make_bar(None, day(1), None)] * 2],
            (2, 5),
            (day(1), day(1)),
        ),
        ([series(ACME=[1, 2]), []], (0, 2), (None, None)),
        ([[], series(ACME=[1, 2])], (2, 2), (day(0), day(1))),
        (
            [[make_bar("ACME", None, 1), make_bar("BOLT", day(3), 1)]],
            (2, 2),
            (day(3), day(3)),
        ),
    ],
    ids=["repeated null keys", "empty now", "empty before", "null date"],
)
def test_usage_reports_row_counts_across_versions_and_current_date_range(
    lake, versions, counts, dates
):
    for bars in versions:
        write_all_tables(lake, bars)
    assert collect_sorted_rows(lake.usage()) == [
        ("clean_correlations", *counts, None, None),
        ("clean_kpis", *counts, *dates),
        ("raw_bars", *counts, *dates),
    ]


def test_snapshot_excludes_later_downloads_and_peaks_outside_lookback(spark):
    lines = "".join(f"\n{day(i)},{close}" for i, close in enumerate([200, *[100] * 39]))
    files = [
        make_vendor_file(1, "A", f"Date,Close{lines}", 40),
        make_vendor_file(2, "A", f"Date,Close\n{day(39)},90", 42),
    ]
    as_of_dates = [day(i) for i in (39, 40, 41, 42)]
    snapshots = build_snapshots_as_of(
        table(spark, "vendor_files", files),
        build_universe(spark, ["A"]),
        as_of_dates,
        lookback_days=40,
    )
    assert collect_sorted_rows(
        snapshots, "as_of", "bar_count", "close", "max_drawdown"
    ) == [
        (day(40), 40, 100, -50),
        (day(41), 39, 100, 0),
        (day(42), 38, 90, -10),
    ]


def test_rebuild_overwrites_only_requested_snapshot_date(spark, folder):
    def make_files(close):
        rows = [
            make_vendor_file(i, ticker, f"Date,Close\n{day(0)},{close}", i)
            for i, ticker in enumerate("ABA", 1)
        ]
        return table(spark, "vendor_files", rows)

    SnapshotTable(folder).rebuild(make_files(1), build_universe(spark, ["A", "B"]))
    snapshots = SnapshotTable(folder).rebuild(
        make_files(7), build_universe(spark, ["A"]), [day(2)]
    )
    expected = [(day(1), "A", 1), (day(2), "A", 7), (day(3), "A", 1), (day(3), "B", 1)]
    assert collect_sorted_rows(snapshots, "as_of", "ticker", "close") == expected
