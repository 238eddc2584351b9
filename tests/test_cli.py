"""Tests for the CLI, invoked as a scheduler would invoke it."""

import shutil

import pytest

from barwright.cli import main
from barwright.plans.feed import BarStore
from barwright.queries import feed, refresh, streams
from barwright.sources.datasets import Dataset
from barwright.sources.tables import table_path
from barwright.streaming.monitors import FeedLag
from tests.comparison import assert_same_rows, run_sql


def test_stages_run_as_separate_commands(lake, odd_dir, capsys):
    data_args = ["--data", odd_dir]
    lake_args = ["--lake", lake.root.path]
    assert main(["extract", *data_args, *lake_args, "--as-of", "2025-10-01"]) == 0
    assert main(["check", *lake_args]) == 0
    assert main(["load", *lake_args, "--database", lake.database]) == 1
    assert main(["transform", *data_args, *lake_args]) == 0
    assert main(["load", *lake_args, "--database", lake.database]) == 0

    expected = run_sql(refresh.DAILY_REFRESH_SQL, odd_dir)
    assert_same_rows(lake.table("kpis"), expected)
    assert capsys.readouterr().out.startswith(
        f"raw\t{len(expected)}\nkpis\t{len(expected)}\n"
    )


def test_refresh_applies_lookback_and_superseded_versions_are_listed(
    lake, odd_dir, capsys
):
    lake_args = ["--lake", lake.root.path, "--database", lake.database]
    refresh_args = ["refresh", "--data", odd_dir, *lake_args, "--as-of", "2025-10-02"]
    assert main([*refresh_args, "--stop-after", "extract"]) == 0
    old_raw = lake.raw.current()
    assert main([*refresh_args, "--lookback-days", "2"]) == 0
    assert lake.table("kpis").count() == 2

    capsys.readouterr()
    assert main(["superseded", *lake_args]) == 0
    assert old_raw.path in capsys.readouterr().out.splitlines()


def test_superseded_outputs_lists_old_table_versions(spark, folder, capsys):
    for _ in range(2):
        Dataset(folder / "alerts").replace(spark.range(1))
    assert main(["superseded-outputs", "--output", folder.path]) == 0
    assert capsys.readouterr().out == f"{folder.path}/alerts/00000001-full\n"


def test_check_fails_on_invalid_raw_layer(lake, odd_dir):
    assert (
        main(["check", "--lake", lake.root.path, "--raw", table_path(odd_dir, "bars")])
        == 1
    )


def test_missing_table_fails_command_and_logs_path(lake, caplog):
    assert (
        main(
            [
                "extract",
                "--data",
                (lake.root / "nowhere").path,
                "--lake",
                lake.root.path,
            ]
        )
        == 1
    )
    assert "nowhere/vendor_files.parquet" in caplog.text


def test_merge_feed_seeds_a_new_store(odd_dir, folder):
    assert main(["merge-feed", "--data", odd_dir, "--output", folder.path]) == 0
    stored_df = BarStore(folder).bars.read().drop("quoted_at")
    assert_same_rows(stored_df, run_sql(feed.UPSERT_FEED_BARS_SQL, odd_dir))


def test_stream_processes_existing_files_in_landing_folder(odd_dir, folder, tmp_path):
    (tmp_path / "bar_feed").mkdir()
    shutil.copy(table_path(odd_dir, "bar_feed"), tmp_path / "bar_feed")
    path_args = ["--data", odd_dir, "--landing", str(tmp_path), "--output", folder.path]
    assert main(["stream", "feed-lag", *path_args]) == 0
    assert_same_rows(
        FeedLag(folder).result(), run_sql(streams.STREAM_FEED_LAG_SQL, odd_dir)
    )


def test_query_accepts_typed_parameters(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "wide")
    pivot_args = ["query", "returns_pivot", "--data", odd_dir]
    assert main([*pivot_args, "--set", "tickers=FLAT,TWIN", "--save", output_path]) == 0
    assert spark.read.parquet(output_path).columns == ["date", "flat", "twin"]
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        main([*pivot_args, "--set", "colour=red"])
