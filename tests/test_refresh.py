"""Tests for daily refresh error handling: validation errors, stage failures and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barwright.cli import main
from barwright.plans import refresh as job
from barwright.plans.lake import Lake
from barwright.plans.validation import validate
from barwright.queries.refresh import refresh_key_check
from barwright.settings import IndicatorSettings
from barwright.sources import catalog
from barwright.sources.datasets import Dataset, MissingDataset
from barwright.sources.tables import read_table
from tests.builders import (
    make_arrow_table,
    make_bar,
    day,
    lists,
    collect_sorted_rows,
    series,
    table,
    make_vendor_file,
)
from tests.comparison import assert_same_rows
from tests.counters import count_rows_read

AS_OF = day(10)


@pytest.fixture(scope="module")
def universes(spark):
    return table(spark, "universes", lists(["ACME", "BOLT"]))


@pytest.fixture(scope="module")
def files(spark):
    """Two vendor files, one with a synthetic malformed line."""
    acme = make_vendor_file(
        1, "ACME", "Date,Close\n2024-01-01,10\n2024-01-02,11\nbroken\n2024-01-03,9"
    )
    bolt = make_vendor_file(2, "BOLT", "Date,Close\n2024-01-02,5\n2024-01-03,6")
    return table(spark, "vendor_files", [acme, bolt])


def test_refresh_publishes_both_tables_and_quarantines_bad_lines(
    files, universes, lake
):
    assert job.refresh(files, universes, lake, AS_OF) == {"kpis": 5, "correlations": 1}
    assert collect_sorted_rows(lake.rejected_lines.read()) == [
        (1, "ACME", 4, "broken", "bad_width")
    ]

    first_run_tables = {name: lake.table(name) for name in lake.clean}
    old_raw_version = lake.raw.current()
    assert job.refresh(files, universes, lake, AS_OF) == {"kpis": 5, "correlations": 1}
    assert old_raw_version in lake.superseded()
    for name, df in first_run_tables.items():
        assert_same_rows(lake.table(name), df)


def test_refresh_does_not_rescan_bars_for_dates(spark, lake):
    content = "Date,Close" + "".join(f"\n{day(-i)},{i + 1}" for i in range(500))
    files = table(
        spark,
        "vendor_files",
        [make_vendor_file(i, ticker, content) for i, ticker in enumerate("ABCD")],
    )
    rows_read = count_rows_read(
        spark,
        lambda: job.refresh(
            files, table(spark, "universes", lists("ABCD")), lake, AS_OF
        ),
    )
    # One scan each for the key check, the indicators, the correlations and the published row count.
    assert 4 * 2_000 <= rows_read < 4.5 * 2_000


@pytest.mark.parametrize("as_of", [AS_OF, day(-1)], ids=["some bars", "no bars"])
def test_malformed_downloads_produce_same_tables_with_and_without_restart(
    spark, lake, as_of
):
    # The malformed lines and incomplete files are synthetic.
    acme_csv = "Date,Close\n2020-01-01,3\n2024-01-01,10\n2024-01-02,11\n2024-01-03,9\n2024-01-04,1,1\n2024-01-06,\n,7"
    downloads = [
        *[make_vendor_file(1, "ACME", acme_csv)] * 2,
        make_vendor_file(
            2,
            "BOLT",
            "Date,Close\n2024-01-02,5\n2024-01-03,6\n2024-01-05,9\n2024-02-01,1",
        ),
        make_vendor_file(3, "BOLT", None),
        make_vendor_file(4, "UNLISTED", "Date,Close\n2024-01-07,1"),
        make_vendor_file(5, None, "Date,Close\n2024-01-08,1"),
    ]
    inputs = table(spark, "vendor_files", downloads), table(
        spark, "universes", lists(["ACME", "BOLT", "ACME", None])
    )
    restarted_lake = Lake.scratch(spark)
    job.refresh(*inputs, restarted_lake, as_of, stop_after="extract")
    expected = {"kpis": 7 if as_of == AS_OF else 0, "correlations": 3}
    assert (
        job.refresh(*inputs, lake, as_of)
        == job.refresh(*inputs, restarted_lake, as_of)
        == expected
    )
    assert_same_rows(lake.table("correlations"), restarted_lake.table("correlations"))
    assert job.extract(*inputs, lake, as_of) == expected["kpis"]


def test_restart_resumes_after_last_completed_stage(
    files, universes, lake, monkeypatch
):
    def fail_on_write(panel, universes_df):
        return universes_df.select(
            F.raise_error("made-up failure").cast("double").alias("correlation")
        )

    with monkeypatch.context() as patch:
        patch.setattr(job, "pairwise_correlations", fail_on_write)
        with pytest.raises(Exception, match="made-up failure"):
            job.refresh(files, universes, lake, AS_OF)
    assert lake.kpis.exists() and not lake.correlations.exists()
    assert not lake.spark.catalog.databaseExists(lake.database)

    reopened_lake = Lake(lake.root, lake.database)
    assert job.refresh(files.limit(0), universes, reopened_lake, AS_OF) == {
        "kpis": 5,
        "correlations": 1,
    }
    assert not reopened_lake.raw.superseded() and not reopened_lake.kpis.superseded()


def test_restart_with_different_parameters_reruns_extract(files, universes, lake):
    assert job.refresh(files, universes, lake, AS_OF, stop_after="extract") == {}
    job.refresh(files, universes, lake, AS_OF, lookback_days=8, stop_after="extract")
    assert collect_sorted_rows(lake.raw.read(), "date") == [(day(2),)] * 2


def test_restart_reruns_extract_if_another_run_replaced_raw_layer(
    files, universes, lake
):
    for as_of in (AS_OF, day(1), AS_OF):
        job.refresh(files, universes, lake, as_of, stop_after="extract")
    assert lake.raw.read().count() == 5


def test_rejected_raw_layer_leaves_published_data_unchanged(spark, universes, lake):
    valid_bars = series(ACME=[1, 2], BOLT=[2, 1])
    job.refresh_from_raw(table(spark, "bars", valid_bars), universes, lake)
    versions = [dataset.current() for dataset in lake.clean.values()]

    invalid_bars = [
        *valid_bars,
        valid_bars[0],
        make_bar("BOLT", day(0), 7),
        make_bar(None, day(0), 1),
        make_bar("ACME", None, 1),
    ]
    with pytest.raises(job.RawLayerRefused, match="null or repeated keys"):
        job.refresh_from_raw(table(spark, "bars", invalid_bars), universes, lake)
    assert collect_sorted_rows(lake.key_report.read()) == [
        (None, day(0), 1, 1, "null_key"),
        ("ACME", None, 1, 1, "null_key"),
        ("ACME", day(0), 2, 1, "repeated"),
        ("BOLT", day(0), 2, 2, "conflicting"),
    ]
    assert [dataset.current() for dataset in lake.clean.values()] == versions
    assert lake.table("kpis").count() == 4


def test_raw_layer_with_schema_mismatch_is_rejected(spark, lake):
    bars = table(spark, "bars", series(ACME=[1]))
    mismatched_bars = bars.withColumnRenamed("low", "lo").withColumn(
        "close", F.col("close").cast("string")
    )
    with pytest.raises(
        job.RawLayerRefused, match="low: .* found none; close: .* found string; lo: "
    ):
        job.check_raw_layer(mismatched_bars, lake)


@pytest.mark.parametrize(
    ("spoil", "good_files", "problem"),
    [
        (
            lambda rows: rows.rename_columns({"close": "adj_close"}),
            0,
            "close: expected double, found none",
        ),
        (
            lambda rows: rows.rename_columns({"close": "adj_close"}),
            1,
            "adj_close: expected no such column",
        ),
        (
            lambda rows: rows.drop_columns(["close", "ticker"]),
            1,
            "close: missing from spoiled.parquet",
        ),
        (lambda rows: rows.set_column(4, "close", [["1"]]), 1, "different types"),
    ],
    ids=["renamed everywhere", "renamed once", "missing once", "retyped once"],
)
def test_parquet_files_with_schema_mismatch_are_rejected(
    spark, lake, tmp_path, spoil, good_files, problem
):
    (raw_dir := tmp_path / "bars.parquet").mkdir()
    for i in range(good_files):
        pq.write_table(
            make_arrow_table("bars", series(ACME=[1])), raw_dir / f"{i}.parquet"
        )
    pq.write_table(
        spoil(make_arrow_table("bars", series(BOLT=[1]))), raw_dir / "spoiled.parquet"
    )
    assert any(
        problem in row.problem
        for row in refresh_key_check(spark, str(tmp_path)).collect()
    )
    assert main(["check", "--lake", lake.root.path, "--raw", str(raw_dir)]) == 1


def test_restart_rejects_raw_layer_corrupted_between_runs(files, universes, lake):
    job.refresh(files, universes, lake, AS_OF)
    job.refresh(files, universes, lake, AS_OF, stop_after="extract")
    table(lake.spark, "bars", series(NEW=[1])).drop("close").write.parquet(
        lake.raw.current().path, "append"
    )
    with pytest.raises(job.RawLayerRefused, match="close: missing"):
        job.refresh(files, universes, lake, AS_OF)
    assert main(["check", "--lake", lake.root.path]) == 1
    assert lake.table("kpis").count() == 5


def test_load_leaves_tables_unchanged_if_dataset_is_missing(spark, universes, lake):
    job.refresh_from_raw(table(spark, "bars", series(ACME=[1, 2])), universes, lake)
    incomplete_lake = Lake(lake.root / "other", lake.database)
    incomplete_lake.kpis.replace(lake.kpis.read().limit(1))
    with pytest.raises(MissingDataset):
        job.load(incomplete_lake)
    assert lake.table("kpis").count() == 2


def test_load_applies_schema_changes_and_retains_served_version(spark, universes, lake):
    bars = table(spark, "bars", series(ACME=[1, 2]))
    job.refresh_from_raw(bars, universes, lake)
    job.transform(bars, universes, lake, IndicatorSettings(short_rows=5))
    assert "ma7" in lake.table("kpis").columns and not lake.superseded()
    job.load(lake)
    assert "ma5" in lake.table("kpis").columns and len(lake.superseded()) == 2


def test_load_refuses_to_replace_managed_table(spark, universes, lake):
    catalog.create_database(lake.database, lake.root / "warehouse")
    spark.range(3).write.saveAsTable(lake.table_name("correlations"))
    job.transform(table(spark, "bars", series(ACME=[1])), universes, lake)
    with pytest.raises(ValueError, match="not an external table"):
        job.load(lake)
    assert lake.table("correlations").count() == 3
    assert not spark.catalog.tableExists(lake.table_name("kpis"))


def test_validation_accepts_or_quarantines_every_row(spark, odd_dir, folder):
    bars, *lookups = (
        read_table(spark, odd_dir, name)
        for name in ("bars", "trading_days", "listings")
    )
    result = validate(bars, *lookups, Dataset(folder))
    assert_same_rows(result.accepted.union(result.quarantined.drop("reasons")), bars)
    reasons = [row.reasons for row in result.quarantined.collect()]
    assert result.faults == {
        rule: sum(rule in text for text in reasons) for rule in result.faults
    }
    assert len(result.faults) == 6 and min(result.faults.values()) > 0
