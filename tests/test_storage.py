"""Tests for datasets, scratch space and session helpers."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barwright.locations import Location
from barwright.scaling.scratch import (
    materialize,
    materialize_and_count,
    scratch_folder,
    scratch_scope,
)
from barwright.schemas import LONG, STRING, schema
from barwright.session import run_concurrently, default_settings
from barwright.sources.datasets import Dataset, KeyedDataset, MissingDataset
from tests.builders import collect_sorted_rows

ROWS = schema(key=STRING, version=LONG)


def inject_failure(df):
    return df.withColumn("version", F.raise_error("made-up failure").cast(LONG))


def test_failed_write_preserves_previous_version(spark, folder):
    dataset = Dataset(folder / "not" / "there")
    with pytest.raises(MissingDataset):
        dataset.read()
    original_df = dataset.replace(spark.createDataFrame([("a", 1)], ROWS))
    with pytest.raises(PySparkException, match="made-up failure"):
        dataset.replace(inject_failure(original_df))
    assert collect_sorted_rows(Dataset(dataset.root).read()) == [("a", 1)]

    dataset.replace(spark.createDataFrame([("b", 2)], ROWS))
    assert collect_sorted_rows(dataset.read()) == [("b", 2)]
    assert collect_sorted_rows(original_df) == [("a", 1)]
    assert dataset.superseded() == dataset.root.children()[:-1]


def test_files_without_success_marker_are_not_read(spark, folder):
    dataset = KeyedDataset(folder, ROWS, ["key"])
    dataset.upsert(spark.createDataFrame([("a", 1)], ROWS))
    dataset.upsert(spark.createDataFrame([("a", 2)], ROWS))
    Path(dataset.current().path, "_SUCCESS").unlink()
    assert collect_sorted_rows(dataset.read()) == [("a", 1)]


@pytest.mark.parametrize("fold_after", [2, 16])
@pytest.mark.parametrize(("precedence", "winner"), [((), 1), (["version"], 3)])
def test_upserts_keep_one_row_per_key(spark, folder, fold_after, precedence, winner):
    dataset = KeyedDataset(folder, ROWS, ["key"], precedence, fold_after=fold_after)
    assert dataset.read().isEmpty()
    for batch in ([("a", 2), ("b", None)], [("a", 3)], [("c", 5)], [("a", 1)]):
        dataset.upsert(spark.createDataFrame(batch, ROWS))
    assert collect_sorted_rows(dataset.read()) == [("a", winner), ("b", None), ("c", 5)]
    assert collect_sorted_rows(dataset.read(lambda df: df.filter("key = 'a'"))) == [
        ("a", winner)
    ]
    assert bool(dataset.superseded()) == (fold_after == 2)


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, folder):
    dataset = KeyedDataset(folder, ROWS, ["key"], fold_after=2)
    dataset.replace(
        spark.range(50_000).selectExpr("string(id) AS key", "0L AS version")
    )
    base_version = dataset.current()
    for version in (1, 2, 3):
        dataset.upsert(
            spark.createDataFrame([("0", version), (str(version), version)], ROWS)
        )
    assert collect_sorted_rows(dataset.read().filter("version > 0")) == [
        ("0", 3),
        ("1", 1),
        ("2", 2),
        ("3", 3),
    ]
    assert dataset.read().count() == 50_000
    assert set(folder.children()) - set(dataset.superseded()) == {
        base_version,
        dataset.current(),
    }


def test_create_text_does_not_overwrite_existing_file(folder):
    (folder / "note").create_text("né")
    with pytest.raises(FileExistsError):
        (folder / "note").create_text("other")
    assert (folder / "note").read_text() == "né"


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    materialized, match_count = materialize_and_count(spark.range(5), F.col("id") > 1)
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (materialized.count(), match_count) == (5, 3)
    assert (
        Location(spark, materialized.inputFiles()[0])
        .qualified()
        .startswith(Location(spark, checkpoint_dir).qualified())
    )


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "test")


def test_default_settings_preserve_user_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with default_settings(spark, {configured_key: 3, unset_key: 3}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    unscoped_dir = scratch_folder(spark, "lasting")
    with scratch_scope():
        outer_dir = scratch_folder(spark, "outer")
        with scratch_scope():
            (inner_dir,) = run_concurrently(
                spark, lambda: scratch_folder(spark, "inner")
            )
            result = materialize(materialize(spark.range(3), inner_dir), unscoped_dir)
        assert outer_dir.exists() and not inner_dir.exists()
        with ThreadPoolExecutor(1) as pool:
            other_thread_dir = pool.submit(scratch_folder, spark, "foreign").result()
    assert not outer_dir.exists() and other_thread_dir.exists()
    assert result.count() == 3


def test_scratch_scope_cleans_up_and_exits_on_error(spark):
    with pytest.raises(KeyError), scratch_scope():
        scoped_dir = scratch_folder(spark, "abandoned")
        raise KeyError
    assert not scoped_dir.exists() and scratch_folder(spark, "later").exists()


def test_code_using_scratch_space_is_serializable():
    with scratch_scope():
        assert callable(cloudpickle.loads(cloudpickle.dumps(materialize)))
