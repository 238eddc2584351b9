import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barwright.llm.stages import run_stages
from barwright.scaling.scratch import materialize, scratch_folder


def keep_even(spark, docs, data_dir):
    return docs.filter("id % 2 = 0")


def keep_none(spark, docs, data_dir):
    return docs.limit(0)


def die_while_writing(spark, docs, data_dir):
    return docs.filter(F.assert_true(F.col("id") < 8).isNull())


def test_failed_run_resumes_after_last_completed_stage(spark, folder):
    with pytest.raises(PySparkException):
        run_stages(
            [("first", keep_even), ("second", die_while_writing)],
            spark.range(10),
            "data",
            folder,
        )
    results = run_stages(
        [("first", die_while_writing), ("second", keep_even)],
        spark.range(10),
        "data",
        folder,
    )
    assert [(stage.name, stage.row_count) for stage in results] == [
        ("first", 5),
        ("second", 5),
    ]
    assert sorted(row.id for row in results[-1].rows.collect()) == [0, 2, 4, 6, 8]


@pytest.mark.parametrize(
    ("name", "data_dir"), [("renamed", "data"), ("first", "other data")]
)
def test_rejects_output_folder_from_different_run(spark, folder, name, data_dir):
    run_stages([("first", keep_even)], spark.range(2), "data", folder)
    with pytest.raises(FileExistsError):
        run_stages([(name, keep_even)], spark.range(2), data_dir, folder)


def test_empty_stage_output_preserves_schema(spark, folder):
    *_, last = run_stages(
        [("first", keep_none), ("second", keep_even)], spark.range(4), "data", folder
    )
    assert (last.row_count, last.rows.columns) == (0, ["id"])


def test_scratch_space_is_freed_before_the_next_stage(spark, folder):
    scratch_dirs = []

    def materialize_to_scratch(spark, docs, data_dir):
        assert not any(scratch.exists() for scratch in scratch_dirs)
        scratch_dirs.append(scratch_folder(spark, "stage"))
        return materialize(docs, scratch_dirs[-1])

    assert (
        run_stages(
            [("first", materialize_to_scratch), ("second", materialize_to_scratch)],
            spark.range(4),
            "data",
            folder,
        )[-1].rows.count()
        == 4
    )
