"""Run a pipeline of checkpointed corpus stages, so an interrupted run resumes after its last completed stage.

Each stage attempt writes to a new directory and is committed once the stage's manifest references it.
Nothing is overwritten or deleted. A run directory supports only one writer at a time.
"""

import json
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barwright.locations import Location
from barwright.scaling.scratch import materialize_and_count, scratch_scope

# A stage takes the Spark session, the previous stage's output, and the directory of the input tables.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """The materialized output, row count and duration of a completed stage."""

    name: str
    rows: DataFrame
    row_count: int
    seconds: float


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs: DataFrame,
    data_dir: str,
    run_dir: Location,
) -> list[StageResult]:
    """Run each stage on the previous stage's materialized output, skipping those completed in ``run_dir``.

    A stage's scratch space is freed as soon as its output is written. Raises ``FileExistsError`` if
    ``run_dir`` was started with a different ``data_dir`` or different stages. The input tables must
    not change between attempts.
    """
    spark, results = docs.sparkSession, []
    _record_or_validate_plan(
        run_dir,
        {
            "data": Location(spark, data_dir).qualified(),
            "stages": [name for name, _ in stages],
        },
    )
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_dir = run_dir / f"{stage_number}-{name}"
        manifest_file = stage_dir / "finished.json"
        if not manifest_file.exists():
            attempt_dir = stage_dir / f"attempt-{len(stage_dir.children()) + 1}"
            start_time = time.monotonic()
            with scratch_scope():
                output_df, row_count = materialize_and_count(
                    stage(spark, docs, data_dir), folder=attempt_dir
                )
            manifest = {
                "attempt": attempt_dir.name,
                "rows": row_count,
                "seconds": time.monotonic() - start_time,
            }
            manifest_file.create_text(
                json.dumps({**manifest, "schema": output_df.schema.jsonValue()})
            )
        manifest = json.loads(manifest_file.read_text())
        docs = spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            (stage_dir / manifest["attempt"] / "rows").path
        )
        results.append(StageResult(name, docs, manifest["rows"], manifest["seconds"]))
    return results


def _record_or_validate_plan(run_dir: Location, plan: dict) -> None:
    plan_file = run_dir / "plan.json"
    if not plan_file.exists():
        plan_file.create_text(json.dumps(plan))
    elif (existing_plan := json.loads(plan_file.read_text())) != plan:
        raise FileExistsError(f"{run_dir.path} belongs to another run: {existing_plan}")
