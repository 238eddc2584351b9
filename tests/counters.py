"""Helpers for measuring how many input rows Spark reads."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows read by all scans while ``action`` runs, including streaming scans."""
    prior_stages = _get_input_rows_by_stage(spark)
    action()
    return sum(
        row_count
        for stage, row_count in _get_input_rows_by_stage(spark).items()
        if stage not in prior_stages
    )


def _get_input_rows_by_stage(spark: SparkSession) -> dict[int, int]:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }
