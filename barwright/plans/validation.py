"""Validate a raw layer and split it into accepted and quarantined bars."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.operators.quality import (
    VALIDATION_RULES,
    count_validation_errors,
    with_validation_errors,
)
from barwright.sources.datasets import Dataset

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The written accepted and quarantined partitions, and the number of rows failing each rule."""

    accepted: DataFrame
    quarantined: DataFrame
    faults: dict[str, int]


def validate(
    bars: DataFrame, trading_days: DataFrame, listings: DataFrame, output: Dataset
) -> ValidationResult:
    """Validate each bar and write it to the ``verdict=accepted`` or ``verdict=quarantined`` partition.

    A single write produces both partitions, so the layer is read once and they are always consistent.
    """
    verdict = F.when(F.col("reasons") == "", "accepted").otherwise("quarantined")
    validated = with_validation_errors(bars, trading_days, listings).withColumn(
        "verdict", verdict
    )
    stored = output.replace(validated, ["verdict"])
    accepted, quarantined = (
        stored.filter(F.col("verdict") == partition).drop("verdict")
        for partition in ("accepted", "quarantined")
    )
    error_counts = dict.fromkeys(VALIDATION_RULES, 0) | dict(
        count_validation_errors(quarantined).collect()
    )
    log.info("rows per fault: %s", error_counts)
    return ValidationResult(accepted.drop("reasons"), quarantined, error_counts)
