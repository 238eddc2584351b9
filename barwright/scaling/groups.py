"""Group size statistics and aggregations that avoid loading a whole group into one task."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import ColumnOrName


class GroupSizes(NamedTuple):
    """Row counts for a table's largest group and for the table as a whole."""

    largest: int
    total: int


def measure_groups(rows: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Return the largest group size and total row count. Triggers a Spark job over the key columns."""
    sizes = rows.groupBy(*keys).count().agg(F.max("count"), F.sum("count")).first()
    return GroupSizes(*(size or 0 for size in sizes))


def repartition_for_compute(
    rows: DataFrame, key: str, row_count: int, rows_per_task: int
) -> DataFrame:
    """Repartition by ``key`` ahead of a compute-intensive stage.

    Spark sizes tasks by bytes, which would leave most cores idle on a small input. If ``row_count`` is
    small, use one partition per core; otherwise follow the session's shuffle settings.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, key)
        if row_count < cores * rows_per_task
        else rows.repartition(key)
    )


def repartition_by_row_count(
    rows: DataFrame, key: str, row_count: int, rows_per_task: int
) -> DataFrame:
    """Like ``repartition_for_compute``, for narrow rows where sizing by compressed bytes puts millions in a task.

    Large inputs use the session's shuffle partition count without coalescing, or more to meet ``rows_per_task``.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    min_partitions = math.ceil(row_count / rows_per_task)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        cores if min_partitions <= cores else max(min_partitions, shuffle_partitions),
        key,
    )


def find_skewed_groups(
    rows: DataFrame, keys: Sequence[ColumnOrName], threshold: int
) -> DataFrame:
    """Return the keys and row count (``group_rows``) of groups with more than ``threshold`` rows."""
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    return sizes.filter(F.col("group_rows") > threshold)


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    pick: Callable[[Column, Column], Column] = F.max_by,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Keep one row per key: the highest by ``order``, or the lowest if ``pick`` is ``min_by``.

    Nulls sort lowest. Partial aggregation reduces a hot key to one row per task before the shuffle.
    Returns the given ``columns``, or all columns by default.
    """
    columns = columns or rows.columns
    values = F.struct(*(name for name in columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        pick(values, F.struct(*order)).alias("_kept")
    )
    return deduplicated.select(
        *(name if name in keys else f"_kept.{name}" for name in columns)
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark applies the limit within each task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("position", position).filter(F.col("position") <= n)
