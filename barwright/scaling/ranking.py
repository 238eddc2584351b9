"""Exact ranks and medians within groups that may be too large for one task. Keys must not be null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import ColumnOrName
from barwright.scaling.groups import measure_groups
from barwright.scaling.joins import lookup_join, salted_join
from barwright.scaling.scratch import materialize

# Maximum number of rows from one group to sort in a single task.
MAX_WINDOW_ROWS = 250_000

_SKETCH_ACCURACY = 10_000


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``position``, the 1-based row number within the group, and ``group_rows``, the group size.

    Materializes the input and uses the largest group size to choose between the two implementations below.
    """
    rows = materialize(rows)
    has_large_group = measure_groups(rows, keys).largest > window_rows
    return (number_large_groups if has_large_group else number_small_groups)(
        rows, keys, order
    )


def number_small_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Implement ``with_row_number`` for groups that are known to fit in one task."""
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "position": F.row_number().over(ordered_window).cast("bigint"),
            "group_rows": F.count("*").over(unbounded_window),
        }
    )


def number_large_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Implement ``with_row_number`` for groups of any size.

    Rows are sorted into balanced range partitions. A row's position is its row number within its group
    and partition, plus the group's row count in earlier partitions. The sorted rows are materialized
    because range boundaries are sampled and could differ on a retry.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_slice_rows"), F.min("_serial").alias("_first")
    )
    position = F.col("_earlier") + F.col("_serial") - F.col("_first") + 1
    return partitioned.join(
        _with_offsets(partition_stats, keys), [*keys, "_slice"]
    ).select(*rows.columns, position.alias("position"), "group_rows")


def count_smaller_values(
    rows: DataFrame,
    keys: Sequence[str],
    value: Column,
    band: Column,
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add ``smaller``, the number of rows in the group with a strictly smaller value, and ``group_rows``.

    ``band`` must be non-null and monotonically non-decreasing in ``value``. Each band of a group is
    ranked independently, and only the band sizes are combined. Ties cannot be split across bands, so
    if any band exceeds ``window_rows``, the distinct values are ranked instead and joined back.
    """
    banded = materialize(rows).withColumns({"_slice": band, "_level": value})
    if measure_groups(banded, [*keys, "_slice"]).largest <= window_rows:
        ranked = _rank_in_bands(banded.withColumn("_rows", F.lit(1)), keys)
    else:
        value_counts = banded.groupBy(*keys, "_slice", "_level").agg(
            F.count("*").alias("_rows")
        )
        ranked = salted_join(
            banded, _rank_in_bands(value_counts, keys).drop("_slice"), [*keys, "_level"]
        )
    return ranked.select(*rows.columns, "smaller", "group_rows")


def _rank_in_bands(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank the values in ``_level``, weighting each by its row count in ``_rows``."""
    offsets = _with_offsets(
        value_counts.groupBy(*keys, "_slice").agg(F.sum("_rows").alias("_slice_rows")),
        keys,
    )
    # The default range frame includes ties, so the band's remaining rows are strictly smaller.
    descending_window = Window.partitionBy(*keys, "_slice").orderBy(F.desc("_level"))
    return (
        value_counts.withColumn("_not_smaller", F.sum("_rows").over(descending_window))
        .join(offsets, [*keys, "_slice"])
        .withColumn(
            "smaller", F.col("_earlier") + F.col("_slice_rows") - F.col("_not_smaller")
        )
    )


def _with_offsets(slice_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy("_slice")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_counts.withColumns(
        {
            "_earlier": F.sum("_slice_rows").over(ordered_window)
            - F.col("_slice_rows"),
            "group_rows": F.sum("_slice_rows").over(unbounded_window),
        }
    )


def compute_exact_medians(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    output_column: str,
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Compute each group's exact median, averaging the middle two for even counts. Omits all-null groups.

    Spark's ``median`` holds all of a group's values in one task. Instead, a quantile sketch first bounds
    the median, with a margin wider than its guaranteed rank error. A second pass counts the values below
    the lower bound and sorts only the few within the bounds. ``rows`` is read twice.
    """
    value = F.col(value_column)
    non_null_rows = rows.select(*keys, value_column).filter(value.isNotNull())
    margin = 3 / accuracy
    median_bounds = non_null_rows.groupBy(*keys).agg(
        F.count("*").alias("_size"),
        F.percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_bracket"
        ),
    )
    lower_bound = F.col("_bracket")[0]
    upper_bound = F.col("_bracket")[1]
    value_counts = (
        lookup_join(non_null_rows, median_bounds, keys)
        .filter(value <= upper_bound)
        .groupBy(*keys, "_size", F.when(value >= lower_bound, value).alias("_level"))
        .agg(F.count("*").alias("_rows"))
    )
    ascending_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_level"))
    cumulative_count = F.col("_reached")
    midpoint = F.col("_size") / 2
    return (
        value_counts.withColumn("_reached", F.sum("_rows").over(ascending_window))
        .filter(
            (cumulative_count >= midpoint)
            & (cumulative_count - F.col("_rows") <= midpoint)
        )
        .groupBy(*keys)
        .agg(F.avg("_level").alias(output_column))
    )
