"""Range-partition a table into shards balanced by bytes, using only DataFrame operations.

Sampled boundaries split the key space into many more ranges than there are shards. Range sizes are
computed exactly, oversized ranges are resampled and split, and each shard gets consecutive ranges.
As a result, the balance does not depend on sampling error, and no task has to sort a whole shard.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, LongType

from barwright.locations import Location
from barwright.scaling.scratch import materialize

RANGES_PER_SHARD = 128
RANGE_BYTES = 256 * 2**20
# Caps the size of the range boundaries and the sample, the only data that leaves the executors.
MAX_RANGES = 2**15
SAMPLES_PER_RANGE = 16

# The default JSON formats would truncate timestamps in a key to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    ranges_per_shard: int = RANGES_PER_SHARD,
    samples_per_range: int = SAMPLES_PER_RANGE,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's position in its shard when sorted by ``key``.

    Shards are in key order, nulls first. Each deviates from an equal share of ``size`` by at most
    one range: up to ``2 / ranges_per_shard`` of that share plus one large row. Rows with the same
    key stay adjacent in input order and can span shards like any others, however skewed the key
    is. A size that is null or below 1 counts as 1. Existing ``shard`` and ``slot`` columns are
    replaced.

    The rows are shuffled once. Each task gets consecutive ranges, so tasks are also in key order
    and balanced by size.
    """
    keyed_df = materialize(
        df.select(
            F.struct("*").alias("row"),
            F.struct(
                key.alias("key"), F.monotonically_increasing_id().alias("serial")
            ).alias("place"),
            F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
        )
    )
    total = keyed_df.agg(F.sum("size")).first()[0] or 1
    target = total / min(
        max(num_shards * ranges_per_shard, total // RANGE_BYTES),
        max(MAX_RANGES, num_shards),
    )

    # Iterate until no range is oversized. The last pass gives each range's exact row count and size.
    boundaries, oversized, attempt = [], {0: total}, 0
    ranged_df = keyed_df.withColumn("range", F.lit(0))
    sort_key_type = keyed_df.schema["place"].dataType
    while oversized:
        attempt += 1
        boundaries += _sample_range_boundaries(
            ranged_df, oversized, target, samples_per_range * attempt, seed=attempt
        )
        sorted_boundaries = F.sort_array(_array_literal(boundaries, sort_key_type))
        ranged_df = keyed_df.withColumn(
            "range", _bisect_right(sorted_boundaries, len(boundaries), F.col("place"))
        )
        stats = sorted(
            ranged_df.groupBy("range")
            .agg(F.count("*"), F.sum("size"), F.max("size"))
            .collect()
        )
        # Splitting cannot fix a range that exceeds the target only because of one large row.
        oversized = {
            range_id: load
            for range_id, _, load, max_size in stats
            if load > target + max(max_size, target)
        }

    num_ranges = len(boundaries) + 1
    num_tasks = min(
        max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            total // RANGE_BYTES,
        ),
        num_ranges,
    )
    shard_by_range, slot_offsets = _assign_ranges_to_shards(
        stats, num_ranges, num_shards, total
    )
    task_by_range, _ = _assign_ranges_to_shards(stats, num_ranges, num_tasks, total)
    ranged_df = ranged_df.withColumn(
        "task", _array_literal(task_by_range, IntegerType())[F.col("range")]
    )
    row_number_in_range = F.row_number().over(
        Window.partitionBy("task", "range").orderBy("place")
    )
    shard = _array_literal(shard_by_range, LongType())[F.col("range")].cast("int")
    slot = (
        _array_literal(slot_offsets, LongType())[F.col("range")]
        + row_number_in_range
        - 1
    )
    output_row = F.col("row").withField("shard", shard).withField("slot", slot)
    return (
        ranged_df.repartitionById(num_tasks, "task")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, output_dir: Location, num_shards: int, key: Column, size: Column
) -> None:
    """Write the result of ``assign_shards`` to new ``shard=<n>`` partition directories, without another shuffle.

    Reading a shard's files in name order returns its rows in slot order.
    """
    sorted_df = assign_shards(df, num_shards, key, size).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir.path)


def _sample_range_boundaries(
    ranged_df: DataFrame,
    oversized: dict[int, int],
    target_size: float,
    samples_per_range: int,
    seed: int,
) -> list[str]:
    """Return JSON-encoded sort keys that split the oversized ranges evenly, based on a size-weighted sample."""
    split_counts = [
        round(oversized.get(range_id, 0) / target_size)
        for range_id in range(max(oversized) + 1)
    ]
    probability = F.least(F.col("size") * (samples_per_range / target_size), F.lit(1.0))
    # Use a hash instead of rand() so that a retried task samples the same rows.
    uniform_hash = F.pmod(F.xxhash64("place", F.lit(seed)), F.lit(2**53)) / 2**53
    range_window = Window.partitionBy("range").orderBy("place")
    midpoint = F.sum("weight").over(range_window) - F.col("weight") / 2
    quantile = F.floor(
        F.col("parts") * midpoint / F.sum("weight").over(Window.partitionBy("range"))
    )
    boundaries_df = (
        ranged_df.withColumn(
            "parts", F.get(_array_literal(split_counts, DoubleType()), "range")
        )
        .filter((F.col("parts") > 1) & (uniform_hash < probability))
        .select(
            "range", "place", "parts", (F.col("size") / probability).alias("weight")
        )
        .withColumn("quantile", quantile)
        .withColumn(
            "opens_part", F.col("quantile") > F.lag("quantile").over(range_window)
        )
        .filter("opens_part")
        .select(F.to_json("place", _LOSSLESS_JSON_OPTIONS))
    )
    return [boundary for (boundary,) in boundaries_df.collect()]


def _bisect_right(boundaries: Column, num_boundaries: int, sort_key: Column) -> Column:
    """Count the sorted boundaries less than or equal to ``sort_key``, using a bitwise binary search."""
    steps = F.lit(
        [2**bit for bit in reversed(range(max(num_boundaries.bit_length(), 1)))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundaries, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc),
    )


def _assign_ranges_to_shards(
    stats: list, num_ranges: int, num_shards: int, total: int
) -> tuple[list[int], list[int]]:
    """Assign each range to the shard containing its byte midpoint, and compute its slot offset in that shard."""
    shard_by_range = [0] * num_ranges
    slot_offsets = [0] * num_ranges
    shard_counts = [0] * num_shards
    byte_offset = 0
    for range_id, row_count, range_size, _ in stats:
        shard = shard_by_range[range_id] = (
            (2 * byte_offset + range_size) * num_shards // (2 * total)
        )
        slot_offsets[range_id] = shard_counts[shard]
        shard_counts[shard] += row_count
        byte_offset += range_size
    return shard_by_range, slot_offsets


def _array_literal(values: Iterable, element_type: DataType) -> Column:
    """Build a single array literal from numbers or JSON strings; ``lit`` would create one expression per element."""
    return F.from_json(
        F.lit(f"[{','.join(map(str, values))}]"),
        ArrayType(element_type),
        _LOSSLESS_JSON_OPTIONS,
    )
