"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.scaling.groups import find_skewed_groups
from barwright.scaling.scratch import materialize_and_count, scratch_folder

ROWS_PER_SALT = 100_000

# Any key outside the top 10,000 has under 0.01% of the rows, so it needs no salting. The limit
# also bounds the size of the broadcast table of salted keys, at 12 bytes per key.
MAX_SALTED_KEYS = 10_000

BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 16 * 2**20


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-one inner or left join, salting the hot keys of ``left`` across several tasks.

    The keys of ``left`` are counted first. Rows of ``right`` are replicated only for hot keys.
    Falls back to a plain join if there are none.
    """
    key_hash = F.xxhash64(*keys).alias("_fingerprint")
    hot_keys = (
        find_skewed_groups(left, [key_hash], rows_per_salt)
        .orderBy(F.desc("group_rows"))
        .limit(MAX_SALTED_KEYS)
        .select(
            "_fingerprint",
            F.ceil(F.col("group_rows") / rows_per_salt).cast("int").alias("_salts"),
        )
        .collect()
    )
    if not hot_keys:
        return left.join(right, list(keys), how)

    arrow_table = pa.Table.from_pylist([row.asDict() for row in hot_keys])
    salt_counts = F.broadcast(left.sparkSession.createDataFrame(arrow_table))

    def with_salt_count(rows: DataFrame) -> DataFrame:
        joined = rows.select("*", key_hash).join(salt_counts, "_fingerprint", "left")
        return joined.fillna(1, "_salts").drop("_fingerprint")

    # Derive the salt from the row's content so a retried task sends it to the same partition.
    row_salt = F.pmod(F.hash(*left.columns), "_salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_left = with_salt_count(left).withColumn("_salt", row_salt).drop("_salts")
    replicated_right = (
        with_salt_count(right).withColumn("_salt", all_salts).drop("_salts")
    )
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Perform an inner or left join with a derived lookup table that is usually, but not always, small.

    The lookup is materialized and measured first. If small enough it is broadcast, which avoids
    shuffling ``left``; otherwise the join is salted.
    """
    folder = scratch_folder(left.sparkSession, "lookup")
    lookup, lookup_count = materialize_and_count(lookup, folder=folder)
    if lookup_count <= max_broadcast_rows and folder.size() <= BROADCAST_BYTES:
        return left.join(F.broadcast(lookup), list(keys), how)
    return salted_join(left, lookup, keys, how)


def build_join_key_set(materialized: DataFrame, key: str) -> DataFrame:
    """Select a unique, fixed-width ``key``, hinted so a semi or anti join never sorts the other side.

    The keys are counted first. A small set is broadcast, which also avoids shuffling the other side;
    a large set becomes the build side of a shuffle hash join.
    """
    keys = materialized.select(key)
    return keys.hint("broadcast" if keys.count() <= BROADCAST_ROWS else "shuffle_hash")


def with_change_lower_bound(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    date: str,
    num_slots: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add ``horizon``, a lower bound on the key's dates in ``changes``; null means the key has no changes.

    ``rows`` is never shuffled. Keys are hashed into ``num_slots`` slots to bound the broadcast size,
    and colliding keys share the earliest of their dates.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(num_slots)).alias("_slot")
    lower_bounds = changes.groupBy(slot).agg(F.min(date).alias("horizon"))
    return (
        rows.select("*", slot)
        .join(F.broadcast(lower_bounds), "_slot", "left")
        .drop("_slot")
    )


def as_of_join(
    events: DataFrame, history: DataFrame, key: str, date: str, as_of_date: Column
) -> DataFrame:
    """Join each event to its key's latest history row on or before ``as_of_date``, as the struct ``known``.

    ``history`` must have one row per key and date. Events are first reduced to distinct key/date
    pairs, so even a hot key's window partition is bounded by the number of calendar days.
    """
    events = events.withColumn("_day", as_of_date)
    # Repartition so the union below needs no shuffle if the history is already partitioned by the key.
    lookup_keys = (
        events.select(key, "_day")
        .dropna()
        .distinct()
        .repartition(key)
        .withColumn("_asked", F.lit(True))
    )
    history_records = history.select(
        key, F.col(date).alias("_day"), F.struct("*").alias("known")
    )
    forward_fill_window = (
        Window.partitionBy(key)
        .orderBy("_day", F.asc_nulls_first("_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        history_records.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn(
            "known", F.last("known", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_asked")
    )
    return salted_join(events, matches, [key, "_day"], "left").drop("_day", "_asked")
