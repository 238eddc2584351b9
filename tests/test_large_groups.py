"""Tests for operators that handle groups too large for one task, using low size thresholds."""

import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright.scaling import graphs, groups, joins, ranking
from barwright.session import default_settings
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with duplicate and null values, where one hot key holds half of the rows."""
    rng = np.random.default_rng(1)
    keys = (
        ["hot"] * 1_500
        + [f"key{i}" for i in rng.integers(0, 40, 1_500)]
        + ["one", "two", "two"]
    )
    values = np.where(
        rng.random(len(keys)) < 0.2, 0.0, rng.normal(1, 2, len(keys)).round(2)
    )
    rows = [*zip(keys, values.tolist()), ("hot", None), ("none", None)]
    rows_with_ids = [(i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "id long, key string, value double")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(
        [("hot", 1), ("key3", 2), ("unused", 3)], "key string, label int"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(skewed, labels, how):
    left_df = skewed.withColumn("key", F.nullif("key", F.lit("key5")))
    salted = joins.salted_join(left_df, labels, ["key"], how, rows_per_salt=20)
    assert_same_rows(salted, left_df.join(labels, "key", how))


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(
    skewed, labels, broadcast_rows
):
    joined = joins.lookup_join(skewed, labels, ["key"], "left", broadcast_rows)
    assert_same_rows(joined, skewed.join(labels, "key", "left"))


def test_distributed_row_number_matches_window_result(skewed):
    order_by = [F.desc_nulls_last("value"), "id"]
    spark = skewed.sparkSession
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = ranking.with_row_number(skewed, ["key"], order_by, window_rows=10)
    assert_same_rows(numbered, ranking.number_small_groups(skewed, ["key"], order_by))


@pytest.mark.parametrize("window_rows", [10, ranking.MAX_WINDOW_ROWS])
def test_ties_have_same_count_of_smaller_values(skewed, window_rows):
    df = skewed.dropna()
    values_by_key = defaultdict(list)
    for row in df.collect():
        values_by_key[row.key].append(row.value)
    ranked = ranking.count_smaller_values(
        df, ["key"], F.col("value"), F.floor("value"), window_rows
    ).collect()
    assert len(ranked) == df.count()
    for row in ranked:
        assert row.smaller == sum(other < row.value for other in values_by_key[row.key])
        assert row.group_rows == len(values_by_key[row.key])


@pytest.mark.parametrize("accuracy", [10, 100, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(skewed, accuracy):
    values_by_key = defaultdict(list)
    for row in skewed.dropna().collect():
        values_by_key[row.key].append(row.value)
    medians = ranking.compute_exact_medians(
        skewed, ["key"], "value", "median", accuracy
    )
    assert dict(medians.collect()) == {
        key: statistics.median(values) for key, values in values_by_key.items()
    }


def test_long_chains_resolve_and_cycles_return_null(spark):
    chain = [(f"n{i:02}", f"n{i + 1:02}") for i in range(40)]
    cycles = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    resolved = graphs.resolve_link_chains(
        spark.createDataFrame(chain + cycles, "source string, target string")
    )
    expected = {source: ("n40", 40 - i) for i, (source, _) in enumerate(chain)}
    expected |= {source: (None, None) for source, _ in cycles}
    assert {
        source: (target, hops) for source, target, hops in resolved.collect()
    } == expected


def test_star_graph_uses_salted_join_and_skips_resolved_chains(spark, monkeypatch):
    join_calls = []

    def salted_join_spy(left_df, *args):
        result = joins.salted_join(left_df, *args)
        join_calls.append(
            (
                left_df.count(),
                "_salt" in result._jdf.queryExecution().analyzed().toString(),
            )
        )
        return result

    monkeypatch.setattr(graphs, "salted_join", salted_join_spy)
    star_edges = spark.range(1, 301).selectExpr(
        "id AS source", "if(id > 298, id - 1, 0) AS target"
    )
    resolved = graphs.resolve_link_chains(star_edges, rows_per_salt=50)
    assert set(collect_sorted_rows(resolved, "target")) == {(0,)}
    assert join_calls == [(300, True), (2, False)]


@pytest.mark.parametrize("task_edges", [0, 10, 1_000])
def test_connected_components_are_labelled_by_smallest_node(spark, task_edges):
    nodes = [f"n{i:03}" for i in np.random.default_rng(2).permutation(120)]
    path, star = nodes[:80], nodes[80:]
    edges = [*zip(path, path[1:]), *((max(star), leaf) for leaf in star)]
    actual = graphs.connected_components(
        spark.createDataFrame(edges, ["source", "target"]), task_edges
    )
    expected = [
        (node, min(component))
        for component in (path, star)
        for node in component
        if node > min(component)
    ]
    assert collect_sorted_rows(actual) == sorted(expected)


@pytest.mark.parametrize("tasks_per_core", [2, 6])
def test_partition_size_stays_bounded_as_row_count_grows(spark, tasks_per_core):
    row_count = 1_000 * tasks_per_core * spark.sparkContext.defaultParallelism
    df = groups.repartition_by_row_count(
        spark.range(row_count), "id", row_count, rows_per_task=1_000
    )
    partition_sizes = groups.measure_groups(
        df.withColumn("task", F.spark_partition_id()), ["task"]
    )
    assert partition_sizes.total == row_count and partition_sizes.largest < 1_200


@pytest.mark.parametrize(
    ("slots", "expected"), [(joins.BROADCAST_ROWS, [5, 2, None]), (1, [2, 2, 2])]
)
def test_lower_bound_never_exceeds_earliest_change_per_key(spark, slots, expected):
    df = spark.createDataFrame([("a",), ("b",), ("c",)], "key string")
    changes = spark.createDataFrame(
        [("a", 7), ("a", 5), ("b", 2), ("b", None)], "key string, day int"
    )
    assert collect_sorted_rows(
        joins.with_change_lower_bound(df, changes, "key", "day", slots)
    ) == list(zip("abc", expected))
