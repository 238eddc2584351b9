from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barwright.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import CLASHING_COLUMNS, make_docs_df, make_edge_case_rows


def collect_in_order(sharded_df):
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    rows_per_shard = Counter()
    for row in rows:
        assert row.slot == rows_per_shard[row.shard]
        rows_per_shard[row.shard] += 1
    return rows


@pytest.mark.parametrize("samples_per_range", [1, 16])
def test_shard_sizes_are_balanced_despite_key_skew_and_small_samples(
    spark, samples_per_range
):
    df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 'hot', md5(string(id))) AS name"
    )
    df = df.withColumn("bytes", F.expr("if(name < '2', 200, 1) + id % 50"))
    rows = collect_in_order(
        assign_shards(df, 8, F.col("name"), F.col("bytes"), 32, samples_per_range)
    )
    assert sorted(row.id for row in rows) == list(range(9_000))
    assert [row.name for row in rows] == sorted(row.name for row in rows)
    sizes = [sum(row.bytes for row in rows if row.shard == shard) for shard in range(8)]
    assert all(abs(size / (sum(sizes) / 8) - 1) <= 2 / 32 for size in sizes)


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs = make_docs_df(spark, make_edge_case_rows()).withColumn("shard", F.lit("old"))
    rows = collect_in_order(
        assign_shards(docs, 16, F.col("doc_id"), F.octet_length("text"))
    )
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert [row.doc_id for row in rows[:3]] == [None, None, -(2**63)]
    assert all(
        row[name] == name and 0 <= row.shard < 16
        for row in rows
        for name in CLASHING_COLUMNS
    )


def test_written_shards_are_sorted_by_key(spark, folder, tmp_path):
    df = spark.range(400).withColumn("at", F.timestamp_micros(-F.col("id")))
    write_shards(df, folder / "shards", 4, F.col("at"), F.lit(1))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        row_id for file in files for row_id in pq.read_table(file)["id"].to_pylist()
    ] == list(range(299, 199, -1))


def test_single_shuffle_produces_balanced_range_partitions(spark):
    sharded_df = assign_shards(spark.range(8_000), 2, -F.col("id"), F.lit(1))
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    partition_ids = [
        pid
        for _, pid in sorted(
            sharded_df.select(-F.col("id"), F.spark_partition_id()).collect()
        )
    ]
    assert partition_ids == sorted(partition_ids)
    assert list(Counter(partition_ids).values()) == pytest.approx([1_000] * 8, rel=0.1)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(
        make_docs_df(spark, []), 16, F.col("doc_id"), F.lit(1)
    ).isEmpty()
