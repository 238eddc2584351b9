import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from barwright.llm import queries
from barwright.sources.tables import table_path
from tests.comparison import assert_same_rows


def table(sample_dir, name, key_col, value_col):
    columns = pq.read_table(table_path(sample_dir, name)).to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return table(sample_dir, "documents", "doc_id", "text")


def plan_uses_python(df):
    return re.search(
        "Python|Pandas|Arrow|ExistingRDD",
        df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archive_pages, queries.ARCHIVE_PAGES_SQL),
        (queries.dedup_lines, queries.DEDUP_LINES_SQL),
    ],
    ids=["archive_pages", "dedup_lines"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(table_path(sample_dir, name)).create_view(name)
        assert_same_rows(query(spark, sample_dir), connection.sql(sql).to_arrow_table())


def test_shards_contain_all_documents_and_are_balanced_by_size(
    spark, sample_dir, texts
):
    sharded_df = queries.shard_documents(spark, sample_dir)
    rows = sharded_df.collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(16)]
    assert max(sizes) - min(sizes) <= 2 * max(row.size for row in rows)
    assert not plan_uses_python(sharded_df)


def test_classifier_meets_minimum_recall_on_held_out_labels(spark, sample_dir):
    labels = table(sample_dir, "labels", "doc_id", "quality")
    rows = queries.score_quality(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        hits = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(hits) >= min_recall * len(hits) > 0


def test_quality_rules_agree_with_labels(spark, sample_dir):
    labels = table(sample_dir, "labels", "doc_id", "quality")
    rows = [
        row
        for row in queries.screen_quality(spark, sample_dir).collect()
        if not row.base_failed
    ]
    assert all(row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels)


def test_contamination_flag_matches_benchmark_ngram_overlap(spark, sample_dir, texts):
    def get_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *map(get_ngrams, table(sample_dir, "benchmark", "item_id", "text").values())
    )
    actual = {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    assert any(actual.values()) and actual == {
        doc_id: bool(get_ngrams(text) & benchmark_ngrams)
        for doc_id, text in texts.items()
    }


def test_detected_licence_families_match_document_notices(spark, sample_dir, texts):
    markers = {
        "Apache": "apache",
        "BY-NC": "cc-by-nc",
        "GNU": "gpl",
        "MIT License": "mit",
        "reserved": "proprietary",
    }
    scanned_df = queries.scan_licences(spark, sample_dir)
    expected = {
        doc_id: [family for marker, family in markers.items() if f" {marker}" in text]
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.families for row in scanned_df.collect()} == expected
    assert not plan_uses_python(scanned_df)
