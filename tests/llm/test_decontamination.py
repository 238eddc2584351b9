import math
from collections import Counter

import numpy as np
import pytest

from barwright.llm.bm25 import BLOCK_ENTRIES, Bm25Index
from barwright.llm.decontamination import (
    INDEX_BYTES,
    drop_contaminated,
    find_leaks,
    split_continuations,
)
from barwright.scaling.scratch import materialize
from tests.llm.corpus import make_docs_df, replace_words, make_edge_case_rows, prose

ITEM_SCHEMA = "item_id long, question string, answer string"

# Synthetic benchmark: typical items, one very long item, and items with null or trivial fields.
ITEMS = [
    *((i, prose(12 + i, 500 + i), prose(6, 600 + i)) for i in range(30)),
    (30, prose(400, 530), prose(100, 630)),
    (31, prose(20, 531), None),
    (32, None, None),
    (33, "one", None),
    (None, prose(20, 534), "Yes"),
]


def make_contaminated_text(passage, n_prefix_words, seed=0):
    return f"{prose(n_prefix_words, seed)} {passage} {prose(150, seed + 1)}"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 0.95])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    entries = [rng.zipf(1.3, size) % 400 for size in rng.integers(1, 40, 90)]
    queries = [
        np.append(rng.zipf(1.3, 60) % 400, entries[i][i % 3 :]) for i in range(90)
    ]
    doc_freq = Counter(word for entry in entries for word in set(entry))
    expected = {}
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) * 90 / sum(map(len, entries)))
        weights = {
            word: math.log(1 + (90.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            * count
            / (count + length_norm)
            for word, count in Counter(entry).items()
        }
        scores = (
            sum(weights.get(word, 0) for word in set(query)) / sum(weights.values())
            for query in queries
        )
        expected |= {
            (query_id, entry_id): score
            for query_id, score in enumerate(scores)
            if score >= threshold
        }

    index = Bm25Index.build(
        np.concatenate(entries), np.array(list(map(len, entries))), threshold
    )
    terms = index.terms.get_indexer(np.concatenate(queries))
    query_ids = np.repeat(np.arange(90), list(map(len, queries)))
    hits = index.search(query_ids[terms >= 0], terms[terms >= 0])
    assert expected and {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


def test_common_terms_are_scored_but_select_no_candidate_blocks():
    common = np.tile(np.arange(6), (4_000, 1))
    rare = np.arange(6, 32_006).reshape(4_000, 8)
    index = Bm25Index.build(np.hstack([common, rare]).ravel(), np.full(4_000, 14), 0.6)
    terms = np.concatenate([common[0], rare[1_234], rare[::100, 0]])
    ((_, blocks),) = index.promising_blocks(terms, np.array([0, len(terms)]))
    assert blocks.tolist() == [1_234 // BLOCK_ENTRIES]
    assert list(index.search(np.zeros_like(terms), terms)) == [
        (0, 1_234, pytest.approx(1, abs=1e-12))
    ]


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 4_000])
def test_finds_leaks_at_any_offset_and_with_minor_edits(spark, index_bytes):
    item_texts = {
        item_id: f"{question or ''} {answer or ''}"
        for item_id, question, answer in ITEMS
    }
    cases = [
        (make_contaminated_text(item_texts[i % 30], i, i), [i % 30]) for i in range(140)
    ]
    cases += [
        (item_texts[0], [0]),
        (f"{prose(50_000, 7)} {item_texts[1]}", [1]),
        (make_contaminated_text(item_texts[2].upper().replace(" ", "” —\n“"), 10), [2]),
        (make_contaminated_text(replace_words(item_texts[29], 3, 1), 10), [29]),
        (make_contaminated_text(ITEMS[20][1], 10), [20]),
        (
            make_contaminated_text(
                f"{item_texts[4]} {prose(300, 9)} {item_texts[3]} {item_texts[4]}", 10
            ),
            [3, 4],
        ),
        (make_contaminated_text(item_texts[30], 77), [30]),
        *(
            (
                make_contaminated_text(" ".join(item_texts[30].split()[i : i + 13]), i),
                [30],
            )
            for i in range(0, 487, 7)
        ),
        (make_contaminated_text(" ".join(item_texts[30].split()[40:52]), 10), []),
        (make_contaminated_text(item_texts[31], 10), [31]),
        (make_contaminated_text(item_texts[None], 10), [None]),
        (make_contaminated_text(" ".join(sorted(item_texts[25].split())), 10), []),
        (make_contaminated_text(ITEMS[5][2], 10), []),
    ]
    rows = [
        (doc_id, text) for doc_id, (text, _) in enumerate(cases)
    ] + make_edge_case_rows()
    items_df = spark.createDataFrame(ITEMS + ITEMS[:2], ITEM_SCHEMA)
    results = find_leaks(
        make_docs_df(spark, rows), items_df, index_bytes=index_bytes
    ).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in rows
    )
    leaks_by_doc = {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in results
        if row.contaminated
    }
    assert leaks_by_doc == {
        doc_id: item_ids for doc_id, (_, item_ids) in enumerate(cases) if item_ids
    }


@pytest.mark.parametrize("index_bytes", [INDEX_BYTES, 200])
def test_preserves_uncontaminated_rows(spark, index_bytes):
    item_text = prose(40, 500)
    benchmark_df = spark.createDataFrame(
        [(1, item_text), (2, None), (3, " ")], "item_id long, text string"
    )
    rows = [
        (1, make_contaminated_text(item_text, 20)),
        (1, prose(90, 3)),
        (None, None),
        (None, None),
    ]
    docs_df = make_docs_df(spark, rows)
    clean_df = drop_contaminated(
        docs_df, split_continuations(benchmark_df), index_bytes=index_bytes
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(rows[1:])


def test_large_benchmark_is_searched_one_index_at_a_time(spark, monkeypatch):
    searches_per_job = []

    def materialize_spy(df):
        searches_per_job.append(
            df._jdf.queryExecution().optimizedPlan().toString().count("apply(")
        )
        return materialize(df)

    monkeypatch.setattr("barwright.llm.decontamination.materialize", materialize_spy)
    all_items_text = " ".join(
        f"{question} {answer}" for _, question, answer in ITEMS[:30]
    )
    docs_df = make_docs_df(
        spark, [(1, all_items_text), (1, all_items_text), (2, prose(80, 2))]
    )
    items_df = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    multi_pass_rows = sorted(find_leaks(docs_df, items_df, index_bytes=6_000).collect())
    assert searches_per_job == [1, 1, 0]
    assert multi_pass_rows == sorted(find_leaks(docs_df, items_df).collect())
    assert [len(row.leaks) for row in multi_pass_rows] == [30, 30, 0]


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_leaks(
        make_docs_df(spark, []), spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_docs_df(spark, [(1, prose(9, 1))]),
            spark.createDataFrame([], ITEM_SCHEMA),
        ).count()
        == 1
    )
