import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from barwright.llm import partenum
from barwright.llm.arrays import sizes_to_offsets
from barwright.llm.near_duplicates import JaccardJoin
from barwright.scaling import joins
from barwright.scaling.graphs import DisjointSets
from barwright.scaling.scratch import materialize
from barwright.session import default_settings
from tests.llm.corpus import (
    ascii_lower,
    make_docs_df,
    replace_words,
    make_edge_case_rows,
    prose,
    split_words,
)


def reference_components(rows, join):
    shingle_sets = []
    for doc_id, text in rows:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - join.shingle_words + 1, bool(words)))
        shingle_sets.append(
            (
                doc_id,
                {tuple(words[start : start + join.shingle_words]) for start in starts},
            )
        )
    components = DisjointSets()
    for (id_a, set_a), (id_b, set_b) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(set_a & set_b)
        if overlap and overlap >= join.threshold * (len(set_a) + len(set_b) - overlap):
            components.link(id_a, id_b)
    return Counter(
        (doc_id, len(shingles), components.root(doc_id))
        for doc_id, shingles in shingle_sets
    )


def families(count):
    """Generate duplicates, edits and truncations of varying-length texts, with many pairs near the threshold."""
    texts = []
    for i in range(count):
        n_words = int(3 * 1.2**i)
        text = prose(n_words, i)
        texts += [text, text.replace("a", "A")]
        texts += [
            replace_words(text, n_words * rate // 1000, i + rate)
            for rate in (26, 29, 32)
        ]
        texts += [
            " ".join(text.split()[: 4 + (n_words - 4) * 3 // 4 + delta])
            for delta in (-1, 0, 1)
        ]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def compute_pivots_by_set(sets, threshold):
    """Return each set's pivots by running the three signature steps on a single chunk and bucket."""
    signatures, _, counts = partenum.sign(
        np.concatenate(sets), sizes_to_offsets(list(map(len, sets))), threshold, 1
    )
    buckets, shared_signatures = partenum.count_bucket_signatures(
        np.zeros(len(counts), np.int64), counts
    )
    pivots = defaultdict(set)
    for row, pivot in zip(
        *partenum.choose_pivots(signatures, buckets, shared_signatures)
    ):
        pivots[row].add(pivot)
    return pivots


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("domain", [2**64, 2**61, 2**40])
def test_sets_at_threshold_share_a_pivot_regardless_of_feature_skew(threshold, domain):
    rng, sets = np.random.default_rng(0), []
    for union_size in [*range(1, 200), *rng.integers(200, 1_500, 150)]:
        features = rng.integers(0, domain, union_size, np.uint64)
        n_differing = int(union_size * (1 - threshold))
        split_index = rng.choice(
            [0, n_differing // 2, rng.integers(0, n_differing + 1)]
        )
        sets += [
            features[split_index:],
            np.delete(features, slice(split_index, n_differing)),
        ]
    pivots = compute_pivots_by_set(sets, threshold)
    assert all(pivots[row] & pivots[row + 1] for row in range(0, len(sets), 2))


def test_shared_boilerplate_does_not_create_candidate_pairs():
    rng = np.random.default_rng(0)
    boilerplate = rng.integers(0, 2**64, 100, np.uint64)
    sets = [
        np.append(boilerplate, rng.integers(0, 2**64, 250, np.uint64))
        for _ in range(300)
    ]
    assert not compute_pivots_by_set(sets, Fraction(3, 4))


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(3, Fraction(3, 5))], ids=["default", "loose"]
)
def test_components_match_all_pairs_reference(spark, join):
    rows = (
        families(36)
        + make_edge_case_rows()
        + [(9_102, prose(22, 11)), (9_200, "ONE"), (9_201, "two words")]
    )
    assert Counter(
        map(tuple, join.components(make_docs_df(spark, rows)).collect())
    ) == reference_components(rows, join)


def test_splitting_candidate_groups_into_blocks_preserves_components(spark):
    base_text, passage = prose(150, 1), prose(100, 2)
    texts = [base_text] * 30 + [
        replace_words(base_text, 1 + i % 7, i) for i in range(60)
    ]
    texts += [f"{passage} {prose(18, 100 + i // 2)} end{i}" for i in range(60)]
    random.Random(2).shuffle(texts)
    rows = list(enumerate(texts))
    join = JaccardJoin(block_documents=5, bucket_text_bytes=1_000)
    assert Counter(
        map(tuple, join.components(make_docs_df(spark, rows)).collect())
    ) == reference_components(rows, join)


def test_duplicate_clusters_just_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    row_counts, compare = [], JaccardJoin._compare
    monkeypatch.setattr(
        JaccardJoin,
        "_compare",
        lambda *args: row_counts.append(args[1].count()) or compare(*args),
    )
    passage = prose(100, 2)
    rows = [(i, f"{passage} {prose(17, i % 2)}") for i in range(400)]
    results = (
        JaccardJoin(block_documents=20).components(make_docs_df(spark, rows)).collect()
    )
    assert all(row.component_id == row.doc_id % 2 for row in results)
    assert sum(row_counts) < 3 * len(rows)


def test_dedup_keeps_one_unchanged_row_per_component(spark):
    text = prose(100, 1)
    rows = [
        (5, text),
        (2, replace_words(text, 1, 1)),
        (2, replace_words(text, 1, 1)),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs_df = make_docs_df(spark, rows)
    deduped_df = JaccardJoin().keep_first(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(rows[2:])


@pytest.mark.parametrize("few_copies", [True, False])
def test_dedup_never_sorts_and_avoids_shuffle_for_few_duplicates(
    spark, monkeypatch, few_copies
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10 if few_copies else 9)
    docs_df = materialize(
        make_docs_df(spark, [(i, prose(30, i % 20)) for i in range(30)])
    )
    deduped_df = JaccardJoin().keep_first(docs_df)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert sorted(row.doc_id for row in deduped_df.collect()) == list(range(20))
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan
    assert ("Exchange hashpartitioning" not in plan) == few_copies


def test_duplicate_id_keeps_min_text_only_if_it_is_component_root(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (3, "d"),
        (3, None),
        (None, "a"),
        (None, "a"),
    ]
    deduped_df = JaccardJoin().keep_first(make_docs_df(spark, rows))
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        [(1, "a"), (3, None), (None, "a"), (None, "a")]
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(make_docs_df(spark, [])).isEmpty()
