from fractions import Fraction
from itertools import combinations

import pytest

from barwright.llm.near_duplicates import JaccardJoin
from barwright.llm.similar_pairs import find_similar_pairs
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    make_docs_df,
    replace_words,
    make_edge_case_rows,
    prose,
    split_words,
)

NEAR_DUPLICATE_TEXTS = [replace_words(prose(200, 1), i % 8, i) for i in range(40)]
TEXT_VARIANTS = [
    replace_words(prose(size, size), changes, changes)
    for size in (9, 60, 131, 260)
    for changes in range(6)
]
# Three of four shingles are shared, so the Jaccard similarity is exactly at the threshold.
THRESHOLD_TEXTS = ["a b c d e f g", "a b c d e f g h", "A  b c d e f g"]
ROWS = [
    *enumerate(
        NEAR_DUPLICATE_TEXTS + TEXT_VARIANTS + THRESHOLD_TEXTS + TEXT_VARIANTS[:8]
    ),
    (3, TEXT_VARIANTS[-1] + " more"),
    *make_edge_case_rows(),
]


def reference_similar_pairs(rows):
    rows = sorted({(doc_id, text or "") for doc_id, text in rows if doc_id is not None})
    min_id_by_text = {
        text: doc_id for doc_id, text in reversed(rows) if split_words(text)
    }
    shingle_sets, pairs = [], {}
    for text, doc_id in min_id_by_text.items():
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            (doc_id, {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))})
        )
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap, key = len(left & right), (
            min(left_id, right_id),
            max(left_id, right_id),
        )
        similarity = Fraction(overlap, len(left) + len(right) - overlap)
        if left_id != right_id and similarity >= Fraction(3, 4):
            pairs[key] = max(float(similarity), pairs.get(key, 0))
    members = [(doc_id, min_id_by_text.get(text, doc_id)) for doc_id, text in rows]
    return sorted(members), sorted(
        (*key, similarity) for key, similarity in pairs.items()
    )


@pytest.mark.parametrize("block_documents", [7, 512])
def test_pairs_and_members_match_brute_force(spark, block_documents):
    members, pairs = reference_similar_pairs(ROWS)
    assert len(pairs) > 100 and {0.75, 1.0} <= {similarity for *_, similarity in pairs}
    result = find_similar_pairs(
        make_docs_df(spark, ROWS), JaccardJoin(block_documents=block_documents)
    )
    assert collect_sorted_rows(result.members) == members
    assert collect_sorted_rows(result.pairs) == pairs


@pytest.mark.parametrize("copies", [0, 2_000])
def test_exact_duplicates_and_empty_input_produce_no_pairs(spark, copies):
    result = find_similar_pairs(
        make_docs_df(spark, list(enumerate([prose(30, 1)] * copies)))
    )
    assert collect_sorted_rows(result.members) == [
        (doc_id, 0) for doc_id in range(copies)
    ]
    assert result.pairs.isEmpty()
