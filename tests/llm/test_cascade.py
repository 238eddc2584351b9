from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from barwright.llm import quality_rules
from barwright.llm.cascade import (
    Step,
    find_first_rejections,
    order_rules,
    plan_cascade,
    screen_documents,
)
from barwright.llm.text import to_text_array
from tests.llm.corpus import make_docs_df, make_edge_case_rows, prose, split_words

# One synthetic low-quality text per rule.
LOW_QUALITY_TEXTS = {
    "odd_word_length": " ".join(word * 12 for word in prose(40, 1).split()),
    "few_letters": " ".join(str(i * 7919) for i in range(40)),
    "stuttering": " ".join(f"{word} {word}" for word in prose(40, 2).split()),
    "repeated_lines": "".join(
        f"{word}\nplease subscribe today\n" for word in prose(20, 3).split()
    ),
    "teasers": "".join(
        f"{' '.join(prose(8, seed).split())}...\n" for seed in range(10, 15)
    ),
    "shouting": prose(40, 4).upper(),
    "symbol_heavy": "## ".join(prose(40, 5).split()),
}


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_reference(spark):
    phrase = " ".join(prose(15, 20).split())
    borderline = [
        prose(19, 21),
        prose(20, 22),
        "la " * 9,
        *(f"{phrase} {prose(n, 23)} {phrase}" for n in (69, 70)),
    ]
    rows = [
        *enumerate([*borderline, *LOW_QUALITY_TEXTS.values(), phrase, phrase]),
        *make_edge_case_rows(),
    ]
    screened = screen_documents(make_docs_df(spark, rows)).collect()
    assert Counter(row[:7] for row in screened) == Counter(
        (key, *reference_statistics(text)) for key, text in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None)
        for row in screened
    )
    assert {
        row.doc_id for row in screened if row.kept and row.doc_id in range(100)
    } == {1, 4}


@pytest.mark.parametrize("rule", quality_rules.RULES, ids=lambda rule: rule.__name__)
def test_each_rule_rejects_only_low_quality_text(rule):
    texts = [
        None,
        LOW_QUALITY_TEXTS[rule.__name__],
        "",
        " \n",
        *(prose(20 + i, i) for i in range(200)),
    ]
    assert np.flatnonzero(rule(to_text_array(texts))).tolist() == [1]
    assert not rule(to_text_array([""])).any()


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rejections = np.array(
        [[1, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1], [0, 0, 0, 0]], bool
    )
    steps = order_rules(
        "abcd", rejections, np.array([40, 30, 10, 20]), np.array([2.0, 1.0, 30.0, 5.0])
    )
    assert [(step.rule, step.rejection_rate) for step in steps] == [
        ("b", 0.4),
        ("d", 1 / 6),
        ("c", 0.6),
        ("a", 0),
    ]


def test_plan_starts_with_most_selective_rule_on_sample(spark):
    rows = [(i, prose(50, i).upper() if i % 2 else prose(50, i)) for i in range(400)]
    first = plan_cascade(make_docs_df(spark, rows), sample_rows=200)[0]
    assert (
        first.rule is quality_rules.shouting
        and 0.3 < first.rejection_rate < 0.7
        and first.seconds_per_text > 0
    )


def test_cascade_short_circuits_after_first_rejection():
    evaluated = []

    def late(texts):
        evaluated.extend(texts.to_pylist())
        return pc.equal(texts, "b").to_numpy(zero_copy_only=False)

    steps = [Step(quality_rules.shouting, 0, 0), Step(late, 0, 0)]
    rule_names = find_first_rejections(
        steps, to_text_array(["A", "b", "c", "d"]), np.array([True, True, True, False])
    )
    assert (rule_names.tolist(), evaluated) == (
        ["shouting", "late", None, None],
        ["b", "c"],
    )


def test_empty_input_returns_no_rows(spark):
    assert screen_documents(make_docs_df(spark, [])).isEmpty()
