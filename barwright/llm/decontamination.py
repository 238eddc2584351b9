"""Finding the training documents that contain benchmark items.

Every passage of every document is a query against a BM25 index of the items. What it retrieves is
verified word for word, against the item's question and against its answer.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import bounds_of, covered, owners, ranges, window_hashes
from barwright.llm.bm25 import Bm25Index
from barwright.llm.broadcasts import share
from barwright.llm.text import Words, as_texts, documents, row_key, text_function
from barwright.scaling.scratch import materialize

# Passages have twice this many words and overlap by half, so each run of this many lies whole in one.
STRIDE_WORDS = 32

# Items are indexed in overlapping stretches, so that a passage which quotes only a part still scores high.
ENTRY_WORDS = 14
ENTRY_STRIDE = 5

INDEX_BYTES = 32 * 2**20

_LEAK = pa.struct(
    {
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)
_LEAKS = "array<struct<item_id long, score double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakRule:
    """When a document counts as containing an item.

    A passage retrieves an item if, for some stretch of it, it has ``min_score`` of the BM25 score
    that the stretch's own words would get. The overlap of a question or answer is then the share of
    its words that lie in runs of ``run_words`` found around the retrieving passages; a shorter one
    must occur whole, and an empty one has overlap 1. The item has leaked if both overlaps reach
    ``min_overlap``, or if ``telling_words`` of it occur in a row. Case and punctuation never matter,
    and an item of fewer than ``run_words`` words is no evidence of anything.
    """

    min_score: float = 0.6
    run_words: int = 4
    min_overlap: float = 0.5
    telling_words: int = 13


def split_continuations(benchmark: DataFrame, answer_share: float = 0.25) -> DataFrame:
    """Turn items that are one ``text`` into a ``question`` and, from its last words, an ``answer``."""
    words = F.split(F.trim("text"), r"\s+")
    asked = F.ceil(F.size(words) * (1 - answer_share)).cast("int")
    return benchmark.select(
        "item_id",
        F.array_join(F.slice(words, 1, asked), " ").alias("question"),
        F.array_join(F.slice(words, asked + 1, F.size(words)), " ").alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Per row: ``doc_id``, whether it is ``contaminated``, and its ``leaks`` in order of ``item_id``.

    ``items`` has ``item_id``, ``question`` and ``answer``; nulls are empty and repeated rows count
    once. Every row is judged alone, whatever its id. A null or empty text is clean, and so is every
    text if there are no items.

    The items are measured first. Up to ``index_bytes`` of them are one broadcast index, and nothing
    is shuffled. More are searched in one pass over the corpus per index, so no task holds two.
    """
    found = _with_leaks(documents(docs), items, rule, index_bytes)
    return found.select(
        "row.doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """The rows, unchanged, that ``find_leaks`` finds clean."""
    return (
        _with_leaks(docs, items, rule, index_bytes)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule, index_bytes: int
) -> DataFrame:
    """Each ``row`` as a struct, beside the ``leaks`` in its text."""
    parts = (
        F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
        for name in ("question", "answer")
    )
    items = items.select(F.col("item_id").cast("bigint"), *parts).distinct()
    size = (
        items.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 0
    )
    indexes = size // index_bytes + 1
    row = F.struct("*").alias("row")
    blocks = (
        items.filter(F.pmod(F.xxhash64("*"), F.lit(indexes)) == number)
        for number in range(indexes)
    )
    matchers = (
        share(items.sparkSession, _Matcher(block.toArrow(), rule)) for block in blocks
    )
    if indexes == 1:
        return docs.select(row, _search(next(matchers)).alias("leaks"))

    passes = []
    for matcher in matchers:
        passes.append(
            materialize(
                docs.select(row_key(), F.explode(_search(matcher)).alias("leak"))
            )
        )
        matcher.destroy()
    leaks = F.sort_array(F.collect_set("leak")).alias("leaks")
    hits = materialize(reduce(DataFrame.union, passes).groupBy("row_key").agg(leaks))
    joined = docs.select(row, row_key()).join(hits, "row_key", "left")
    return joined.select("row", F.coalesce("leaks", F.array()).alias("leaks"))


def _search(matcher: Broadcast) -> Column:
    leaks = text_function(lambda texts: matcher.value.leaks(texts), _LEAKS)(
        F.make_valid_utf8("text")
    )
    return F.sort_array(F.array_distinct(leaks))


class _Matcher:
    """Some items, and an index with one entry for each of their stretches."""

    def __init__(self, items: pa.Table, rule: LeakRule) -> None:
        items = items.sort_by([(name, "ascending") for name in items.column_names])
        in_turn = np.arange(2 * len(items)).reshape(2, -1).T.ravel()
        words = Words.terms(
            pa.concat_arrays(
                [as_texts(items["question"]), as_texts(items["answer"])]
            ).take(in_turn)
        )
        self._rule = rule
        self._item_ids = items["item_id"].to_pylist()
        self._words = words.hashes()
        self._bounds = words.bounds

        sizes = np.diff(words.bounds[::2])
        spare = np.maximum(sizes - ENTRY_WORDS, 0)
        stretches = (-(-spare // ENTRY_STRIDE) + 1) * (sizes >= rule.run_words)
        item = self._item_of_entry = owners(stretches)
        firsts = words.bounds[2 * item] + np.minimum(
            ranges(0, stretches) * ENTRY_STRIDE, spare[item]
        )
        lengths = (sizes - spare)[item]
        self._index = Bm25Index.build(
            self._words[ranges(firsts, lengths)], lengths, rule.min_score
        )

    def leaks(self, texts: pa.LargeStringArray) -> pa.ListArray:
        words = Words.terms(texts)
        hashes = words.hashes()
        found = [[] for _ in range(len(texts))]
        for (text, item), scores in self._retrieve(words, hashes).items():
            reach = self._bounds[2 * item + 2] - self._bounds[2 * item]
            first = max(min(scores) * STRIDE_WORDS - reach, 0)
            stop = (max(scores) + 2) * STRIDE_WORDS + reach
            nearby = hashes[words.bounds[text] : words.bounds[text + 1]][first:stop]
            if overlaps := self._verify(item, nearby):
                found[text].append(
                    (self._item_ids[item], round(max(scores.values()), 9), *overlaps)
                )
        return pa.array(found, pa.list_(_LEAK))

    def _retrieve(
        self, words: Words, hashes: np.ndarray
    ) -> dict[tuple[int, int], dict[int, float]]:
        """For each text and item, the score of every passage that retrieves it."""
        terms = self._index.terms.get_indexer(hashes)
        known = np.flatnonzero(terms >= 0)
        text = owners(words.counts)[known]
        passages = np.maximum(-(-words.counts // STRIDE_WORDS) - 1, 1)
        firsts = bounds_of(passages)
        text_of = owners(passages)
        stride = (known - words.bounds[text]) // STRIDE_WORDS
        queries = np.concatenate(
            [
                firsts[text] + (stride - back).clip(0, passages[text] - 1)
                for back in (0, 1)
            ]
        )
        retrieved = defaultdict(dict)
        for query, entry, score in self._index.search(
            queries, np.tile(terms[known], 2)
        ):
            scores = retrieved[text_of[query], self._item_of_entry[entry]]
            passage = query - firsts[text_of[query]]
            scores[passage] = max(score, scores.get(passage, 0))
        return retrieved

    def _verify(self, item: int, nearby: np.ndarray) -> list[float] | None:
        """The overlaps of the question and the answer, if they amount to a leak."""
        rule = self._rule
        parts = [
            self._words[self._bounds[part] : self._bounds[part + 1]]
            for part in (2 * item, 2 * item + 1)
        ]
        overlaps = [_overlap(part, nearby, rule.run_words) for part in parts]
        leaked = min(overlaps) >= rule.min_overlap or len(
            _shared_runs(np.hstack(parts), nearby, rule.telling_words)
        )
        return overlaps if leaked else None


def _overlap(part: np.ndarray, nearby: np.ndarray, run_words: int) -> float:
    width = min(run_words, len(part))
    if not width:
        return 1.0
    return float(covered(_shared_runs(part, nearby, width), width, len(part)).mean())


def _shared_runs(part: np.ndarray, nearby: np.ndarray, width: int) -> np.ndarray:
    own = window_hashes(part, width)
    found = np.sort(window_hashes(nearby, width))
    return np.flatnonzero(found.searchsorted(own, "right") > found.searchsorted(own))
