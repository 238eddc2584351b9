"""A short-circuit cascade of quality rules, ordered by rejection rate per unit of CPU time."""

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.quality_rules import RULES, Rule, compute_text_statistics
from barwright.llm.text import documents, row_chunks

SAMPLE_ROWS = 4_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_SCREENING_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, rejected_by string"
)


@dataclass(frozen=True)
class Step:
    """A rule, its cost, and its rejection rate on the sampled texts that pass all earlier steps."""

    rule: Rule
    seconds_per_text: float
    rejection_rate: float


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Step]:
    """Order the rules by profiling them on the executors with about ``sample_rows`` texts.

    Sampling affects only the rule order, which affects only the run time and which rule is reported
    when several fail. If the sample is empty, the original order is preserved.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in row_chunks(batches):
            verdicts, costs = [], []
            for rule in rules:
                start_time = time.thread_time()
                verdicts.append(rule(texts))
                costs.append((time.thread_time() - start_time) / len(texts))
            yield pa.record_batch(
                {
                    "verdicts": np.transpose(verdicts).tolist(),
                    "costs": [costs] * len(texts),
                }
            )

    profile_rows = (
        documents(docs)
        .sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
        .mapInArrow(profile_rules, "verdicts array<boolean>, costs array<double>")
        .groupBy("verdicts")
        .agg(
            F.count("*"),
            F.array(*(F.sum(F.col("costs")[index]) for index in range(len(rules)))),
        )
        .collect()
    )
    if not profile_rows:
        return [Step(rule, 0.0, 0.0) for rule in rules]
    verdicts, counts, seconds = map(np.array, zip(*profile_rows))
    return order_rules(rules, verdicts, counts, seconds.sum(axis=0) / counts.sum())


def order_rules(
    rules: Sequence[Rule], verdicts: np.ndarray, counts: np.ndarray, costs: np.ndarray
) -> list[Step]:
    """Order the rules greedily by rejections per second on the remaining texts.

    ``counts[i]`` is the number of sampled texts with the rule results ``verdicts[i]``. Rejected texts
    are excluded after each step, so redundant rules run late. Ties go to the cheaper rule.
    """
    steps, pending = [], list(range(len(rules)))
    while pending:
        rejection_rates = counts @ verdicts / max(counts.sum(), 1)
        rejections_per_second = rejection_rates / np.maximum(costs, 1e-12)
        best = min(
            pending, key=lambda index: (-rejections_per_second[index], costs[index])
        )
        steps.append(
            Step(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        pending.remove(best)
        counts = counts * ~verdicts[:, best]
    return steps


def find_first_rejections(
    steps: Sequence[Step], texts: pa.LargeStringArray, mask: np.ndarray
) -> np.ndarray:
    """Return the name of the first rule to reject each text selected by ``mask``, or None. Later rules are skipped."""
    rule_names = np.full(len(texts), None)
    remaining = np.flatnonzero(mask)
    for step in steps:
        if not len(remaining):
            break
        rejected = step.rule(texts.take(remaining))
        rule_names[remaining[rejected]] = step.rule.__name__
        remaining = remaining[~rejected]
    return rule_names


def screen_documents(docs: DataFrame, steps: Sequence[Step] | None = None) -> DataFrame:
    """Return each row's ``doc_id``, text statistics and screening result, in one pass without a shuffle.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty texts) or with over
    30% of their words in repeated 8-grams. All other texts go through the cascade, which is planned
    on ``docs`` unless ``steps`` is given. ``rejected_by`` names the first failing rule, and ``kept``
    flags texts that pass every check. Rows are evaluated independently, regardless of ``doc_id``.
    """
    steps = plan_cascade(docs) if steps is None else steps

    def screen_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in row_chunks(batches):
            stats = compute_text_statistics(texts)
            n_words = stats["n_words"]
            base_failed = (n_words < MIN_WORDS) | (
                100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
            )
            rejected_by = pa.array(
                find_first_rejections(steps, texts, ~base_failed), pa.string()
            )
            passed = ~base_failed & rejected_by.is_null().to_numpy(zero_copy_only=False)
            result = {
                "base_failed": base_failed,
                "kept": passed,
                "rejected_by": rejected_by,
            }
            yield pa.record_batch({"doc_id": rows["doc_id"], **stats, **result})

    return documents(docs).mapInArrow(screen_partition, _SCREENING_SCHEMA)
