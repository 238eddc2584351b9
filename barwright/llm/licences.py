"""Detect the licence families declared in documents, using only DataFrame operations.

A logistic regression over unigrams and bigrams classifies each paragraph as a licence family or as
unknown. A prediction is confirmed only if the paragraph also contains most of the bigrams of one of
that family's templates.
"""

import json
import random
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.licence_templates import HARD_NEGATIVES, NOTICE_PREFIXES, TEMPLATES
from barwright.llm.text import documents, row_key

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 1_000
VARIANTS_PER_TEMPLATE = 24
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_OVERLAP = 0.7

# Words are runs of a-z, digits and non-ASCII letters. A paragraph ends at a blank line, or at a line
# break after the end of a sentence; other breaks are treated as line wrapping.
_WORD_SEPARATOR = "[^a-z0-9À-῿]+"
_PARAGRAPH_SEPARATOR = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"


@dataclass(frozen=True)
class LicenceScanner:
    """A fitted licence classifier. Only template n-grams have weights, which bounds the model size.

    ``weights`` maps each n-gram to its contribution to the log odds of each of the ``families``
    against the unknown class. The intercept is stored under the empty string.
    """

    templates: Mapping[str, Sequence[str]]
    weights: dict[str, list[float]]

    @property
    def families(self) -> list[str]:
        return list(self.templates)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        background_paragraphs: int = BACKGROUND_PARAGRAPHS,
    ) -> "LicenceScanner":
        """Train on augmented templates, hard negatives and up to ``background_paragraphs`` from the corpus.

        The last two form the unknown class. A quarter of the examples is held out to calibrate the
        temperature and the bias of that class.
        """
        spark = docs.sparkSession
        vocabulary = sorted(
            {
                ngram
                for texts in templates.values()
                for text in texts
                for ngram in _extract_ngrams(text)
            }
        )
        examples = list(
            _generate_examples(
                templates,
                _sample_background_paragraphs(docs, templates, background_paragraphs),
            )
        )
        random.Random(0).shuffle(examples)
        held_out = examples[: len(examples) // 4]
        training = examples[len(examples) // 4 :]

        vocab_set = set(vocabulary)
        rows = [
            {"label": label, "grams": sorted(_extract_ngrams(text) & vocab_set)}
            for label, text in training
        ]
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "grams", "features", binary=True
        )
        regression = LogisticRegression(
            family="multinomial", regParam=3e-4, standardization=False, maxIter=40
        )
        model = regression.fit(
            vectorizer.transform(
                _create_literal_df(spark, rows, "label int, grams array<string>")
            )
        )

        logits = np.vstack(
            [model.interceptVector.toArray(), model.coefficientMatrix.toArray().T]
        )
        log_odds = dict(zip(["", *vocabulary], logits[:, 1:] - logits[:, :1]))
        scores = np.array(
            [
                sum(
                    log_odds[ngram]
                    for ngram in sorted({"", *_extract_ngrams(text) & vocab_set})
                )
                for _, text in held_out
            ]
        )
        scale, shift = _calibrate(scores, np.array([label for label, _ in held_out]))
        return cls(
            templates,
            {
                ngram: (scale * row + shift * (not ngram)).tolist()
                for ngram, row in log_odds.items()
            },
        )

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = MIN_PROBABILITY,
        min_template_overlap: float = MIN_TEMPLATE_OVERLAP,
    ) -> DataFrame:
        """Return each row's ``doc_id``, most probable confirmed ``licence`` (or "unknown") and ``findings``.

        A finding is a paragraph, indexed from 0, whose predicted family reaches ``min_probability``.
        It is ``confirmed`` if its ``template_share`` reaches ``min_template_overlap``, and
        ``families`` lists the confirmed families. Null or empty text is unknown. Rows are classified
        independently, even if they share an id.
        """
        is_finding = F.col("probability") >= min_probability
        is_confirmed = (F.col("template_share") >= min_template_overlap).alias(
            "confirmed"
        )
        probability = F.round("probability", 6).alias("probability")
        finding = F.struct(
            "paragraph", "family", probability, "template_share", is_confirmed
        )
        confirmed_findings = F.filter("findings", lambda finding: finding.confirmed)
        best = F.array_max(
            F.transform(
                confirmed_findings,
                lambda finding: F.struct(finding.probability, finding.family),
            )
        )
        return (
            self._classify_paragraphs(docs)
            .filter(is_finding | (F.col("paragraph") == 0))
            .withColumn("template_share", F.when(is_finding, self._template_share()))
            .groupBy("row_key", "copies")
            .agg(
                F.sort_array(F.collect_list(F.when(is_finding, finding))).alias(
                    "findings"
                )
            )
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(
                "row_key.doc_id",
                F.coalesce(best["family"], F.lit(UNKNOWN)).alias("licence"),
                best["probability"].alias("probability"),
                F.sort_array(F.array_distinct(confirmed_findings["family"])).alias(
                    "families"
                ),
                "findings",
            )
        )

    def _classify_paragraphs(self, docs: DataFrame) -> DataFrame:
        """Return each paragraph's ``features``, predicted ``family`` and its ``probability``."""
        family_weights = _typed_literal(
            list(zip(*self.weights.values())), "array<array<double>>"
        )
        log_odds = F.transform(
            family_weights,
            lambda w: F.aggregate("features", F.lit(0.0), lambda acc, i: acc + w[i]),
        )
        max_log_odds = F.col("top")
        normalizer = F.aggregate(
            "log_odds",
            F.exp(-max_log_odds),
            lambda acc, x: acc + F.exp(x - max_log_odds),
        )
        return (
            self._features(docs)
            # Wrapping the log odds in a generator makes Spark evaluate them once, not once per reference.
            .withColumn("log_odds", F.explode(F.array(log_odds)))
            .withColumn("top", F.array_max("log_odds"))
            .withColumn(
                "family",
                F.element_at(
                    F.lit(self.families),
                    F.array_position("log_odds", max_log_odds).cast("int"),
                ),
            )
            .withColumn("probability", 1 / normalizer)
        )

    def _features(self, docs: DataFrame) -> DataFrame:
        """Return each paragraph's n-gram indices and the number of ``copies`` of its input row.

        Words are broadcast-joined to the vocabulary, and bigrams are looked up only for words that
        match. Every paragraph is prefixed with an empty word, which represents the intercept.
        """
        entries = {
            ngram: {"word": ngram, "single": i, "followers": {}}
            for i, ngram in enumerate(self.weights)
        }
        for bigram in [ngram for ngram in entries if " " in ngram]:
            first, second = bigram.split(" ")
            entries[first]["followers"][second] = entries.pop(bigram)["single"]
        schema = "word string, single int, followers map<string, int>"
        vocabulary = F.broadcast(
            _create_literal_df(docs.sparkSession, list(entries.values()), schema)
        )

        word_pairs = F.arrays_zip(
            "word", F.slice("word", 2, F.size("word")).alias("next")
        )
        features = F.sort_array(
            F.concat(F.collect_set("single"), F.collect_set("pair"))
        )
        return (
            _split_paragraphs(docs)
            .withColumn(
                "word", F.split(F.concat(F.lit(" "), F.lower("text")), _WORD_SEPARATOR)
            )
            .select(
                "row_key", "paragraph", F.posexplode(word_pairs).alias("place", "words")
            )
            .select("row_key", "paragraph", "place", "words.*")
            .join(vocabulary, "word")
            .select(
                "row_key",
                "paragraph",
                "place",
                "single",
                F.try_element_at("followers", "next").alias("pair"),
            )
            .groupBy("row_key", "paragraph")
            .agg(
                F.count_if(F.col("place") == 0).alias("copies"),
                features.alias("features"),
            )
        )

    def _template_share(self) -> Column:
        """Return the largest fraction of bigrams a paragraph matches in any template of its ``family``."""
        ngram_index = {ngram: i for i, ngram in enumerate(self.weights)}
        bigrams_by_family = {
            family: [
                sorted(map(ngram_index.get, _extract_bigrams(text))) for text in texts
            ]
            for family, texts in self.templates.items()
        }
        family_bigrams = _typed_literal(
            bigrams_by_family, "map<string, array<array<int>>>"
        )[F.col("family")]
        return F.array_max(
            F.transform(
                family_bigrams,
                lambda ids: F.size(F.array_intersect(ids, "features")) / F.size(ids),
            )
        )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_SEPARATOR))
    return (
        documents(docs)
        .select(row_key(), "text")
        .select("row_key", paragraphs.alias("paragraph", "text"))
    )


def _sample_background_paragraphs(
    docs: DataFrame, templates: Mapping[str, Sequence[str]], max_paragraphs: int
) -> list[str]:
    """Sample paragraphs of typical length, excluding those that resemble a template."""
    sampled = (
        _split_paragraphs(
            docs.sample(min(1.0, max_paragraphs / max(docs.count(), 1)), seed=0)
        )
        .filter(F.length("text").between(1, 2_000))
        .select("text")
        .orderBy(F.xxhash64("text"))
        .limit(max_paragraphs)
    )
    template_bigrams = [
        _extract_bigrams(text) for texts in templates.values() for text in texts
    ]
    sampled = [(text, _extract_bigrams(text)) for (text,) in sampled.collect()]
    return [
        text
        for text, bigrams in sampled
        if all(
            2 * len(bigrams & template) < len(template) for template in template_bigrams
        )
    ]


def _generate_examples(
    templates: Mapping[str, Sequence[str]], background: list[str]
) -> Iterator[tuple[int, str]]:
    """Yield (label, text) examples. Label 0 is the unknown class, and the families follow in order."""
    rng = random.Random(0)
    yield from ((0, text) for text in background + [""] * VARIANTS_PER_TEMPLATE)
    for label, class_templates in enumerate([HARD_NEGATIVES, *templates.values()]):
        for template in list(class_templates) * VARIANTS_PER_TEMPLATE:
            words = _words(
                template.lower().replace(
                    "licensed under", rng.choice(["licensed under", *NOTICE_PREFIXES])
                )
            )
            # Negative example: isolated, shuffled words from a notice do not declare a licence.
            yield 0, " x ".join(rng.sample(words, min(len(words), rng.randint(1, 3))))
            if len(words) > 12:
                words = words[rng.randint(0, 2) : len(words) - rng.randint(0, 2)]
            context = (
                rng.choice(background) if background and rng.random() < 0.5 else ""
            )
            yield label, " ".join([context, *words])


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Grid-search the scale and shift of the log odds that minimize held-out cross-entropy.

    As in Platt scaling, the targets are smoothed to avoid overconfidence on perfectly separable examples.
    """
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = np.eye(scores.shape[1] + 1)[labels] * (1 - smoothing) + smoothing / (
        scores.shape[1] + 1
    )

    def loss(params: tuple[float, float]) -> float:
        logits = np.pad(params[0] * scores + params[1], ((0, 0), (1, 0)))
        return (
            np.logaddexp.reduce(logits, axis=1) - (targets * logits).sum(axis=1)
        ).mean()

    return min(
        (
            (scale, shift)
            for scale in np.geomspace(0.5, 2, 9)
            for shift in np.linspace(-2, 2, 9)
        ),
        key=loss,
    )


def _words(text: str) -> list[str]:
    return [word for word in re.split(_WORD_SEPARATOR, text.lower()) if word]


def _extract_bigrams(text: str) -> set[str]:
    return {" ".join(pair) for pair in pairwise(_words(text))}


def _extract_ngrams(text: str) -> set[str]:
    return {*_words(text), *_extract_bigrams(text)}


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Embed rows as a literal in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(_typed_literal(rows, f"array<struct<{schema}>>"))
    )
