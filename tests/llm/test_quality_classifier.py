from collections import Counter

import numpy as np
import pytest

from barwright.llm.byte_network import ByteNetwork, train_network
from barwright.llm.quality_classifier import QualityClassifier
from barwright.llm.text import to_text_array
from tests.llm.corpus import make_docs_df, make_edge_case_rows, prose


def spoiled(text, seed):
    """Return the text with synthetic spam appended."""
    return text + " " + "$$$ ".join(prose(12, seed).upper().split())


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (i, prose(i % 90, i) if i % 4 else spoiled(prose(i % 90, i), -i))
        for i in range(400)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(400)] + [
        (1, 0),
        (2, 1),
        (None, 0),
        (3, None),
        (777, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    return QualityClassifier.fit(
        make_docs_df(spark, rows + make_edge_case_rows()),
        labels,
        sample_rows=300,
        steps=150,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param + rng.normal(0, 0.2, param.shape) for param in ByteNetwork.untrained())
    )
    texts = to_text_array([prose(40, 1), "", prose(3, 2), prose(25, 3)])
    labels = np.array([1, 0, 0, 1])

    def loss(model):
        return -np.log(np.abs(1 - labels - model.probabilities(texts))).mean()

    for name, gradient in network.gradients(texts, labels)._asdict().items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = loss(
            network._replace(**{name: getattr(network, name) + perturbation})
        ) - loss(network)
        assert loss_delta == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        ), name


def test_detects_trailing_spam_in_unseen_texts(classifier):
    clean = [prose(20 + i, 1_000 + i) for i in range(100)]
    assert (classifier.network.probabilities(to_text_array(clean)) >= 0.7).all()
    assert (
        classifier.network.probabilities(
            to_text_array([spoiled(text, 1) for text in clean])
        )
        < 0.7
    ).all()


def test_long_text_is_scored_in_full_and_independently_of_its_batch(classifier):
    text = prose(30_000, 5)
    single_score = classifier.network.probabilities(to_text_array([text]))[0]
    _, batched_score, spam_score = classifier.network.probabilities(
        to_text_array(["$$$", text, spoiled(text, 1)])
    )
    assert (
        batched_score == pytest.approx(single_score)
        and spam_score < single_score - 1e-3
    )


def test_scores_edge_case_rows_and_preserves_accepted_rows(spark, classifier):
    docs = make_docs_df(spark, make_edge_case_rows() + [(1, spoiled("", 1))])
    scored = docs.select("doc_id", "text", classifier.score()).collect()
    scores = {text: score for _, text, score in scored}
    assert all(0 <= score <= 1 for score in scores.values()) and scores[
        None
    ] == pytest.approx(scores[""])
    accepted_df = classifier.accepted(docs)
    assert accepted_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in accepted_df.collect()) == Counter(
        row[:2] for row in scored if row[2] >= 0.7
    )


def test_save_and_load_preserves_scores(classifier, folder):
    classifier.save(folder / "quality.json")
    texts = to_text_array([prose(50, 1), ""])
    loaded = QualityClassifier.load(folder / "quality.json")
    assert (
        loaded.network.probabilities(texts).tolist()
        == classifier.network.probabilities(texts).tolist()
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_always_predicts_that_class(label):
    network = train_network(
        to_text_array(["a", "b"]), np.array([label, label]), steps=5
    )
    assert network.probabilities(to_text_array(["", "anything"])).round().tolist() == [
        label,
        label,
    ]


def test_accepts_all_documents_when_training_set_is_empty(spark):
    unfitted = QualityClassifier.fit(
        make_docs_df(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    )
    assert unfitted.accepted(make_docs_df(spark, [])).isEmpty()
    assert unfitted.accepted(make_docs_df(spark, [(1, None), (2, "$$$")])).count() == 2
