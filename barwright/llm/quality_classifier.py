"""Train a document quality classifier from labels and use it to score a corpus."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.numeric import ColumnOrName
from barwright.llm.byte_network import ByteNetwork, train_network
from barwright.llm.text import to_text_array, documents, make_text_udf
from barwright.locations import Location

MAX_SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 48 * 2**20
SAMPLE_TEXT_BYTES = 2**16
TRAINING_STEPS = 600
ACCEPT_SCORE = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """A fixed-size (about 200 kB) byte-level convolutional network whose only input is the text."""

    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = MAX_SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        sample_text_bytes: int = SAMPLE_TEXT_BYTES,
        steps: int = TRAINING_STEPS,
    ) -> "QualityClassifier":
        """Train on ``labels.quality`` (0 or 1) using a bounded sample of whole texts, selected by id hash.

        The sample is capped at ``sample_rows`` texts and ``sample_bytes``, and skips texts longer than
        ``sample_text_bytes``. Null ids, null labels and ids with conflicting labels are excluded.
        If an id has several texts, the one that sorts first is used. If there are no negative
        labels, the classifier accepts all texts.
        """
        id_hash = F.xxhash64("doc_id")
        sampled_labels = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
            .filter("label = highest")
            .join(docs.select("doc_id"), "doc_id", "left_semi")
            .orderBy(id_hash)
            .limit(sample_rows)
        )
        sample = (
            documents(docs)
            .filter(F.octet_length("text") <= sample_text_bytes)
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
            .withColumn(
                "bytes_so_far",
                F.sum(F.octet_length("text")).over(Window.orderBy(id_hash)),
            )
            .filter(F.col("bytes_so_far") <= sample_bytes)
            .toArrow()
            .sort_by("doc_id")
        )
        return cls(
            train_network(
                to_text_array(sample["text"]), sample["label"].to_numpy(), steps
            )
        )

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that a text is high quality, using all of its bytes. Null is scored as empty."""
        network = self.network
        return make_text_udf(
            lambda texts: pa.array(network.probabilities(texts)), "double"
        )(text)

    def accepted(self, docs: DataFrame, threshold: float = ACCEPT_SCORE) -> DataFrame:
        """Return the rows whose text scores at least ``threshold``, unchanged. Rows are scored independently."""
        return docs.filter(self.score() >= threshold)

    def save(self, file: Location) -> None:
        """Write the weights to a new JSON file."""
        file.create_text(
            json.dumps(
                {
                    name: weights.tolist()
                    for name, weights in self.network._asdict().items()
                }
            )
        )

    @classmethod
    def load(cls, file: Location) -> "QualityClassifier":
        network = ByteNetwork(
            **{
                name: np.array(weights)
                for name, weights in json.loads(file.read_text()).items()
            }
        )
        return cls(network._replace(filters=network.filters.astype(np.float32)))
