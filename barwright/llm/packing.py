"""Pack documents into fixed-length training sequences with little padding and few splits.

Only a histogram of lengths is collected to the driver. The packing patterns chosen from it reserve
slots for each length class, and the n-th piece of a class is assigned to that class's n-th slot.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges
from barwright.llm.broadcasts import broadcast_with_code
from barwright.llm.cutting_stock import Pattern, choose_patterns
from barwright.llm.text import (
    unflatten_bytes,
    documents,
    releases_memory,
    row_chunks,
    limit_arrow_batch_size,
)
from barwright.llm.tokens import DocumentEncoder
from barwright.scaling.ranking import number_large_groups
from barwright.scaling.scratch import materialize

SEQUENCE_TOKENS = 4096
LENGTH_CLASSES = 512

_PLACE_COLUMNS = ("width", "first_rank", "end_rank", "per_sequence", "first_sequence")


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document and split it every ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``doc_tokens``
    and the token ``ids`` as little-endian uint32. Empty text encodes to just the end token.
    Duplicate rows and rows with null ids are encoded like any others.
    """
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    @releases_memory
    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in row_chunks(batches):
            token_ids, offsets = broadcast_encoder.value.encode(texts)
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // capacity)
            row_indices = segment_ids(piece_counts)
            starts = concat_ranges(0, piece_counts) * capacity
            lengths = np.minimum(token_counts[row_indices] - starts, capacity)
            payload = unflatten_bytes(token_ids, sizes_to_offsets(lengths)).cast(
                pa.binary()
            )
            yield pa.record_batch(
                [
                    rows["doc_id"].take(row_indices),
                    starts,
                    lengths,
                    token_counts[row_indices],
                    payload,
                ],
                ["doc_id", "start", "length", "doc_tokens", "ids"],
            )

    return documents(docs).mapInArrow(
        encode_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, n_classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each piece a ``sequence_id``, consecutive from 0, and an ``offset`` within that sequence.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns pass
    through, and the two output columns are overwritten if present. Lengths are rounded up to a
    multiple of ``capacity / n_classes``, wasting half that step per piece on average. Within a class,
    pieces are ranked by ``doc_id`` and ``start``; duplicate pieces each get their own slot.
    """
    n_classes = min(n_classes, capacity)
    nested = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    with limit_arrow_batch_size(pieces.sparkSession):
        indexed_pieces = materialize(
            nested.withColumn("serial", F.monotonically_increasing_id())
        )
    sizes = indexed_pieces.select(
        "serial", "piece.doc_id", "piece.start", "piece.length"
    ).withColumn(
        "width", F.expr(f"(length * {n_classes} + {capacity - 1}) div {capacity}")
    )
    is_valid_length = F.col("length").between(1, capacity)
    demand = dict(
        sizes.groupBy(F.when(is_valid_length, F.col("width"))).count().collect()
    )
    if None in demand:
        raise ValueError(
            f"{demand[None]} pieces do not have a length from 1 to {capacity}"
        )

    assignments = F.broadcast(
        _build_pattern_assignments(
            pieces.sparkSession, choose_patterns(demand, n_classes)
        )
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("width"), "rank")
    layout = (
        number_large_groups(sizes, ["width"], ["doc_id", "start", "length", "serial"])
        .withColumn("rank", F.col("position") - 1)
        .join(assignments, "width")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .select(
            "serial",
            "sequence_id",
            (F.sum("length").over(sequence_window) - F.col("length")).alias("offset"),
        )
    )
    return indexed_pieces.join(layout, "serial").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its padded ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_pattern_assignments(
    spark: SparkSession, patterns: list[Pattern]
) -> DataFrame:
    """Map each width's rank ranges to patterns. The table size is bounded by the number of length classes."""
    rows = []
    next_rank = Counter()
    next_sequence_id = 0
    for items, n_bins in patterns:
        for width, per_sequence in items.items():
            rows.append(
                (
                    width,
                    next_rank[width],
                    next_rank[width] + per_sequence * n_bins,
                    per_sequence,
                    next_sequence_id,
                )
            )
            next_rank[width] += per_sequence * n_bins
        next_sequence_id += n_bins
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACE_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_PLACE_COLUMNS, columns))))
