"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and notices."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import segment_ids
from barwright.llm.text import (
    ROW_KEY,
    WHITESPACE,
    documents,
    releases_memory,
    row_chunks,
    row_key,
    limit_arrow_batch_size,
    split_lines,
)
from barwright.scaling.joins import salted_join
from barwright.scaling.scratch import materialize

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5


def drop_common_lines(
    docs: DataFrame,
    min_characters: int = MIN_CHARACTERS,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Keep each common line only in the highest ``doc_id`` that contains it.

    Lines are normalized by trimming whitespace and lowercasing ASCII letters. A normalized line is
    common if it has at least ``min_characters`` and occurs under at least ``min_documents`` distinct
    ids. Null counts as a single id that sorts below all others.

    All rows and columns are preserved, with ``text`` rebuilt from the remaining lines. ``n_lines`` and
    ``n_dropped`` are added, or overwritten if present. Null or empty text counts as one empty line.
    """
    with limit_arrow_batch_size(docs.sparkSession):
        line_hashes = materialize(
            documents(docs)
            .select(row_key(), "text")
            .mapInArrow(
                partial(_hash_lines, min_characters),
                f"{ROW_KEY}, position int, line binary",
            )
        )
    # Materializing gives this side its own shuffle, so Spark can split skewed keys too rare to be salted.
    common_lines = materialize(
        line_hashes.select("line", "row_key.doc_id")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
        .filter(F.col("holders") >= min_documents)
    )
    dropped_lines = (
        salted_join(line_hashes, common_lines, ["line"])
        .filter(~F.col("row_key.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("row_key")
        .agg(F.collect_set("position").alias("positions"))
    )

    dropped_positions = F.coalesce("positions", F.array())
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_positions
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda position: F.col("lines")[position]), "\n"
    )
    output_columns = {
        "text": cleaned_text,
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.size(dropped_positions).cast("bigint"),
    }
    row = F.col("original")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return (
        documents(docs, F.struct("*").withField("text", F.lit("")).alias("original"))
        .select(row_key(), "text", "original")
        .join(dropped_lines, "row_key", "left")
        .withColumn("lines", F.split("text", "\n"))
        .select(row.alias("row"))
        .select("row.*")
    )


@releases_memory
def _hash_lines(
    min_characters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per normalized line of at least ``min_characters``, with its 128-bit hash."""
    for rows, texts in row_chunks(batches):
        lines, offsets = split_lines(pc.ascii_lower(texts))
        normalized = pc.ascii_trim(lines, WHITESPACE)
        line_indices = np.flatnonzero(
            pc.utf8_length(normalized).to_numpy() >= min_characters
        )
        row_indices = segment_ids(np.diff(offsets))[line_indices]
        line_bytes = (
            normalized.take(line_indices)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        yield pa.record_batch(
            {
                "row_key": rows["row_key"].take(row_indices),
                "position": pa.array(line_indices - offsets[row_indices], pa.int32()),
                "line": pa.array(map(xxhash.xxh3_128_digest, line_bytes), pa.binary()),
            }
        )
