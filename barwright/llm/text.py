"""Vectorized byte, line and word operations on the texts within a Spark task."""

import ctypes
import string
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.arrays import (
    GOLDEN_GAMMA,
    window_coverage_mask,
    mix64,
    slice_by_size,
)
from barwright.session import default_settings

WHITESPACE = " \t\n\x0b\x0c\r"

# Tasks process texts in chunks, so memory usage scales with the longest text rather than the partition size.
CHUNK_BYTES = 2 * 2**20
CHUNK_ROWS = 2**14
BATCH_BYTES = 2 * CHUNK_BYTES

ROW_KEY = "row_key struct<doc_id long, text_hash long>"

# UTF-8 punctuation blocks (Latin-1, general and CJK) as (lead byte, second bytes, byte length).
_WIDE_PUNCTUATION = (
    (0xC2, range(0x80, 0xC0), 2),
    (0xE2, (0x80, 0x81), 3),
    (0xE3, (0x80,), 3),
)

_SHORT_SPAN = 48
_LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns``, to avoid name collisions with an operator's columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *extra_columns,
    )


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row_key")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python workers to a few chunks each.

    By default a batch can reach 64 MB, and its copies are off-heap, where Spark cannot spill them.
    """
    return default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}
    )


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    # Arrow does not trim the C heap, where glibc retains freed pages until malloc_trim is called.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def releases_memory(
    task: Callable[..., Iterator[pa.RecordBatch]],
) -> Callable[..., Iterator[pa.RecordBatch]]:
    """Decorate a task function to call ``release_memory`` once it has finished and no longer references arrays."""

    @wraps(task)
    def wrapper(*args: object) -> Iterator[pa.RecordBatch]:
        yield from task(*args)
        release_memory()

    return wrapper


def to_text_array(values: pa.Array | pa.ChunkedArray | list) -> pa.LargeStringArray:
    """Convert values to the ``LargeStringArray`` this module expects, replacing nulls with empty strings."""
    values = pa.array(values, pa.large_string()) if isinstance(values, list) else values
    values = pc.fill_null(values.cast(pa.large_string()), "")
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def iter_text_chunks(values: pa.Array) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield size-bounded chunks of whole texts, each with the row slice it covers."""
    texts = to_text_array(values)
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), CHUNK_BYTES // CHUNK_ROWS)
    for row_slice in slice_by_size(sizes, CHUNK_BYTES):
        yield row_slice, texts[row_slice]


def row_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.LargeStringArray]]:
    """Yield a task's rows in size-bounded chunks, each with its ``text`` column."""
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            yield batch[row_slice], texts


def batches_to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield a task's rows as tuples, converting one small slice at a time."""
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from zip(
                *(column.to_pylist() for column in batch.slice(offset, 256).columns)
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group tuples into record batches, bounded by row count and the total size of their binary values."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if buffered_bytes >= CHUNK_BYTES or len(buffer) >= CHUNK_ROWS:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def make_text_udf(
    func: Callable[[pa.LargeStringArray], pa.Array], return_type: str
) -> Callable:
    """Create an Arrow UDF that applies ``func`` to a text column one chunk at a time."""

    def apply(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts) for _, texts in iter_text_chunks(values)]
        )
        release_memory()
        return results

    return F.arrow_udf(apply, return_type)


def flatten_bytes(
    values: pa.LargeStringArray | pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the array's bytes, and the offsets of each value in it."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Convert the segments of an array to binary values. This is the inverse of ``flatten_bytes``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_lines(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split on line feeds only, and return the flattened lines and each text's offsets into them."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.offsets.to_numpy().astype(np.int64)


def byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that appear in ``byte_values``."""
    return np.frombuffer(
        bytearray(data).translate(bytes(value in byte_values for value in range(256))),
        bool,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, stable across tasks. Vectorized over spans, 8 bytes per step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    hashes = mix64(
        sizes.view(np.uint64) * GOLDEN_GAMMA
        ^ uint64_view[starts] & _LOW_BYTES.take(sizes, mode="clip")
    )
    remaining = np.flatnonzero(sizes > 8)
    for offset in range(8, _SHORT_SPAN, 8):
        blocks = uint64_view[starts[remaining] + offset] & _LOW_BYTES.take(
            sizes[remaining] - offset, mode="clip"
        )
        hashes[remaining] = mix64(hashes[remaining] ^ blocks)
        remaining = remaining[sizes[remaining] > offset + 8]
    for span in remaining:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + sizes[span]]
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """The words of several texts, stored as byte spans. ``bounds`` holds each text's offsets into the words."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.LargeStringArray) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        data, text_offsets = flatten_bytes(texts)
        return cls._between(byte_mask(data, WHITESPACE.encode()), data, text_offsets)

    @classmethod
    def terms(cls, texts: pa.LargeStringArray) -> "Words":
        """Lowercase the texts and split them into words on whitespace and punctuation."""
        data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
        is_delimiter = byte_mask(data, (WHITESPACE + string.punctuation).encode())
        for lead_byte, second_bytes, width in _WIDE_PUNCTUATION:
            starts = np.flatnonzero(data == lead_byte)
            is_delimiter |= window_coverage_mask(
                starts[np.isin(data[starts + 1], second_bytes)], width, len(data)
            )
        return cls._between(is_delimiter, data, text_offsets)

    @classmethod
    def _between(
        cls, is_delimiter: np.ndarray, data: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        in_word = np.zeros(len(data) + 1, bool)
        in_word[1:-1] = ~(is_delimiter[1:] | is_delimiter[:-1])
        in_word[text_offsets] = False
        starts = np.flatnonzero(~(is_delimiter | in_word[:-1]))
        ends = np.flatnonzero(~(is_delimiter | in_word[1:]))
        return cls(
            data, starts, ends - starts + 1, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.sizes)
