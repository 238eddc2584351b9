import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from barwright.llm import line_dedup, near_duplicates, packing, text
from barwright.llm.queries import packing_plan
from tests.llm.corpus import make_docs_df

OPERATORS = {
    "lines": (line_dedup, line_dedup.drop_common_lines),
    "copies": (near_duplicates, near_duplicates.JaccardJoin().components),
    "packing": (packing, packing_plan),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_large_partition_is_split_into_bounded_arrow_batches(spark, monkeypatch, name):
    module, operator = OPERATORS[name]
    row_count = spark.sparkContext.accumulator(0)
    oversized_batches = spark.sparkContext.accumulator(0)
    row_chunks = text.row_chunks
    max_batch_bytes = 3 * text.CHUNK_BYTES

    def row_chunks_spy(batches):
        for batch in batches:
            row_count.add(len(batch))
            oversized_batches.add(int(batch.nbytes > max_batch_bytes))
            yield from row_chunks([batch])

    monkeypatch.setattr(module, "row_chunks", row_chunks_spy)
    # 12 MB of synthetic text in a single partition.
    operator(
        make_docs_df(
            spark, [(no, f"filler{no:05} " * 1_000) for no in range(1_000)]
        ).coalesce(1)
    )
    assert row_count.value >= 1_000
    assert oversized_batches.value == 0
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_release_memory_reduces_rss_on_fragmented_heap():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    live_arrays = [np.ones(2**16, np.uint8) for _ in range(1_024)][15::16]
    rss_before = get_rss_bytes()
    text.release_memory()
    assert rss_before - get_rss_bytes() > 32 * 2**20
    assert all(array.all() for array in live_arrays)


def test_release_memory_runs_after_task_buffers_are_freed(monkeypatch):
    bytes_at_release = []
    monkeypatch.setattr(
        text,
        "release_memory",
        lambda: bytes_at_release.append(pa.total_allocated_bytes()),
    )

    @text.releases_memory
    def task(size):
        buffer = pa.allocate_buffer(size)
        yield pa.total_allocated_bytes() - buffer.size

    [baseline_bytes] = task(2**20)
    assert len(bytes_at_release) == 1 and bytes_at_release[0] <= baseline_bytes
