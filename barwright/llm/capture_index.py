"""A two-level sorted index of text lines: compressed blocks and a sparse block directory.

Each range partition writes one ``.cdx.gz`` file of blocks and one ``.idx`` directory with the first
line and byte range of every block. A lookup binary-searches the directory and reads only the blocks
that can match.
"""

import gzip
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.files import AtomicFileWriter, RangeReader

LINES_PER_BLOCK = 512

# Skips the scheme, user info and www prefix, then captures the host, port, path and query.
_URL_PARTS = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)\.?(:\d*)?(?=[/?#]|\z)([^?#]*)\??([^#]*)"
)


class IndexPart(NamedTuple):
    """The first line, block file name and directory file name of one index partition."""

    first_line: str
    blocks: str
    directory: str


def surt_key(url: Column) -> Column:
    """Build a URL's SURT key, which reverses the host so that a domain and its subdomains sort together.

    ``https://www.News.example.org:443/a?y=1&x=2#top`` becomes ``org,example,news)/a?x=2&y=1``. The URL
    is lowercased, its query parameters are sorted, and the scheme, user info, ``www``, default port
    and fragment are removed. Any string is accepted, and null is treated as empty. Keys never contain
    spaces or control characters.
    """
    normalized = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        F.regexp_extract(normalized, _URL_PARTS, group) for group in range(1, 5)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)?$", ""),
        F.lit(")"),
        F.coalesce(F.nullif(path, F.lit("")), F.lit("/")),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "(?s)^(?=.)", "?"
        ),
    )


def write_index(
    lines: DataFrame,
    partition_key: Column,
    folder: str,
    lines_per_block: int = LINES_PER_BLOCK,
) -> list[IndexPart]:
    """Write the ``line`` column as a sorted index and return its parts in order, one per non-empty partition.

    ``partition_key`` must select a line's leading fields. Lines with the same key go to the same part.
    """
    parts_df = (
        lines.repartitionByRange(partition_key)
        .sortWithinPartitions("line")
        .mapInArrow(
            partial(_write_part, folder, lines_per_block),
            "first_line string, blocks string, directory string",
        )
    )
    return sorted(IndexPart(*part) for part in parts_df.collect())


class IndexReader:
    """Searches an index. Recent blocks are cached, so lookups in key order read each block once."""

    def __init__(self, reader: RangeReader, parts: Sequence[IndexPart]) -> None:
        self._files, self._parts = reader, parts
        self._first_lines = [part.first_line for part in parts]
        self._directory = lru_cache(2)(self._read_directory)
        self._block = lru_cache(4)(self._read_block)

    def starting_with(self, prefix: str) -> Iterator[str]:
        """Yield all lines that start with ``prefix``, in sorted order."""
        for part_index in find_sections_for_prefix(self._first_lines, prefix):
            part = self._parts[part_index]
            first_lines, byte_ranges = self._directory(part.directory)
            for block_index in find_sections_for_prefix(first_lines, prefix):
                lines = self._block(part.blocks, *byte_ranges[block_index])
                candidates = (
                    lines[index] for index in find_sections_for_prefix(lines, prefix)
                )
                yield from (line for line in candidates if line.startswith(prefix))

    def _read_directory(self, name: str) -> tuple[list[str], list[tuple[int, int]]]:
        entries = [
            entry.split("\t", 2)
            for entry in self._files.read(name).decode().split("\n")[:-1]
        ]
        return [line for _, _, line in entries], [
            (int(offset), int(length)) for offset, length, _ in entries
        ]

    def _read_block(self, name: str, offset: int, length: int) -> list[str]:
        return (
            gzip.decompress(self._files.read(name, offset, length))
            .decode()
            .split("\n")[:-1]
        )


def find_sections_for_prefix(first_lines: Sequence[str], prefix: str) -> range:
    """Return the indices of the sorted sections that may match ``prefix``, given each section's first line."""
    stop = bisect_left(first_lines, True, key=lambda line: line[: len(prefix)] > prefix)
    return range(max(bisect_left(first_lines, prefix) - 1, 0), stop)


def _write_part(
    folder: str, lines_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    block = list(islice(lines, lines_per_block))
    if not block:
        return
    stem = f"index-{TaskContext.get().partitionId():07d}"
    first_line = block[0]
    cdx_writer = AtomicFileWriter(folder, stem, ".cdx.gz")
    idx_writer = AtomicFileWriter(folder, stem, ".idx")
    while block:
        compressed = gzip.compress(
            "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
        )
        idx_writer.append(
            f"{cdx_writer.append(compressed)}\t{len(compressed)}\t{block[0]}\n".encode()
        )
        block = list(islice(lines, lines_per_block))
    yield pa.RecordBatch.from_pylist(
        [IndexPart(first_line, cdx_writer.publish(), idx_writer.publish())._asdict()]
    )
