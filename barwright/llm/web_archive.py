"""Web pages stored as WARC files with deduplicated payloads, and an index for lookup by URL.

An index line is ``<url key> <page id> <payload digest> <record type> <file> <offset> <length>``. The
first three fields form the capture key. The index supports search by any line prefix, such as a
domain, a URL, or a single page.
"""

import datetime
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.llm.broadcasts import broadcast_with_code
from barwright.llm.capture_index import (
    LINES_PER_BLOCK,
    IndexPart,
    IndexReader,
    find_sections_for_prefix,
    surt_key,
    write_index,
)
from barwright.llm.files import AtomicFileWriter, RangeReader, require_empty_folder
from barwright.llm.text import rows_to_batches, batches_to_rows
from barwright.llm.warc_records import Record
from barwright.locations import Location
from barwright.scaling.joins import salted_join
from barwright.scaling.scratch import materialize

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 2**30
MAX_FILE_RECORDS = 200_000

_ROUTED_LOOKUP_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "prefix": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
    }
)
_INDEX_MATCH_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_READ_RESULT_SCHEMA = pa.schema(
    {
        "asking_id": pa.int64(),
        "asking_url": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "original_key": pa.string(),
    }
)


def page_prefix() -> Column:
    """Build the index prefix that matches a page's captures from the ``url`` and ``page_id`` columns."""
    page_id = F.coalesce(F.col("page_id").cast("string"), F.lit("-"))
    return F.concat(surt_key(F.col("url")), F.lit(" "), page_id, F.lit(" "))


@dataclass(frozen=True)
class WebArchive:
    """A handle to an archive: its folder and its index parts, one per writer task."""

    folder: str
    parts: list[IndexPart]

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: Location,
        captured_at: datetime.datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = MAX_FILE_BYTES,
        lines_per_block: int = LINES_PER_BLOCK,
    ) -> "WebArchive":
        """Write one record per (``page_id``, ``url``, ``html``) row to a new folder.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: for each payload, all rows with
        the smallest ``page_id`` become responses and the rest become revisits. A page with a null id
        is always a response. Null html becomes an empty payload, and a null URL becomes ``about:blank``.
        Other columns are ignored. ``manifest.json`` is written last, and is the only file for empty input.
        """
        uri = require_empty_folder(folder)
        payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
        captures_df = (
            pages.select(
                F.col("page_id").cast("bigint"), "url", payload.alias("payload")
            )
            .withColumn("digest", F.sha2("payload", 256))
            .withColumn("key", F.concat(page_prefix(), "digest"))
        )
        originals_df = (
            captures_df.where(
                F.col("page_id").isNotNull()
                & (F.length("payload") >= min_revisit_bytes)
            )
            .select("digest", F.struct("page_id", "key", "url").alias("capture"))
            .groupBy("digest")
            .agg(F.min("capture").alias("original"), F.count("*").alias("captures"))
            .where("captures > 1")
        )
        is_revisit = F.col("page_id") > F.col("original.page_id")
        records_df = salted_join(captures_df, originals_df, ["digest"], "left").select(
            "key",
            "page_id",
            "url",
            "digest",
            F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
            F.when(is_revisit, F.col("original.key")).alias("original_key"),
            F.when(is_revisit, F.col("original.page_id")).alias("original_id"),
            F.when(is_revisit, F.col("original.url")).alias("original_url"),
        )
        date = captured_at.astimezone(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        index_lines_df = records_df.sortWithinPartitions("key").mapInArrow(
            partial(_write_records, uri, date, file_bytes), "line string"
        )
        parts = write_index(
            materialize(index_lines_df),
            F.substring_index("line", " ", 3),
            uri,
            lines_per_block,
        )
        (folder / "manifest.json").create_text(json.dumps({"parts": parts}))
        return cls(uri, parts)

    @classmethod
    def open(cls, uri: str) -> "WebArchive":
        """Open an archive by its qualified URI. Neither this method nor ``captures`` needs a Spark session."""
        with RangeReader(uri) as reader:
            return cls(
                uri,
                [
                    IndexPart(*part)
                    for part in json.loads(reader.read("manifest.json"))["parts"]
                ],
            )

    def captures(self, prefix: str) -> Iterator[Record]:
        """Yield the records matching ``prefix`` in key order, resolving revisits to their original payloads."""
        with RangeReader(self.folder) as reader:
            index = IndexReader(reader, self.parts)

            def read_record(line: str) -> Record:
                return Record.decode(reader.read(*_parse_index_line(line)[1:]))

            for record in map(read_record, index.starting_with(prefix)):
                original = (
                    read_record(next(index.starting_with(record.original_key)))
                    if record.original_key
                    else record
                )
                yield record._replace(payload=original.payload)

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Return the captures matching each distinct ``prefix`` in ``requests_df``, ignoring null prefixes.

        The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full ``payload``.
        Revisits are resolved by a second index lookup, which avoids a skewed join on heavily duplicated pages.
        """
        parts = broadcast_with_code(requests_df.sparkSession, self.parts)
        null_cols = F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast(
            "string"
        ).alias("url")
        matches_df = self._search(
            requests_df.select("prefix")
            .dropna()
            .distinct()
            .select("prefix", *null_cols),
            parts,
        )
        responses_df = self._read(matches_df.where("record_type = 'response'"))
        revisits_df = self._read(matches_df.where("record_type = 'revisit'"))
        references_df = revisits_df.select(
            F.col("original_key").alias("prefix"), "page_id", "url"
        )
        originals_df = self._read(self._search(references_df, parts, matches=1))
        return responses_df.select(
            "page_id",
            "url",
            F.lit("response").alias("record_type"),
            null_cols[0].alias("refers_to"),
            "payload",
        ).union(
            originals_df.select(
                "asking_id", "asking_url", F.lit("revisit"), "page_id", "payload"
            )
        )

    def _search(
        self, requests_df: DataFrame, parts: Broadcast, matches: int | None = None
    ) -> DataFrame:
        """Route each request to the index parts that could match it, and search them in key order."""
        routed_df = materialize(
            requests_df.mapInArrow(
                partial(_route_lookups, parts), from_arrow_schema(_ROUTED_LOOKUP_SCHEMA)
            )
        )
        search = partial(_search_parts, self.folder, parts, matches)
        return materialize(
            routed_df.orderBy("part", "prefix", "page_id").mapInArrow(
                search, from_arrow_schema(_INDEX_MATCH_SCHEMA)
            )
        )

    def _read(self, matches_df: DataFrame) -> DataFrame:
        sorted_df = matches_df.orderBy("file", "offset", "page_id")
        return sorted_df.mapInArrow(
            partial(_read_records, self.folder), from_arrow_schema(_READ_RESULT_SCHEMA)
        )


def _write_records(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write records to WARC files, yielding each file's index lines once it is published."""
    stem = f"pages-{TaskContext.get().partitionId():07d}"
    records = enumerate(Record(*row) for row in batches_to_rows(batches))
    for first in records:
        writer, entries = AtomicFileWriter(folder, stem, ".warc.gz"), []
        for record_number, record in chain([first], records):
            member = record.encode(date, f"{stem} {record_number}")
            entries.append(
                (
                    f"{record.key} {record.record_type}",
                    f"{writer.append(member)} {len(member)}",
                )
            )
            if writer.size >= file_bytes or len(entries) >= MAX_FILE_RECORDS:
                break
        file_name = writer.publish()
        yield pa.record_batch(
            {
                "line": [
                    f"{capture} {file_name} {byte_range}"
                    for capture, byte_range in entries
                ]
            }
        )


def _route_lookups(
    parts: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_lines = [part.first_line for part in parts.value]
    routed = (
        (part_id, *request)
        for request in batches_to_rows(batches)
        for part_id in find_sections_for_prefix(first_lines, request[0])
    )
    return rows_to_batches(routed, _ROUTED_LOOKUP_SCHEMA)


def _search_parts(
    folder: str,
    parts: Broadcast,
    matches: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_matches() -> Iterator[tuple]:
        with RangeReader(folder) as reader:
            for part_id, requests in groupby(batches_to_rows(batches), itemgetter(0)):
                index = IndexReader(reader, [parts.value[part_id]])
                for _, prefix, *requester in requests:
                    yield from (
                        (*requester, *_parse_index_line(line))
                        for line in islice(index.starting_with(prefix), matches)
                    )

    return rows_to_batches(iter_matches(), _INDEX_MATCH_SCHEMA)


def _read_records(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        with RangeReader(folder) as reader:
            for location, requests in groupby(
                batches_to_rows(batches), itemgetter(3, 4, 5)
            ):
                record = Record.decode(reader.read(*location))
                for request in requests:
                    yield *request[
                        :2
                    ], record.page_id, record.url, record.payload, record.original_key

    return rows_to_batches(iter_rows(), _READ_RESULT_SCHEMA)


def _parse_index_line(line: str) -> tuple[str, str, int, int]:
    _, record_type, file, offset, length = line.rsplit(" ", 4)
    return record_type, file, int(offset), int(length)
