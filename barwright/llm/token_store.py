"""Token ids stored as raw binary shards, with constant-time lookup by document key.

A store is a folder with three kinds of files:

``tokens-*.bin``
    Raw little-endian token ids in ascending ``doc_id`` order, suitable for memory mapping.
``keys-*.mph``
    One index partition: the pilots of a minimal perfect hash function, followed by one
    ``INDEX_ENTRY_DTYPE`` entry per key. Keys are not stored; a 64-bit fingerprint rejects missing keys.
``manifest.json``
    The id type and the committed files. It is written last, so the store is committed atomically.

A key is a nullable ``doc_id`` plus a ``copy`` number, which is 0 unless the id is duplicated.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.arrays import GOLDEN_GAMMA, mix64, slice_by_size
from barwright.llm.broadcasts import broadcast_with_code
from barwright.llm.files import AtomicFileWriter, RangeReader, require_empty_folder
from barwright.llm.perfect_hash import (
    PILOT,
    bucket_count,
    buckets_of,
    find_pilots,
    slots_of,
)
from barwright.llm.text import CHUNK_BYTES, documents, row_chunks
from barwright.llm.tokens import DocumentEncoder
from barwright.locations import Location
from barwright.scaling.ranking import with_row_number
from barwright.scaling.scratch import materialize

KEYS_PER_PARTITION = 2**21
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

_ROUTING_SEED = 1
_FINGERPRINT_SEED = 2
_FIRST_SLOT_SEED = 3


class Shard(NamedTuple):
    file: str
    start: int


class IndexPartition(NamedTuple):
    file: str
    keys: int
    seed: int


@dataclass(frozen=True)
class TokenStore:
    """A handle to a token store. It holds only per-file metadata, so it can be broadcast to tasks."""

    folder: str
    id_type: str
    shards: dict[int, Shard]
    partitions: int
    index: dict[int, IndexPartition]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: Location,
        encoder: DocumentEncoder,
        keys_per_partition: int = KEYS_PER_PARTITION,
    ) -> "TokenStore":
        """Tokenize every row and write the ids to a new folder, one shard per range partition.

        An empty text is encoded as just the end id. Null ids sort first. Rows with duplicate ids are
        ordered by text hash and assigned ``copy`` numbers. Empty input produces a store with no keys.
        """
        uri = require_empty_folder(folder)
        sort_keys = F.col("doc_id"), F.xxhash64("text")
        metadata_df = materialize(
            documents(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                partial(
                    _write_shard,
                    uri,
                    broadcast_with_code(docs.sparkSession, encoder),
                    encoder.id_type,
                ),
                "doc_id long, shard int, offset long, n_tokens long, file string",
            )
        )
        shard_stats_df = metadata_df.groupBy("shard").agg(
            F.max("file"), F.sum("n_tokens"), F.count("n_tokens")
        )
        shards, start, num_keys = {}, 0, 0
        for shard_id, file, num_tokens, num_docs in sorted(shard_stats_df.collect()):
            shards[shard_id] = Shard(file, start)
            start = start + num_tokens
            num_keys = num_keys + num_docs

        num_partitions = max(
            -(-num_keys // keys_per_partition), min(len(shards), 64), 1
        )
        index_df = (
            _number_duplicates(
                metadata_df.filter(F.col("file").isNull()).drop("file"),
                ["shard", "offset"],
            )
            .groupBy(_partition_of_key(num_partitions))
            .applyInArrow(
                lambda key, table: _write_index(uri, key[0].as_py(), table),
                "partition long, file string, keys long, seed long",
            )
        )
        index = {
            partition_id: IndexPartition(*fields)
            for partition_id, *fields in index_df.collect()
        }
        store = cls(uri, encoder.id_type, shards, num_partitions, index)
        manifest = {
            name: value for name, value in asdict(store).items() if name != "folder"
        }
        (folder / "manifest.json").create_text(json.dumps(manifest))
        return store

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open a store by its qualified URI. Neither this method nor ``get`` needs a Spark session."""
        with RangeReader(uri) as reader:
            manifest = json.loads(reader.read("manifest.json"))
        shards = {
            int(shard_id): Shard(*shard)
            for shard_id, shard in manifest["shards"].items()
        }
        index = {
            int(partition_id): IndexPartition(*fields)
            for partition_id, fields in manifest["index"].items()
        }
        return cls(uri, manifest["id_type"], shards, manifest["partitions"], index)

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Uses three range reads: pilot, entry and payload."""
        key = pa.array([doc_id], pa.int64()), pa.array([copy])
        partition = self.index.get(int(_hash_partition_keys(*key, self.partitions)[0]))
        if partition is None:
            return None
        hashes = _hash_keys(*key, partition.seed)
        with RangeReader(self.folder) as reader:

            def read_item(
                dtype: np.dtype, base_offset: int, position: np.ndarray
            ) -> np.ndarray:
                offset = base_offset + int(position[0]) * dtype.itemsize
                return np.frombuffer(
                    reader.read(partition.file, offset, dtype.itemsize), dtype
                )

            pilot = read_item(PILOT, 0, buckets_of(hashes, partition.keys))
            entry = read_item(
                INDEX_ENTRY_DTYPE,
                _pilot_bytes(partition),
                slots_of(hashes, pilot, partition.keys),
            )[0]
            if entry["fingerprint"] != _hash_keys(*key, _FINGERPRINT_SEED)[0]:
                return None
            return self._payload(
                reader,
                int(entry["shard"]),
                int(entry["offset"]),
                int(entry["n_tokens"]),
            )

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Fetch documents in bulk by ``doc_id`` and an optional ``copy`` column.

        Returns one row per matched request, with the store-wide token offset ``start``, ``n_tokens``,
        and ``ids`` as little-endian unsigned 32-bit integers. Requests are sorted by index partition
        and then by shard and offset, so that each task reads only a few files, sequentially.
        """
        broadcast_store = broadcast_with_code(keys_df.sparkSession, self)
        copy = (
            F.coalesce(F.col("copy"), F.lit(0))
            if "copy" in keys_df.columns
            else F.lit(0)
        )
        locations_df = materialize(
            keys_df.select(
                F.col("doc_id").cast("bigint"), copy.cast("bigint").alias("copy")
            )
            .select("*", _partition_of_key(self.partitions))
            .orderBy("partition", "doc_id", "copy")
            .mapInArrow(
                lambda batches: broadcast_store.value._locate(batches),
                "doc_id long, copy long, shard int, offset long, n_tokens int",
            )
        )
        return locations_df.orderBy("shard", "offset").mapInArrow(
            lambda batches: broadcast_store.value._fetch(batches),
            "doc_id long, copy long, start long, n_tokens long, ids binary",
        )

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_partition_id = None
        for batch in batches:
            partition_ids = batch["partition"].to_numpy()
            for partition_id in filter(
                self.index.__contains__, np.unique(partition_ids).tolist()
            ):
                partition = self.index[partition_id]
                if cached_partition_id != partition_id:
                    with RangeReader(self.folder) as reader:
                        cached_partition_id, data = partition_id, reader.read(
                            partition.file
                        )
                pilots = np.frombuffer(data, PILOT, bucket_count(partition.keys))
                requests = batch.filter(partition_ids == partition_id)
                key = requests["doc_id"], requests["copy"]
                hashes = _hash_keys(*key, partition.seed)
                slots = slots_of(
                    hashes, pilots[buckets_of(hashes, partition.keys)], partition.keys
                )
                entries = np.frombuffer(
                    data, INDEX_ENTRY_DTYPE, offset=_pilot_bytes(partition)
                )[slots]
                locations = {
                    name: entries[name] for name in ("shard", "offset", "n_tokens")
                }
                candidates = pa.record_batch(
                    {"doc_id": key[0], "copy": key[1], **locations}
                )
                yield candidates.filter(
                    entries["fingerprint"] == _hash_keys(*key, _FINGERPRINT_SEED)
                )

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with RangeReader(self.folder) as reader:
            for batch in batches:
                for row_slice in slice_by_size(
                    4 * batch["n_tokens"].to_numpy().astype(np.int64), CHUNK_BYTES
                ):
                    chunk = batch[row_slice]
                    locations = list(
                        zip(
                            *(
                                chunk[name].to_pylist()
                                for name in ("shard", "offset", "n_tokens")
                            )
                        )
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": chunk["doc_id"],
                            "copy": chunk["copy"],
                            "start": [
                                self.shards[shard_id].start + offset
                                for shard_id, offset, _ in locations
                            ],
                            "n_tokens": chunk["n_tokens"].cast(pa.int64()),
                            "ids": [
                                self._payload(reader, *location).astype("<u4").tobytes()
                                for location in locations
                            ],
                        }
                    )

    def _payload(
        self, reader: RangeReader, shard_id: int, offset: int, n_tokens: int
    ) -> np.ndarray:
        dtype = np.dtype(self.id_type)
        data = reader.read(
            self.shards[shard_id].file,
            offset * dtype.itemsize,
            n_tokens * dtype.itemsize,
        )
        return np.frombuffer(data, dtype)


def document_keys(docs: DataFrame) -> DataFrame:
    """Return the store key (``doc_id``, ``copy``) for each input row."""
    ids_df = docs.select("doc_id", F.monotonically_increasing_id().alias("serial"))
    return _number_duplicates(ids_df, ["serial"]).drop("serial")


def _number_duplicates(df: DataFrame, order_by: list[str]) -> DataFrame:
    numbered_df = with_row_number(
        df.withColumn("never_null", F.struct("doc_id")), ["never_null"], order_by
    )
    return numbered_df.select(*df.columns, (F.col("position") - 1).alias("copy"))


def _partition_of_key(num_partitions: int) -> Column:
    partition_udf = F.arrow_udf(
        lambda ids, copies: pa.array(_hash_partition_keys(ids, copies, num_partitions)),
        "long",
    )
    return partition_udf("doc_id", "copy").alias("partition")


def _write_shard(
    uri: str, encoder: Broadcast, id_type: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a shard, yielding one row per document and a final row with only the shard id and file name."""
    shard_id = TaskContext.get().partitionId()
    writer = None
    for chunk, texts in row_chunks(batches):
        writer = writer or AtomicFileWriter(uri, f"tokens-{shard_id:07d}", ".bin")
        ids, offsets = encoder.value.encode(texts)
        base_offset = (
            writer.append(ids.astype(id_type).tobytes()) // np.dtype(id_type).itemsize
        )
        locations = pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "shard": np.full(len(chunk), shard_id, np.int32),
                "offset": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "file": pa.nulls(len(chunk), pa.string()),
            }
        )
        yield locations
    if writer:
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_id, "file": writer.publish()}], locations.schema
        )


def _write_index(uri: str, partition_id: int, table: pa.Table) -> pa.Table:
    key = table["doc_id"].combine_chunks(), table["copy"].combine_chunks()
    seed = next(
        seed
        for seed in count(_FIRST_SLOT_SEED)
        if len(np.unique(_hash_keys(*key, seed))) == len(table)
    )
    hashes = _hash_keys(*key, seed)
    pilots = find_pilots(hashes)
    slots = slots_of(hashes, pilots[buckets_of(hashes, len(table))], len(table))
    entries = np.zeros(len(table), INDEX_ENTRY_DTYPE)
    entries["fingerprint"][slots] = _hash_keys(*key, _FINGERPRINT_SEED)
    for name in ("shard", "offset", "n_tokens"):
        entries[name][slots] = table[name].to_numpy()
    writer = AtomicFileWriter(uri, f"keys-{partition_id:07d}", ".mph")
    writer.append(pilots.tobytes())
    writer.append(entries.tobytes())
    return pa.table(
        {
            "partition": [partition_id],
            "file": [writer.publish()],
            "keys": [len(table)],
            "seed": [seed],
        }
    )


def _hash_keys(doc_ids: pa.Array, copies: pa.Array, seed: int) -> np.ndarray:
    variant = 2 * copies.to_numpy() + doc_ids.is_null().to_numpy(zero_copy_only=False)
    salt = mix64(variant.view(np.uint64) + np.full(1, seed, np.uint64) * GOLDEN_GAMMA)
    return mix64(mix64(doc_ids.fill_null(0).to_numpy().view(np.uint64)) ^ salt)


def _hash_partition_keys(
    doc_ids: pa.Array, copies: pa.Array, num_partitions: int
) -> np.ndarray:
    return (
        _hash_keys(doc_ids, copies, _ROUTING_SEED) % np.uint64(num_partitions)
    ).astype(np.int64)


def _pilot_bytes(partition: IndexPartition) -> int:
    return bucket_count(partition.keys) * PILOT.itemsize
