"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

PartEnum signatures assign every document that could have a match to a few neighbourhoods (candidate
groups), such that similar documents always share one. Tasks compare the sets within a neighbourhood
and emit only spanning edges, so large duplicate clusters never expand into all pairs. The first pass
compares each document in its primary neighbourhood only; the second covers the neighbourhoods whose
members are still in different components.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm import partenum
from barwright.llm.arrays import run_offsets
from barwright.llm.shingles import build_shingle_sets, find_spanning_edges
from barwright.llm.text import (
    ROW_KEY,
    rows_to_batches,
    unflatten_bytes,
    documents,
    flatten_bytes,
    releases_memory,
    row_chunks,
    row_key,
    limit_arrow_batch_size,
)
from barwright.scaling.graphs import connected_components
from barwright.scaling.groups import deduplicate_by_key, top_n_per_group
from barwright.scaling.joins import build_join_key_set, lookup_join
from barwright.scaling.scratch import materialize, materialize_and_count


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``shingle_words``-word shingle sets reach a Jaccard ``threshold`` (1/2 to 1).

    The other fields limit the work per task and do not affect results: the bytes of text per
    signature bucket, and the documents and shingles per block of a neighbourhood.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bucket_text_bytes: int = 4 * 2**20
    block_documents: int = 512
    block_shingles: int = 2**20

    def __post_init__(self) -> None:
        if not Fraction(1, 2) <= self.threshold <= 1:
            raise ValueError("the threshold must be from 1/2 to 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its component.

        Text is split on ASCII whitespace, with ASCII letters lowercased. A text shorter than a
        shingle forms one shingle; a text without words matches nothing. Rows that share an id form
        one node, with the edges of all their texts. A row with a null id has no edges and a null
        component. Shingles are compared by 64-bit hashes.
        """
        docs = documents(docs).select(row_key(), "text")
        with limit_arrow_batch_size(docs.sparkSession):
            doc_pivots = materialize(self.neighbourhoods(docs))
        candidates = self._candidates(doc_pivots)
        # Both sides grow with the corpus, so use a sort-merge join at every size.
        texts = materialize(
            docs.join(
                candidates.drop("pivots").hint("merge"), "row_key"
            ).dropDuplicates(["row_key"])
        )

        # Two independent hash assignments connect the blocks of a large primary neighbourhood in linear work.
        replicated = texts.select(
            "*",
            F.explode(F.sequence(F.lit(1), F.least("blocks", F.lit(2)))).alias("deal"),
        )
        tile = _tile_id("home", "deal", F.pmod(F.xxhash64("deal", "row_key"), "blocks"))
        edges = self._compare(
            replicated.select(tile, F.col("doc_id").alias("label"), "text")
        )
        components = materialize(connected_components(edges))

        remaining, n_remaining = materialize_and_count(
            self._remaining_tiles(_with_component_labels(candidates, components))
        )
        if n_remaining:
            components = connected_components(
                edges.union(
                    self._compare(texts.join(remaining.hint("merge"), "row_key"))
                )
            )
        labelled = _with_component_labels(
            doc_pivots.select("row_key.doc_id", "n_shingles"), components
        )
        return labelled.withColumnRenamed("label", "component_id")

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Return the row with the minimum id in each component, unchanged, plus all rows with a null id.

        If several rows share that id, the one whose text sorts first is kept. Only those rows are
        sorted; all others are filtered by id alone.
        """
        is_first = (F.col("doc_id") == F.col("component_id")).alias("is_first")
        id_counts = (
            self.components(docs)
            .filter("doc_id IS NOT NULL")
            .groupBy("doc_id", is_first)
            .count()
        )
        duplicate_ids, n_tied_ids = materialize_and_count(
            id_counts.filter("NOT is_first OR count > 1"), F.col("is_first")
        )
        rows = docs.select("doc_id", F.struct("*").alias("row")).filter(
            "doc_id IS NOT NULL"
        )
        deduplicated = rows.join(
            build_join_key_set(duplicate_ids, "doc_id"), "doc_id", "left_anti"
        ).select("row")
        if n_tied_ids:
            tied_rows = rows.join(
                build_join_key_set(duplicate_ids.filter("is_first"), "doc_id"),
                "doc_id",
                "left_semi",
            )
            deduplicated = deduplicated.union(
                top_n_per_group(tied_rows, ["doc_id"], ["row.text"], 1).select("row")
            )
        return deduplicated.select("row.*").union(docs.filter(F.col("doc_id").isNull()))

    def neighbourhoods(self, docs: DataFrame) -> DataFrame:
        """Compute ``n_shingles`` and ``pivots`` (neighbourhood ids) for each ``row_key`` and ``text``.

        Signatures are shuffled as one packed row per document chunk and bucket: first by bucket to
        be counted, then the shared ones back to their chunks.
        """
        text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_buckets = max(text_bytes // self.bucket_text_bytes, 4 * shuffle_partitions)
        packed_schema = (
            "bucket long, chunk long, key binary, visit binary, holders binary"
        )
        return (
            # Sort so that a retried task produces the same chunks regardless of input order.
            docs.sortWithinPartitions("row_key.doc_id", "row_key.text_hash")
            .mapInArrow(
                partial(_compute_chunk_signatures, self, n_buckets),
                f"{packed_schema}, roster binary",
            )
            .groupBy("bucket")
            .applyInArrow(
                _count_bucket_signatures,
                f"{packed_schema}, pivot binary, roster binary",
            )
            .groupBy("chunk")
            .applyInArrow(
                _choose_pivots, f"{ROW_KEY}, n_shingles long, pivots array<long>"
            )
        )

    def _candidates(self, doc_pivots: DataFrame) -> DataFrame:
        """Return rows that have a neighbourhood, with the primary one as ``home`` and its number of ``blocks``."""
        candidates = (
            doc_pivots.select(
                "*", "row_key.doc_id", F.array_min("pivots").alias("home")
            )
            .dropna(subset=["doc_id", "home"])
            .distinct()
        )
        block_counts = candidates.groupBy("home").agg(
            self.blocks_for(F.lit(True)).alias("blocks")
        )
        return materialize(lookup_join(candidates, block_counts, ["home"]))

    def _remaining_tiles(self, candidates: DataFrame) -> DataFrame:
        """Assign rows to tiles (block pairs) covering all neighbours not yet connected or known to be compared.

        In each neighbourhood, members of the largest component (``settled``) need no comparison with
        each other. Each block of the other members (``loose``) is paired with every other block.
        Exact duplicates within a component are reduced to one representative.
        """
        hashed = candidates.select("*", "row_key.text_hash")
        candidates = deduplicate_by_key(
            hashed, ["label", "text_hash"], ["doc_id"], F.min_by
        )
        compared_pivot = F.when(F.col("blocks") == 1, F.col("home")).alias("met_at")
        members = materialize(
            candidates.select(
                "row_key",
                "label",
                "n_shingles",
                compared_pivot,
                F.explode("pivots").alias("pivot"),
            )
        )
        sizes = members.groupBy("pivot", "label", "met_at").count()
        all_compared = (F.count("met_at") == F.count("*")) & (
            F.min("met_at") == F.max("met_at")
        )
        is_unresolved = (F.min("label") < F.max("label")) & ~all_compared
        largest = F.max_by("label", F.struct("count", "label"))
        neighbourhoods = (
            sizes.groupBy("pivot")
            .agg(largest.alias("largest"), is_unresolved.alias("open"))
            .filter("open")
        )
        members = materialize(lookup_join(members, neighbourhoods, ["pivot"]))

        outside_largest = F.col("label") != F.col("largest")
        row_hash = F.xxhash64("row_key")
        block_counts = members.groupBy("pivot").agg(
            self.blocks_for(outside_largest).alias("loose"),
            self.blocks_for(~outside_largest).alias("settled"),
        )
        block = F.when(outside_largest, F.pmod(row_hash, "loose")).otherwise(
            F.col("loose") + F.pmod(row_hash, "settled")
        )
        paired_blocks = F.sequence(
            F.lit(0),
            F.col("loose") + F.when(outside_largest, F.col("settled")).otherwise(0) - 1,
        )
        return (
            lookup_join(members, block_counts, ["pivot"])
            .select(
                "row_key",
                "label",
                "pivot",
                block.alias("block"),
                F.explode(paired_blocks).alias("partner"),
            )
            .filter("block != partner")
            .select(
                "row_key",
                "label",
                _tile_id(
                    "pivot", F.least("block", "partner"), F.greatest("block", "partner")
                ),
            )
        )

    def blocks_for(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by neighbourhood members matching ``condition``."""
        block_fraction = F.greatest(
            F.lit(1 / self.block_documents), F.col("n_shingles") / self.block_shingles
        )
        return F.ceil(
            F.sum(F.when(condition, F.least(block_fraction, F.lit(1))).otherwise(0))
        )

    def _compare(self, tiles: DataFrame) -> DataFrame:
        """Compare the documents in each tile and materialize the edges between their labels."""
        with limit_arrow_batch_size(tiles.sparkSession):
            return materialize(
                tiles.select("tile", "label", "text")
                .repartition("tile")
                .sortWithinPartitions("tile", "label")
                .mapInArrow(partial(_find_tile_edges, self), "source long, target long")
            )


def _tile_id(*coordinates: Column | str) -> Column:
    """Hash coordinates into a tile id. Collisions are harmless: the tiles are just compared together."""
    return F.xxhash64(*coordinates).alias("tile")


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(
        components.select("node", "component").toDF("doc_id", "component"),
        "doc_id",
        "left",
    )
    return joined.select(
        *rows.columns, F.coalesce("component", "doc_id").alias("label")
    )


@releases_memory
def _compute_chunk_signatures(
    join: JaccardJoin, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk_index, (rows, texts) in enumerate(row_chunks(batches)):
        chunk_id = TaskContext.get().partitionId() << 20 | chunk_index
        features, offsets = build_shingle_sets(texts, join.shingle_words)
        state, bucket_ids, signature_counts = partenum.sign(
            features, offsets, join.threshold, buckets
        )
        doc_ids, text_hashes = rows["row_key"].flatten()
        state_buffer = io.BytesIO()
        np.savez(
            state_buffer,
            np.diff(offsets),
            doc_ids.fill_null(0),
            doc_ids.is_null(),
            text_hashes,
            *state,
        )
        runs = run_offsets(bucket_ids)
        packed = _pack_entries(
            bucket_ids[runs[:-1]],
            np.full(len(runs) - 1, chunk_id),
            signature_counts,
            runs,
        )
        yield packed
        # Pass the chunk state through an arbitrary bucket unchanged, to be regrouped with the chunk's counts.
        state_row = {
            "bucket": hash((chunk_id,)) % buckets,
            "chunk": chunk_id,
            "roster": state_buffer.getvalue(),
        }
        yield pa.RecordBatch.from_pylist([state_row], packed.schema)


def _count_bucket_signatures(rows: pa.Table) -> pa.Table:
    state_rows = rows.filter(rows["roster"].is_valid())
    rows = rows.filter(rows["roster"].is_null())
    chunk_ids, shared = partenum.count_bucket_signatures(
        *_unpack_entries(rows, "chunk", partenum.SIGNATURE_COUNT_DTYPE)
    )
    runs = run_offsets(chunk_ids)
    packed = _pack_entries(
        np.resize(rows["bucket"].to_numpy(), len(runs) - 1),
        chunk_ids[runs[:-1]],
        shared,
        runs,
    )
    return pa.concat_tables([pa.table(packed), state_rows], promote_options="default")


def _choose_pivots(rows: pa.Table) -> pa.Table:
    sizes, doc_ids, is_null, text_hashes, *state_fields = np.load(
        io.BytesIO(rows["roster"].drop_null()[0].as_py())
    ).values()
    shared_entries = _unpack_entries(
        rows.filter(rows["roster"].is_null()), "bucket", partenum.SHARED_SIGNATURE_DTYPE
    )
    row_indices, pivots = partenum.choose_pivots(
        partenum.ChunkState(*state_fields), *shared_entries
    )
    row_keys = pa.StructArray.from_arrays(
        [pa.array(doc_ids, mask=is_null), text_hashes], ["doc_id", "text_hash"]
    )
    pivot_lists = pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(sizes) + 1)), pivots
    )
    return pa.table({"row_key": row_keys, "n_shingles": sizes, "pivots": pivot_lists})


def _pack_entries(
    buckets: np.ndarray, chunk_ids: np.ndarray, entries: np.ndarray, runs: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of entries into one row, with one binary column per field."""
    fields = {
        name: unflatten_bytes(entries[name], runs).cast(pa.binary())
        for name in entries.dtype.names
    }
    return pa.record_batch(
        {
            "bucket": buckets,
            "chunk": chunk_ids,
            **fields,
            "roster": pa.nulls(len(chunk_ids), pa.binary()),
        }
    )


def _unpack_entries(
    rows: pa.Table, id_column: str, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows into two aligned arrays: each entry's ``id_column`` value, and the entries."""
    fields = {
        name: flatten_bytes(rows[name].cast(pa.large_binary()).combine_chunks())
        for name in kind.names
    }
    counts = np.diff(fields["key"][1]) // kind["key"].itemsize
    entries = np.empty(counts.sum(), kind)
    for name, (data, _) in fields.items():
        entries[name] = data.view(kind[name])
    return np.repeat(rows[id_column].to_numpy(), counts), entries


@releases_memory
def _find_tile_edges(
    join: JaccardJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple[int, int, np.ndarray]]:
        for rows, texts in row_chunks(batches):
            features, offsets = build_shingle_sets(texts, join.shingle_words)
            yield from zip(
                rows["tile"].to_pylist(),
                rows["label"].to_pylist(),
                np.split(features, offsets[1:-1]),
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_members(), itemgetter(0)):
            _, labels, shingle_sets = zip(*tile)
            yield from find_spanning_edges(
                np.array(labels), shingle_sets, join.threshold
            )

    return rows_to_batches(
        iter_edges(), pa.schema({"source": pa.int64(), "target": pa.int64()})
    )
