"""Pairwise output of the Jaccard similarity join, for audits and callers that need more than groups.

Identical texts are first deduplicated to one representative, so exact duplicates never form pairs.
The remaining texts are compared block by block within their PartEnum neighbourhoods, and each pair
is compared only in the first neighbourhood it shares.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.llm.arrays import segment_ids
from barwright.llm.near_duplicates import JaccardJoin
from barwright.llm.shingles import BitmapFilter, jaccard, build_shingle_sets
from barwright.llm.text import (
    WHITESPACE,
    rows_to_batches,
    documents,
    row_chunks,
    row_key,
)
from barwright.scaling.joins import lookup_join, salted_join
from barwright.scaling.scratch import materialize

_PAIRS_SCHEMA = pa.schema(
    {"first_id": pa.int64(), "second_id": pa.int64(), "jaccard": pa.float64()}
)


class SimilarPairs(NamedTuple):
    """``members`` has columns ``doc_id, representative``; ``pairs`` has ``first_id, second_id, jaccard``."""

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> SimilarPairs:
    """Return each pair of representatives that meets the similarity threshold once, smaller id first.

    A text's representative is the smallest id with that text. A document with null or blank text
    represents itself and has no pairs. Rows with a null id are ignored and duplicate rows count once.
    For ids that represent several texts, the highest similarity is used. Empty input returns no rows.

    A group of near-duplicates produces quadratically many pairs; ``JaccardJoin.components`` avoids this.
    """
    digest = F.when(
        F.col("text").rlike(f"[^{WHITESPACE}]"), F.unhex(F.sha2("text", 256))
    )
    docs = documents(docs).dropna(subset="doc_id").withColumn("digest", digest)
    doc_digests = materialize(docs.select("digest", "doc_id").distinct())
    representatives = materialize(
        doc_digests.dropna().groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    members = salted_join(
        doc_digests, representatives.toDF("digest", "first"), ["digest"], "left"
    )

    deduped = docs.dropDuplicates(representatives.columns).join(
        representatives, representatives.columns, "left_semi"
    )
    texts = materialize(deduped.select(row_key(), "text"))
    pairs = (
        texts.join(_replicate_texts_to_tiles(join, texts).hint("merge"), "row_key")
        .repartition("tile")
        .sortWithinPartitions("tile", "row_key")
        .mapInArrow(partial(_compare_tiles, join), from_arrow_schema(_PAIRS_SCHEMA))
        .groupBy("first_id", "second_id")
        .agg(F.max("jaccard").alias("jaccard"))
    )
    return SimilarPairs(
        members.select("doc_id", F.coalesce("first", "doc_id").alias("representative")),
        pairs,
    )


def _replicate_texts_to_tiles(join: JaccardJoin, texts: DataFrame) -> DataFrame:
    """Return one row per text and ``tile`` it belongs to, with its ``block`` and ``earlier`` neighbourhoods."""
    exploded = materialize(join.neighbourhoods(texts)).select(
        "*", F.explode("pivots").alias("pivot")
    )
    sizes = exploded.groupBy("pivot").agg(
        join.blocks_for(F.lit(True)).alias("blocks"), F.count("*").alias("texts")
    )
    tile = F.struct(
        "pivot",
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    earlier_pivots = F.filter(
        "pivots", lambda other_pivot: other_pivot < F.col("pivot")
    )
    return (
        lookup_join(exploded, sizes.where("texts > 1"), ["pivot"])
        .withColumn("block", F.pmod(F.xxhash64("row_key"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("row_key", tile.alias("tile"), "block", earlier_pivots.alias("earlier"))
    )


def _compare_tiles(
    join: JaccardJoin, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_shingled_rows() -> Iterator[tuple]:
        for rows, texts in row_chunks(batches):
            hashes, offsets = build_shingle_sets(texts, join.shingle_words)
            columns = (
                rows["tile"],
                rows["row_key"].field("doc_id"),
                rows["block"],
                rows["earlier"],
            )
            yield from zip(
                *(column.to_pylist() for column in columns),
                np.split(hashes, offsets[1:-1]),
            )

    def iter_similar_pairs() -> Iterator[tuple[int, int, float]]:
        for tile, tile_rows in groupby(iter_shingled_rows(), itemgetter(0)):
            _, ids, blocks, earlier_pivots, sets = zip(*tile_rows)
            ids = np.array(ids)
            blocks = np.array(blocks)
            bitmap_filter = BitmapFilter(sets, join.threshold)
            flat_pivots = np.array(
                [pivot for pivots in earlier_pivots for pivot in pivots], np.int64
            )
            pivot_row_indices = segment_ids(
                np.array([len(pivots) for pivots in earlier_pivots])
            )
            for index, shingles in enumerate(sets):
                is_candidate = (ids > ids[index]) & (
                    (blocks != blocks[index]) | (tile["low"] == tile["high"])
                )
                is_candidate[
                    pivot_row_indices[np.isin(flat_pivots, earlier_pivots[index])]
                ] = False
                for candidate in bitmap_filter.possible_partners(
                    index, np.flatnonzero(is_candidate)
                ):
                    if (
                        similarity := jaccard(shingles, sets[candidate])
                    ) >= join.threshold:
                        yield int(ids[index]), int(ids[candidate]), float(similarity)

    return rows_to_batches(iter_similar_pairs(), _PAIRS_SCHEMA)
