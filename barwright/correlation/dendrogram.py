"""Average-linkage clustering of the tickers in each universe.

The mean correlation between two clusters equals the dot product of their centroids (mean unit
vectors), so a cluster is stored as a name, size and centroid. Its name is its smallest ticker.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.correlation.panel import (
    Panel,
    series_per_block,
    matrix_to_vectors,
    to_unit_vectors,
    iter_standardized_blocks,
    vectors_to_matrix,
)
from barwright.correlation.tiles import (
    BLOCK_SIZE,
    Holdings,
    Tile,
    top_k_mask,
    map_tiles,
)
from barwright.functions.numeric import round_for_comparison
from barwright.scaling.joins import lookup_join
from barwright.scaling.ranking import with_row_number
from barwright.scaling.scratch import materialize, materialize_and_count
from barwright.settings import DECIMALS

# Maximum number of clusters merged in one task; their similarity matrix takes 128 MB.
TASK_GROUPS = 4_000

_GROUP_KEY = ["universe_id", "ticker"]
# Sorting by this struct puts pairs in merge order.
_PAIR = "struct<distance double, ticker1 string, ticker2 string>"

_MERGES = pa.schema(
    {
        "universe_id": pa.int64(),
        "merge_no": pa.int32(),
        "name1": pa.string(),
        "name2": pa.string(),
        "similarity": pa.float64(),
        "merged_size": pa.int32(),
    }
)
_MERGE_COLUMNS = "universe_id bigint, merge_no int, name1 string, name2 string, similarity double, merged_size int"


class _Merge(NamedTuple):
    kept: int
    absorbed: int
    similarity: float
    size: int


def correlation_dendrogram(
    panel: Panel, universes: DataFrame, task_groups: int = TASK_GROUPS
) -> DataFrame:
    """Return each universe's merge steps, merging the two most similar clusters until one remains."""
    calendar = panel.calendar

    def cluster_universe(members):
        members = members.sort_by("ticker")
        merges = _generate_greedy_merges(
            to_unit_vectors(members, calendar), np.ones(len(members), dtype=int)
        )
        return _build_merge_table(members, list(merges))

    holdings = Holdings.of_panel(universes, panel.moving(), task_groups)
    merges = (
        holdings.short()
        .groupBy("universe_id")
        .applyInArrow(cluster_universe, _MERGE_COLUMNS)
    )
    if not holdings.has_long_lists:
        return merges

    def init_clusters(batches):
        for members, (vectors, _) in iter_standardized_blocks(batches, calendar):
            yield members.select(["universe_id", "ticker"]).append_column(
                "vector", matrix_to_vectors(vectors)
            )

    schema = "universe_id bigint, ticker string, vector array<double>"
    clusters = materialize(
        holdings.long().mapInArrow(init_clusters, schema).withColumn("size", F.lit(1))
    )
    return merges.unionByName(
        _cluster_large_universes(clusters, series_per_block(calendar, task_groups))
    )


def _generate_greedy_merges(vectors: np.ndarray, sizes: np.ndarray) -> Iterator[_Merge]:
    """Yield merges by descending similarity, breaking ties by name. Inputs must be sorted by name.

    ``upper_bounds`` bounds each cluster's highest similarity to a later cluster. Merging never
    increases that maximum, so a row is rescanned only when it has the highest upper bound.
    """
    similarity = vectors @ vectors.T
    sizes = sizes.copy()
    upper_bounds = np.append(np.full(len(sizes) - 1, np.inf), -np.inf)
    while upper_bounds[target := int(upper_bounds.argmax())] > -np.inf:
        row_similarities = similarity[target, target + 1 :].round(DECIMALS)
        if row_similarities.max() < upper_bounds[target]:
            upper_bounds[target] = row_similarities.max()
            continue
        source = target + 1 + int(row_similarities.argmax())
        pair = [target, source]
        size = int(sizes[pair].sum())
        yield _Merge(
            target, source, min(max(similarity[target, source], -1.0), 1.0), size
        )
        similarity[target] = similarity[:, target] = (
            sizes[pair, None] * similarity[pair]
        ).sum(0) / size
        similarity[:, source] = upper_bounds[source] = -np.inf
        sizes[target] = size


def _build_merge_table(clusters: pa.Table, merges: list[_Merge]) -> pa.Table:
    universe_id = clusters["universe_id"][0].as_py()
    names = clusters["ticker"].to_pylist()
    rows = (
        (
            universe_id,
            merge_no,
            names[merge.kept],
            names[merge.absorbed],
            merge.similarity,
            merge.size,
        )
        for merge_no, merge in enumerate(merges, start=1)
    )
    return pa.Table.from_pylist(
        [dict(zip(_MERGES.names, row)) for row in rows], _MERGES
    )


def _cluster_large_universes(clusters: DataFrame, task_groups: int) -> DataFrame:
    """Cluster universes too large for one task in multiple passes, preserving the exact merge order.

    Each pass ranks the clusters by their best pair and sends the top ``task_groups`` to one task.
    No pair involving an excluded cluster can outrank the next cluster's best pair, so the task can
    merge up to that bound. A cluster's ``best_pair`` is cached until either side of it is merged.
    """
    clusters = clusters.withColumn("best_pair", F.lit(None).cast(_PAIR))
    pass_results = []
    for pass_no in count():
        best_pairs = _find_best_pairs(clusters, min(BLOCK_SIZE, task_groups))
        ranked = with_row_number(best_pairs, ["universe_id"], ["best_pair", "ticker"])
        clusters = clusters.drop("best_pair")
        top_ranked = ranked.filter(F.col("position") <= task_groups + 1)
        candidates = clusters.join(top_ranked, _GROUP_KEY).withColumn(
            "is_bound", F.col("position") > task_groups
        )
        merges, merge_count = materialize_and_count(
            candidates.groupBy("universe_id").applyInArrow(
                _merge_top_clusters, f"{_MERGE_COLUMNS}, vector array<double>"
            )
        )
        pass_results.append(merges.drop("vector").withColumn("pass_no", F.lit(pass_no)))
        if not merge_count:
            break
        # A fully merged universe has one cluster and no pair, so the inner join drops it.
        paired = clusters.join(ranked.select(*_GROUP_KEY, "best_pair"), _GROUP_KEY)
        clusters = materialize(_apply_merges(paired, merges))
    numbered = with_row_number(
        reduce(DataFrame.union, pass_results), ["universe_id"], ["pass_no", "merge_no"]
    )
    return numbered.withColumn("merge_no", F.col("position").cast("int")).select(
        *_MERGES.names
    )


def _find_best_pairs(clusters: DataFrame, block_size: int) -> DataFrame:
    """Find each cluster's ``best_pair``, skipping comparisons where both clusters have one cached."""

    def find_nearest_neighbors(tile: Tile) -> pa.Table:
        matrix = tile.correlations(vectors_to_matrix(tile.members))
        return tile.pairs({"correlation": matrix}, top_k_mask(matrix, 1))

    new_pairs = map_tiles(
        _assign_search_blocks(clusters, block_size), find_nearest_neighbors
    ).select(
        "universe_id",
        F.explode(F.array("ticker1", "ticker2")).alias("ticker"),
        F.struct(
            (-round_for_comparison("correlation")).alias("distance"),
            "ticker1",
            "ticker2",
        ).alias("best_pair"),
    )
    cached_pairs = clusters.select(*new_pairs.columns).filter(F.isnotnull("best_pair"))
    return (
        new_pairs.union(cached_pairs)
        .groupBy(*_GROUP_KEY)
        .agg(F.min("best_pair").alias("best_pair"))
    )


def _assign_search_blocks(clusters: DataFrame, block_size: int) -> DataFrame:
    """Assign clusters without a cached best pair to the first blocks of their universe.

    For all other clusters, ``blocks`` restricts comparisons to those first blocks.
    """
    needs_search = F.isnull("best_pair")
    ticker_hash = F.xxhash64("ticker")
    block_counts = clusters.groupBy("universe_id").agg(
        F.ceil(F.count_if(needs_search) / block_size).alias("searching"),
        F.ceil(F.count_if(~needs_search) / block_size).alias("settled"),
    )
    search_blocks = F.col("searching")
    cached_blocks = F.col("settled")
    return lookup_join(
        clusters, block_counts.filter(search_blocks > 0), ["universe_id"]
    ).select(
        *_GROUP_KEY,
        "vector",
        F.when(needs_search, F.pmod(ticker_hash, search_blocks))
        .otherwise(search_blocks + F.pmod(ticker_hash, cached_blocks))
        .alias("block"),
        F.when(needs_search, search_blocks + cached_blocks)
        .otherwise(search_blocks)
        .alias("blocks"),
    )


def _merge_top_clusters(front):
    """Return the merges that sort before the bound, each with the resulting cluster's centroid."""
    bounds = [
        tuple(pair.values())
        for pair in front.filter(front["is_bound"])["best_pair"].to_pylist()
    ]
    clusters = front.filter(~front["is_bound"].to_numpy()).sort_by("ticker")
    names = clusters["ticker"].to_pylist()
    sizes = clusters["size"].to_numpy()

    def precedes_bound(merge: _Merge) -> bool:
        pair = (
            -np.round(merge.similarity, DECIMALS),
            names[merge.kept],
            names[merge.absorbed],
        )
        return all(pair < bound for bound in bounds)

    # The top clusters always include the universe's best pair, so the first merge needs no bound check.
    merge_iter = _generate_greedy_merges(vectors_to_matrix(clusters), sizes)
    merges = [next(merge_iter), *takewhile(precedes_bound, merge_iter)]
    vector_sums = vectors_to_matrix(clusters) * sizes[:, None]
    centroids = []
    for merge in merges:
        vector_sums[merge.kept] += vector_sums[merge.absorbed]
        centroids.append(vector_sums[merge.kept] / merge.size)
    return _build_merge_table(clusters, merges).append_column(
        "vector", matrix_to_vectors(np.array(centroids))
    )


def _apply_merges(clusters: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the clusters remaining after ``merges``, clearing ``best_pair`` where either side was merged."""
    merged = merges.groupBy("universe_id", F.col("name1").alias("ticker")).agg(
        F.max("merged_size").alias("size"),
        F.max_by("vector", "merged_size").alias("vector"),
    )
    absorbed_keys = merges.select("universe_id", F.col("name2").alias("ticker"))
    changed_keys = merged.select(*_GROUP_KEY).union(absorbed_keys).distinct()

    pair = F.col("best_pair")
    partner = F.when(pair["ticker1"] == F.col("ticker"), pair["ticker2"]).otherwise(
        pair["ticker1"]
    )
    unmerged = clusters.join(changed_keys, _GROUP_KEY, "left_anti").withColumn(
        "partner", partner
    )
    # The join key can be skewed: a cluster that tracks the market may be nearest to most of its universe.
    stale_partners = changed_keys.toDF("universe_id", "partner").withColumn(
        "lost", F.lit(True)
    )
    unmerged = lookup_join(
        unmerged, stale_partners, ["universe_id", "partner"], "left"
    ).select(*merged.columns, F.when(F.isnull("lost"), pair).alias("best_pair"))
    return unmerged.unionByName(
        merged.join(absorbed_keys, _GROUP_KEY, "left_anti"), allowMissingColumns=True
    )
