"""Link chain resolution, connected components and spanning forests, each in O(log n) join iterations.

Edge tables have ``source`` and ``target`` columns. Every iteration is materialized to shared storage,
so losing an executor requires recomputing at most one iteration.
"""

from collections.abc import Hashable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.numeric import ColumnOrName
from barwright.scaling.groups import deduplicate_by_key
from barwright.scaling.joins import ROWS_PER_SALT, salted_join
from barwright.scaling.scratch import materialize, materialize_and_count

# A graph with at most this many edges is processed in a single task.
TASK_EDGES = 100_000


class DisjointSets:
    """In-memory union-find for a subgraph small enough to fit in one task."""

    def __init__(self) -> None:
        self.parents: dict[Hashable, Hashable] = {}

    def root(self, node: Hashable) -> Hashable:
        """Return the smallest node in the set containing ``node``."""
        parents = self.parents
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def link(self, first: Hashable, second: Hashable) -> bool:
        """Merge the sets containing two nodes and return whether they were disjoint."""
        first = self.root(first)
        second = self.root(second)
        if first != second:
            self.parents[max(first, second)] = min(first, second)
        return first != second


def resolve_link_chains(
    links: DataFrame, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Resolve each source to the end of its chain, given one outgoing link per source.

    Returns ``source``, the final ``target`` and the number of ``hops``; the last two are null if the
    chain enters a cycle. Each pointer-jumping iteration doubles the distance covered, so if one
    resolves no chains, only cyclic chains remain. Resolved chains are not extended further, and the
    join is salted where many unresolved chains have reached the same node.
    """
    paths = unresolved = links.select(
        "source",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(True).alias("open"),
    )
    updated_columns = [
        F.coalesce("next_target", "target").alias("target"),
        (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
        F.coalesce("next_open", F.lit(False)).alias("open"),
    ]
    resolved, prev_open_count = paths.limit(0), None
    while True:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_open")
        extended = salted_join(
            unresolved, next_paths, ["target"], "left", rows_per_salt
        ).select("source", *updated_columns)
        materialized, open_count = materialize_and_count(extended, F.col("open"))
        paths = resolved.union(materialized)
        if open_count in (0, prev_open_count):
            break
        unresolved = materialized.filter("open")
        resolved = paths.filter("NOT open")
        prev_open_count = open_count
    result_columns = (
        F.when(~F.col("open"), F.col(name)).alias(name) for name in ("target", "hops")
    )
    return paths.select("source", *result_columns)


def connected_components(
    edges: DataFrame, max_task_edges: int = TASK_EDGES
) -> DataFrame:
    """Map each string or integer ``node`` to its ``component``, identified by its smallest node.

    The smallest node itself is omitted from the result. Each iteration links every node to its
    smallest neighbour and contracts the resulting trees, until the remaining edges fit in one task.
    """
    endpoints = ("source", "target")
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("source"), F.least(*endpoints).alias("target")
    )
    edges, edge_count = materialize_and_count(
        oriented_edges.filter("source != target").distinct()
    )
    if edge_count <= max_task_edges:
        renamed = edges.toDF("node", "component")
        return (
            renamed.coalesce(1).mapInArrow(_label_components, renamed.schema)
            if edge_count
            else renamed
        )

    parent_links = edges.groupBy("source").agg(F.min("target").alias("target"))
    trees = (
        resolve_link_chains(parent_links)
        .select("source", "target")
        .toDF("node", "component")
    )
    root_components = connected_components(
        _contract_edges(edges, trees), max_task_edges
    )
    return _relabel(trees, "component", root_components).unionByName(root_components)


def minimum_spanning_forest(
    edges: DataFrame, order: Sequence[ColumnOrName], max_task_edges: int = TASK_EDGES
) -> DataFrame:
    """Return the edges of the minimum spanning forest under ``order``, which must have no ties.

    Uses Boruvka's algorithm: every component selects its minimum outgoing edge, which at least halves
    the number of components per iteration. The result has all columns except ``source`` and ``target``.
    """
    forest_edges = [edges.limit(0)]
    edges, edge_count = materialize_and_count(edges)
    while edge_count:
        candidates = edges.withColumn("_owner", F.explode(F.array("source", "target")))
        min_edges = materialize(
            deduplicate_by_key(candidates, ["_owner"], order, F.min_by)
            .drop("_owner")
            .distinct()
        )
        forest_edges.append(min_edges)
        components = connected_components(min_edges, max_task_edges)
        edges, edge_count = materialize_and_count(_contract_edges(edges, components))
    return reduce(DataFrame.unionByName, forest_edges).drop("source", "target")


def _relabel(rows: DataFrame, name: str, components: DataFrame) -> DataFrame:
    labelled = salted_join(
        rows,
        components.select("node", "component").toDF(name, "_label"),
        [name],
        "left",
    )
    return labelled.withColumn(name, F.coalesce("_label", name)).select(*rows.columns)


def _contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    relabelled = _relabel(_relabel(edges, "source", components), "target", components)
    return relabelled.filter("source != target")


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    union_find = DisjointSets()
    for batch in batches:
        for source, target in zip(*batch.to_pydict().values()):
            union_find.link(source, target)
    if nodes := list(union_find.parents):
        yield pa.record_batch(
            [nodes, [union_find.root(node) for node in nodes]], batch.schema
        )
