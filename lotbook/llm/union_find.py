"""Distributed union-find over 64-bit node ids, using arrays within tasks and shuffles across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotbook.llm.batches import Batches, Columns, map_batches
from lotbook.operators.groups import join_groups, aggregate_by
from lotbook.sources.scratch import materialize

EDGE_SCHEMA = "node BIGINT, parent BIGINT"

_MAX_EDGES_IN_MEMORY = 1 << 20


class DisjointSets:
    """Disjoint sets, each rooted at its smallest node. Methods take indices into ``nodes``."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._index = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of ``left`` and ``right`` nodes."""
        left = self._index[left]
        right = self._index[right]
        while (roots_differ := self._root[left] != self._root[right]).any():
            left = self._root[left[roots_differ]]
            right = self._root[right[roots_differ]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := self._root[self._root], self._root):
                self._root = grandparent

    def links(self) -> Columns:
        """Return a spanning forest as ``EDGE_SCHEMA`` columns, with one edge per non-root node."""
        is_child = self._root != np.arange(len(self._root))
        return self._nodes[is_child], self._nodes[self._root[is_child]]


def _build_spanning_forest(edge_batches: list[pa.RecordBatch]) -> Columns:
    table = pa.Table.from_batches(edge_batches)
    sets = DisjointSets(np.concatenate([column.to_numpy() for column in table.columns]))
    sets.unite(np.arange(len(table)), np.arange(len(table)) + len(table))
    return sets.links()


def _union_edge_batches(batches: Batches) -> Iterator[Columns]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _build_spanning_forest(buffer)
            # Carry over the last edge in case its node's edges continue in the next batch.
            buffer = [batch[-1:]]
    if buffer:
        yield _build_spanning_forest(buffer)


def _union_by_partition(edges: DataFrame) -> DataFrame:
    """Repartition edges by node and run union-find within each partition."""
    partitioned = (
        edges.select("node", "parent").repartition("node").sortWithinPartitions("node")
    )
    return materialize(
        map_batches(partitioned, _union_edge_batches, EDGE_SCHEMA), "sets"
    )


def _halve_paths(edges: DataFrame) -> DataFrame:
    grandparents = aggregate_by(edges, ["node AS parent"], grandparent="min(parent)")
    return join_groups(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(grandparent, parent) AS parent"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_status = aggregate_by(
        endpoints, ["node"], is_open="bool_or(is_child) AND count(*) > 1"
    )
    return node_status.filter("is_open").count() == 0


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its set.

    Edges are only grouped by child, and each task emits one edge per child, so even a very large
    set never has to fit in a single task. Each iteration is materialized in the shared folder.
    """
    forest = _union_by_partition(edges)
    while not _has_converged(forest):
        forest = _union_by_partition(_halve_paths(forest))
    return forest.withColumnRenamed("parent", "root")
