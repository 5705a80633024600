"""A forest of Burkhard-Keller trees over 64-bit fingerprints, stored in shared flat arrays."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lotbook.llm.arrays import run_ids, concat_ranges, find_runs

_NUM_DISTANCES = 65
_VISITS_AT_ONCE = 1 << 16


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the bits that differ between each pair of fingerprints."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BkForest(NamedTuple):
    """One BK-tree per bucket. Each child is keyed by its Hamming distance to its parent.

    Nodes are numbered in breadth-first order, so the roots come first and ``edges`` is sorted.
    """

    buckets: np.ndarray  # the bucket of each root, ascending
    nodes: np.ndarray  # the fingerprint of each node
    edges: np.ndarray  # parent * 65 + distance, for each non-root node

    @classmethod
    def grow(cls, buckets: np.ndarray, fingerprints: np.ndarray) -> "BkForest":
        """Build all trees level by level, inserting each fingerprint into its bucket's tree."""
        level_keys, nodes, num_nodes = [], [], 0
        keys, pending = buckets, fingerprints
        while len(pending):
            order = np.argsort(keys, kind="stable")
            keys, pending = keys[order], pending[order]
            # The first fingerprint for each key becomes a node; the rest go into its subtrees.
            starts, lengths = find_runs(keys)
            level_keys.append(keys[starts])
            nodes.append(pending[starts])
            parent = run_ids(lengths)
            edge = (num_nodes + parent) * _NUM_DISTANCES + hamming_distance(
                pending, nodes[-1][parent]
            )
            keys = np.delete(edge, starts)
            pending = np.delete(pending, starts)
            num_nodes += len(starts)
        return cls(
            level_keys[0],
            np.concatenate(nodes),
            np.concatenate(level_keys)[len(level_keys[0]) :],
        )

    def search(
        self, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and node indices of same-bucket matches within ``radius``.

        By the triangle inequality, a match can only lie below an edge whose key is within
        ``radius`` of the query's distance to the parent. Matches are yielded in bounded batches.
        """
        roots = np.searchsorted(self.buckets, buckets).clip(max=len(self.buckets) - 1)
        queries_with_tree = np.flatnonzero(self.buckets[roots] == buckets)
        stack = [(queries_with_tree, roots[queries_with_tree])]
        while stack:
            query, node = stack.pop()
            if len(query) > _VISITS_AT_ONCE:
                stack.extend(zip(np.array_split(query, 2), np.array_split(node, 2)))
                continue
            distance = hamming_distance(fingerprints[query], self.nodes[node])
            yield query[distance <= radius], node[distance <= radius]
            min_edge = node * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            max_edge = node * _NUM_DISTANCES + np.minimum(
                distance + radius, _NUM_DISTANCES - 1
            )
            starts = np.searchsorted(self.edges, min_edge)
            child_counts = np.searchsorted(self.edges, max_edge, "right") - starts
            if child_counts.any():
                stack.append(
                    (
                        query.repeat(child_counts),
                        concat_ranges(starts + len(self.buckets), child_counts),
                    )
                )
