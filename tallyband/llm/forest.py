"""A forest of random-projection trees over one shard of vectors (Dasgupta and Freund, 2008)."""

import heapq
import math
from collections.abc import Iterator
from itertools import islice

import numpy as np

# Number of shard rows sampled as queries to calibrate the search budget against brute-force search.
PROBES = 128


class Forest:
    """Balanced trees over unit vectors. Node ``i`` has the children ``2i`` and ``2i + 1``, and the root is 1."""

    def __init__(self, unit_vectors: np.ndarray, trees: int, leaf_rows: int, seed: int):
        self.units = unit_vectors
        self.rng = np.random.default_rng(seed)
        self.depth = max(math.ceil(math.log2(len(unit_vectors) / leaf_rows)), 0)
        self.normals = np.zeros(
            (trees, 1 << self.depth, unit_vectors.shape[1]), unit_vectors.dtype
        )
        self.medians = np.zeros((trees, 1 << self.depth))
        self.orders = [self._grow(tree) for tree in range(trees)]

    def _edges(self, level: int) -> np.ndarray:
        return len(self.units) * np.arange((1 << level) + 1) >> level

    def _grow(self, tree: int) -> np.ndarray:
        """Build one tree level by level and return its row indices in leaf order.

        Each node is split at the median projection onto the line through two of its rows, chosen at random.
        """
        order = np.arange(len(self.units))
        for level in range(self.depth):
            offsets = self._edges(level)
            node_ids = np.repeat(np.arange(1 << level), np.diff(offsets))
            pivots_a, pivots_b = self.units[
                order[self.rng.integers(offsets[:-1], offsets[1:], (2, 1 << level))]
            ]
            normals = (
                pivots_a
                - pivots_b
                + 1e-6 * self.rng.standard_normal(pivots_a.shape, pivots_a.dtype)
            )
            normals /= np.linalg.norm(normals, axis=1, keepdims=True)
            projections = np.einsum("ij,ij->i", self.units[order], normals[node_ids])
            sort_idx = np.argsort(4.0 * node_ids + projections)
            order = order[sort_idx]
            projections = projections[sort_idx]
            split_idx = self._edges(level + 1)[1::2]
            self.normals[tree, 1 << level : 2 << level] = normals
            self.medians[tree, 1 << level : 2 << level] = (
                projections[split_idx - 1] + projections[split_idx]
            ) / 2
        return order

    def leaves(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the row indices of every leaf of every tree in best-first order.

        All trees share one priority queue of unexplored branches, ordered by the sum of squared margins of the
        splits crossed to reach them.
        """
        queue = [(0.0, tree, 1) for tree in range(len(self.orders))]
        n_rows = len(self.units)
        first_leaf = 1 << self.depth
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = float(
                    self.normals[tree, node].dot(query) - self.medians[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            leaf = node - first_leaf
            yield self.orders[tree][
                n_rows * leaf >> self.depth : n_rows * (leaf + 1) >> self.depth
            ]

    def candidates(self, query: np.ndarray, n_leaves: int) -> np.ndarray:
        """Return the distinct row indices in the best ``n_leaves`` leaves for ``query``."""
        is_candidate = np.zeros(len(self.units), bool)
        is_candidate[np.concatenate(list(islice(self.leaves(query), n_leaves)))] = True
        return np.flatnonzero(is_candidate)

    def leaves_needed(self, k: int, recall: float) -> int:
        """Estimate how many leaves to search to reach ``recall`` at ``k``, using sampled shard rows as queries."""
        hit_ranks = []
        for row in self.rng.permutation(len(self.units))[:PROBES]:
            nearest = np.argsort(self.units @ -self.units[row])[: k + 1]
            missing = set(nearest.tolist()) - {row}
            for leaf_rank, leaf in enumerate(self.leaves(self.units[row]), 1):
                hits = missing.intersection(leaf.tolist())
                hit_ranks += [leaf_rank] * len(hits)
                missing -= hits
                if not missing:
                    break
        return max(len(self.orders), math.ceil(np.quantile(hit_ranks or [0], recall)))
