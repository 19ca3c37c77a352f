"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for maximum inner product search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 10


class _InternalNode(NamedTuple):
    """An internal node. Each child is the index of another internal node or the bitwise complement of a leaf ID."""

    centres: np.ndarray
    reach: np.ndarray
    children: list[int]


class KMeansTree:
    """Recursively splits a sample ``branching`` ways until each leaf has at most ``leaf_size`` distinct vectors.

    Leaf IDs are assigned depth-first, so leaves with nearby IDs are close in vector space.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> None:
        self.dimension = sample.shape[1]
        self.n_leaves = 0
        self._forks: list[_InternalNode] = []
        self._root = self._grow(
            np.unique(sample, axis=0), branching, leaf_size, np.random.default_rng(seed)
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID, found by following the nearest centroid at each level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self._root, np.arange(len(vectors)))]
        while stack:
            node_id, rows = stack.pop()
            if node_id < 0:
                leaf_ids[rows] = ~node_id
            else:
                node = self._forks[node_id]
                assignments = _find_nearest_centroids(vectors[rows], node.centres)
                stack += [
                    (node.children[child], rows[assignments == child])
                    for child in np.unique(assignments)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order, keeping unexplored branches in a priority queue."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, self._root)]
        while queue:
            _, node_id = heapq.heappop(queue)
            if node_id < 0:
                yield ~node_id
            else:
                node = self._forks[node_id]
                scores = node.centres @ query + node.reach * query_norm
                for entry in zip((-scores).tolist(), node.children):
                    heapq.heappush(queue, entry)

    def _grow(
        self,
        vectors: np.ndarray,
        branching: int,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> int:
        centroids, assignments = _fit_k_means(
            vectors, min(branching, -(-2 * len(vectors) // leaf_size)), rng
        )
        radii, children = [], []
        for cluster_id, centroid in enumerate(centroids):
            members = vectors[assignments == cluster_id]
            # RMS deviation from the centroid per dimension. A subtree extends further, so it gets a larger radius.
            deviation = np.sqrt(np.mean((members - centroid) ** 2))
            if leaf_size < len(members) < len(vectors):
                children.append(self._grow(members, branching, leaf_size, rng))
                radii.append(2 * deviation)
            else:
                children.append(~self.n_leaves)
                radii.append(deviation)
                self.n_leaves += 1
        self._forks.append(_InternalNode(centroids, np.array(radii), children))
        return len(self._forks) - 1


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centroids.T - 0.5 * np.sum(centroids**2, axis=1), axis=1)


def _fit_k_means(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` centroids and each vector's cluster assignment. Empty clusters are dropped."""
    centroids = vectors[rng.permutation(len(vectors))[:k]]
    for _ in range(_LLOYD_ITERATIONS):
        nonempty_clusters, assignments = np.unique(
            _find_nearest_centroids(vectors, centroids), return_inverse=True
        )
        membership = assignments == np.arange(len(nonempty_clusters))[:, None]
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids, assignments
