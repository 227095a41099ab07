"""A hierarchical k-means tree with best-bin-first search.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (TPAMI
2014). The tree stores only centroids; the vectors stay in a table, labelled with their leaf ID.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class TreeNode:
    """An internal node with one centroid per child, or a leaf with an ID in depth-first order."""

    centres: np.ndarray | None = None
    children: tuple[Self, ...] = ()
    leaf: int | None = None

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaves: int, branching: int, seed: int = 0
    ) -> Self:
        """Recursively split the sample with k-means into about ``leaves`` balanced clusters."""
        rng = np.random.default_rng(seed)
        leaf_counter = count()
        leaf_size = max(1.0, len(sample) / leaves)

        def build_subtree(points: np.ndarray, remaining_depth: int) -> Self:
            k = min(branching, round(len(points) / leaf_size))
            centroids = _kmeans(points, k, rng) if k > 1 and remaining_depth else ()
            if len(centroids) < 2:
                return cls(leaf=next(leaf_counter))
            labels = nearest_centroids(points, centroids)
            clusters = [points[labels == label] for label in range(len(centroids))]
            return cls(
                centroids,
                tuple(
                    build_subtree(cluster, remaining_depth - 1) for cluster in clusters
                ),
            )

        return build_subtree(sample, 2 * leaves.bit_length())

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID, found by greedily descending to the nearest centroid."""
        if self.leaf is not None:
            return np.full(len(vectors), self.leaf, np.int32)
        leaf_ids = np.empty(len(vectors), np.int32)
        labels = nearest_centroids(vectors, self.centres)
        for label in np.unique(labels):
            leaf_ids[labels == label] = self.children[label].leaves_of(
                vectors[labels == label]
            )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue keyed
        by distance. The next descent starts from the nearest node in the queue.
        """
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self)]
        while queue:
            node = heapq.heappop(queue)[2]
            while node.leaf is None:
                distances = np.square(node.centres - query).sum(axis=1).tolist()
                nearest, *siblings = sorted(zip(distances, tiebreaker, node.children))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
                node = nearest[2]
            yield node.leaf


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    return (np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Compute up to ``k`` centroids with Lloyd's algorithm, dropping empty clusters."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(LLOYD_ITERATIONS):
        labels = nearest_centroids(points, centroids)
        centroids = np.stack(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids
