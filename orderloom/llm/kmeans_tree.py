"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ROUNDS = 12
# Score bonus for an internal node, in standard deviations of its children around its centroid.
OPTIMISM = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree stored in breadth-first order. Node 0 is the root; leaves have no children."""

    centres: np.ndarray
    children: list[range]
    headroom: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, leaf_size: float, branching: int, seed: int
    ) -> KMeansTree:
        """Split the sample until each leaf has at most ``leaf_size`` rows or only duplicates."""
        rng = np.random.default_rng(seed)
        centroids = [sample.mean(axis=0)]
        members = [np.arange(len(sample))]
        children = []
        while len(children) < len(centroids):
            rows, first_child = members[len(children)], len(centroids)
            n_clusters = min(branching, math.ceil(len(rows) / leaf_size))
            child_centroids, labels = _k_means(sample[rows], n_clusters, rng)
            if len(unique_labels := np.unique(labels)) > 1:
                centroids += list(child_centroids[unique_labels])
                members += [rows[labels == label] for label in unique_labels]
            children.append(range(first_child, len(centroids)))
        centroids, score_margins = np.array(centroids), np.zeros(len(centroids))
        for node, child_ids in reversed(list(enumerate(children))):
            if child_ids:
                stddev = np.sqrt(np.mean((centroids[child_ids] - centroids[node]) ** 2))
                score_margins[node] = score_margins[child_ids].max() + OPTIMISM * stddev
        return cls(centroids, children, score_margins)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if child_ids := self.children[node]:
                nearest = _nearest_centroids(vectors[rows], self.centres[child_ids])
                stack += [
                    (child_ids[n], rows[nearest == n]) for n in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield leaves in best-first order of their estimated inner product with ``query``.

        Unexplored branches are held in a priority queue, and the highest-scoring is expanded next.
        """
        queue = [(0.0, 0)]
        query_norm = np.linalg.norm(query)
        while queue:
            node = heapq.heappop(queue)[1]
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                scores = (
                    self.centres[child_slice] @ query
                    + query_norm * self.headroom[child_slice]
                )
                for entry in zip((-scores).tolist(), child_ids):
                    heapq.heappush(queue, entry)
            else:
                yield node


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def _k_means(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    distinct_rows = np.unique(
        vectors @ rng.normal(size=vectors.shape[1]), return_index=True
    )[1]
    centroids = vectors[rng.permutation(distinct_rows)[:k]]
    for _ in range(LLOYD_ROUNDS if len(centroids) > 1 else 0):
        membership = (
            _nearest_centroids(vectors, centroids) == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids, _nearest_centroids(vectors, centroids)
