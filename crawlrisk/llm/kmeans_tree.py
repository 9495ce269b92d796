"""Hierarchical k-means tree (Muja and Lowe, 2009) with best-bin-first maximum inner product search."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12
# Nodes are ranked by an optimistic inner product estimate: this many standard deviations above the centroid's score.
_OPTIMISM = 2.5


@dataclass(frozen=True)
class InternalNode:
    """A non-leaf node. A child `c` refers to internal node `c` if `c >= 0`, and to leaf `~c` otherwise."""

    centres: np.ndarray
    # Standard deviation of each child cluster along a random direction.
    spreads: np.ndarray
    children: list[int]


class KMeansTree:
    """Recursively partitions a sample with k-means until each leaf has at most `leaf_size` distinct vectors.

    Leaf IDs are assigned in depth-first order, so leaves with nearby IDs are close in the vector space.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int, seed: int):
        rng = np.random.default_rng(seed)
        self.forks: list[InternalNode] = []
        self.n_leaves = 0
        stack = [(np.unique(sample, axis=0), [])]
        while stack:
            points, siblings = stack.pop()
            centroids, labels = _fit_kmeans(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            if len(centroids) == 1 and self.forks:
                siblings.append(~self.n_leaves)
                self.n_leaves += 1
                continue
            clusters = [points[labels == label] for label in range(len(centroids))]
            node = InternalNode(
                centroids,
                np.sqrt([cluster.var(axis=0).mean() for cluster in clusters]),
                [],
            )
            siblings.append(len(self.forks))
            self.forks.append(node)
            stack += [(cluster, node.children) for cluster in reversed(clusters)]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector, found by descending to the nearest centroid at each level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node_id, rows = stack.pop()
            if node_id < 0:
                leaf_ids[rows] = ~node_id
            else:
                labels = _assign_nearest_centroids(
                    vectors[rows], self.forks[node_id].centres
                )
                stack += [
                    (self.forks[node_id].children[label], rows[labels == label])
                    for label in np.unique(labels)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-bin-first order, keeping unexplored branches in a priority queue."""
        std_weight = _OPTIMISM * np.linalg.norm(query)
        heap = [(0.0, 0)]
        while heap:
            _, node_id = heapq.heappop(heap)
            if node_id < 0:
                yield ~node_id
            else:
                node = self.forks[node_id]
                for entry in zip(
                    (-std_weight * node.spreads - node.centres @ query).tolist(),
                    node.children,
                ):
                    heapq.heappush(heap, entry)


def _fit_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` centroids and the cluster label of each point. Empty clusters are dropped."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        labels = _assign_nearest_centroids(points, centroids)
        membership = np.unique(labels)[:, None] == labels
        prev_centroids = centroids
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
        if np.array_equal(prev_centroids, centroids):
            break
    non_empty, labels = np.unique(
        _assign_nearest_centroids(points, centroids), return_inverse=True
    )
    return centroids[non_empty], labels


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
