"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 8
NOT_A_LEAF = -1


@dataclass(frozen=True)
class KMeansTree:
    """An array-backed tree rooted at node 0. Node ``n`` has ``n_children[n]`` children, starting at ``first_child[n]``.

    ``leaf_of`` numbers the leaves in depth-first order, so leaves with nearby ids are close in vector space.
    """

    centres: np.ndarray
    first_child: list[int]
    n_children: list[int]
    leaf_of: list[int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int
    ) -> "KMeansTree":
        """Split nodes with k-means until each holds at most ``leaf_size`` distinct sample vectors."""
        rng = np.random.default_rng(seed)
        sample = np.unique(sample, axis=0)
        centroids = [sample.mean(axis=0)]
        first_child = [0]
        n_children = [0]
        leaf_of = [NOT_A_LEAF]
        stack, n_leaves = [(0, sample)], 0
        while stack:
            node, points = stack.pop()
            clusters = (
                _kmeans_split(points, branching, rng) if len(points) > leaf_size else []
            )
            if len(clusters) < 2:
                leaf_of[node], n_leaves = n_leaves, n_leaves + 1
                continue
            first_child[node], n_children[node] = len(centroids), len(clusters)
            for centroid, cluster_points in clusters:
                stack.append((len(centroids), cluster_points))
                centroids.append(centroid)
                first_child.append(0)
                n_children.append(0)
                leaf_of.append(NOT_A_LEAF)
        return cls(np.array(centroids), first_child, n_children, leaf_of)

    @property
    def n_leaves(self) -> int:
        return max(self.leaf_of) + 1

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if self.leaf_of[node] != NOT_A_LEAF:
                leaf_ids[rows] = self.leaf_of[node]
                continue
            labels = _nearest_centroid(vectors[rows], self._children(node))
            stack += [
                (self.first_child[node] + child, rows[labels == child])
                for child in np.unique(labels)
            ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        The search descends to the nearest child and pushes its siblings onto a priority queue keyed by
        centroid distance. After each leaf, it resumes from the nearest unexplored branch.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.leaf_of[node] == NOT_A_LEAF:
                distances = np.square(self._children(node) - query).sum(axis=1).tolist()
                (_, node), *siblings = sorted(
                    (distance, child)
                    for child, distance in enumerate(distances, self.first_child[node])
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield self.leaf_of[node]

    def _children(self, node: int) -> np.ndarray:
        return self.centres[
            self.first_child[node] : self.first_child[node] + self.n_children[node]
        ]


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(
        np.square(centroids).sum(axis=1) - 2 * points @ centroids.T, axis=1
    )


def _kmeans_split(
    points: np.ndarray, branching: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run k-means and return a (centroid, points) pair for each non-empty cluster."""
    centroids = points[
        rng.choice(len(points), min(branching, len(points)), replace=False)
    ]
    for _ in range(LLOYD_ITERATIONS):
        membership = (
            _nearest_centroid(points, centroids) == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centroids = (
            membership.astype(np.float64)
            @ points
            / membership.sum(axis=1, keepdims=True)
        )
    labels = _nearest_centroid(points, centroids)
    return [(centroids[label], points[labels == label]) for label in np.unique(labels)]
