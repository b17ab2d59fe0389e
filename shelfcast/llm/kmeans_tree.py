"""A hierarchical k-means tree with best-bin-first search (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import groups

_LLOYD_ITERATIONS = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Node ``n`` has centre ``centres[n]`` and ``children[n]``, empty for a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> KMeansTree:
        """Recursively cluster ``sample`` until each leaf has at most ``leaf_size`` vectors, or only identical ones."""
        rng = np.random.default_rng(seed)
        centres = [sample.mean(axis=0)]
        children = []
        queue = deque([sample])
        while queue:
            members = queue.popleft()
            clusters = _k_means(
                members, min(branching, -(-len(members) // leaf_size)), rng
            )
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centres), len(centres) + len(clusters)))
            centres += [cluster.mean(axis=0) for cluster in clusters]
            queue += clusters
        return cls(np.array(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                nearest = _assign_nearest_centres(
                    vectors[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (children[child], rows[members])
                    for child, members in groups(nearest)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, starting with the query's leaf.

        Each descent follows the nearest child and pushes its siblings onto a priority queue keyed by the
        distance to their centres. The next descent starts from the nearest branch in the queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                (_, node), *siblings = sorted(
                    zip(distances.tolist(), children, strict=True)
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield node


def _assign_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    shifted_centres = centres - centres[0]
    return (
        np.square(shifted_centres).sum(axis=1)
        - 2 * (vectors - centres[0]) @ shifted_centres.T
    ).argmin(axis=1)


def _k_means(vectors: np.ndarray, k: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Return up to ``k`` clusters using Lloyd's algorithm with k-means++ initialisation."""
    centres = [vectors[rng.integers(len(vectors))]]
    distances = np.square(vectors - centres[0]).sum(axis=1)
    while len(centres) < k and distances.any():
        centres.append(vectors[rng.choice(len(vectors), p=distances / distances.sum())])
        distances = np.minimum(distances, np.square(vectors - centres[-1]).sum(axis=1))
    clusters = [vectors]
    for _ in range(_LLOYD_ITERATIONS if len(centres) > 1 else 0):
        clusters = [
            vectors[members]
            for _, members in groups(
                _assign_nearest_centres(vectors, np.array(centres))
            )
        ]
        centres = [cluster.mean(axis=0) for cluster in clusters]
    return clusters
