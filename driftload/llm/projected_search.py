"""Nearest neighbour search within one task, using a kd-tree over a few Gaussian projections.

The projections are 2-stable: the squared distance of two projected vectors, divided by that of the
originals, follows the chi-square distribution. So a vector that is nearer than the k-th best lies,
with known probability, within a radius in projected space, and the search can stop there (Sun et
al., "SRS: solving c-approximate nearest neighbor queries with a tiny index", 2014).
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class KdTree:
    """A complete binary tree of median splits. Node n has children 2n + 1 and 2n + 2."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, leaf_size: float) -> tuple[Self, list[np.ndarray]]:
        """Split until leaves fit ``leaf_size``. Return the tree and each leaf's point indices."""
        axes = []
        cuts = []
        level = [np.arange(len(points))]
        while max(map(len, level)) > max(leaf_size, 2):
            next_level = []
            for indices in level:
                axis = points[indices].var(axis=0).argmax()
                indices = indices[np.argsort(points[indices, axis], kind="stable")]
                next_level += np.array_split(indices, 2)
                axes.append(axis)
                cuts.append(points[next_level[-1][0], axis])
            level = next_level
        return cls(np.array(axes, np.int64), np.array(cuts)), level

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(len(self.cuts).bit_length()):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes - len(self.cuts)

    def regions(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds of each leaf's region."""
        high = np.full((2 * len(self.cuts) + 1, dimensions), np.inf)
        low = -high
        for node, (axis, cut) in enumerate(zip(self.axes, self.cuts)):
            children = [2 * node + 1, 2 * node + 2]
            low[children], high[children] = low[node], high[node]
            high[children[0], axis] = low[children[1], axis] = cut
        return low[len(self.cuts) :], high[len(self.cuts) :]


class Shard:
    """The searchable leaves of one kd-tree, each given as an ``(ids, vectors)`` pair."""

    def __init__(
        self, leaves: list[tuple[np.ndarray, np.ndarray]], directions: np.ndarray
    ):
        sizes = np.array([len(ids) for ids, _ in leaves])
        # Pad shorter leaves with their last vector so that their bounding boxes do not change.
        padded_indices = np.minimum(np.arange(sizes.max()), sizes[:, None] - 1)
        self._real = np.arange(sizes.max()) < sizes[:, None]
        self._ids = np.stack(
            [ids[idx] for (ids, _), idx in zip(leaves, padded_indices)]
        )
        self._vectors = np.stack(
            [vectors[idx] for (_, vectors), idx in zip(leaves, padded_indices)]
        )
        self._points = np.stack(
            [project(vectors, directions) for vectors in self._vectors]
        )
        self._directions = directions

    def nearest(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        bounds: np.ndarray,
        k: int,
        stretch: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find up to k neighbours of each query within its squared distance bound.

        Queries advance in lockstep, each visiting leaves in order of projected distance. A query
        computes exact distances for vectors whose projected squared distance is within ``stretch``
        times its k-th best, and stops at the first leaf beyond that limit.

        Returns query ids, neighbour ids and squared distances.
        """
        points = project(queries, self._directions)
        box_dists = squared_box_distances(
            points, self._points.min(axis=1), self._points.max(axis=1)
        )
        best_dists = np.full((len(ids), k), np.inf)
        best_ids = np.full((len(ids), k), _NO_ID)
        active = np.arange(len(ids))
        for leaves in np.argsort(box_dists, axis=1, kind="stable").T:
            limits = np.minimum(best_dists[:, -1], bounds)
            active = active[
                box_dists[active, leaves[active]] <= stretch * limits[active]
            ]
            if not len(active):
                break
            leaf, limit = leaves[active], limits[active, None]
            in_range = (
                _squared_norms(self._points[leaf] - points[active, None])
                <= stretch * limit
            )
            row, slot = np.nonzero(in_range & self._real[leaf])
            dists = np.full(in_range.shape, np.inf)
            dists[row, slot] = _squared_norms(
                self._vectors[leaf[row], slot] - queries[active[row]]
            )
            dists[dists > limit] = np.inf
            has_candidates = np.isfinite(dists).any(axis=1)
            to_update = active[has_candidates]
            merged_dists = np.hstack([best_dists[to_update], dists[has_candidates]])
            merged_ids = np.hstack(
                [best_ids[to_update], self._ids[leaf[has_candidates]]]
            )
            order = np.lexsort((merged_ids, merged_dists))[:, :k]
            best_dists[to_update] = np.take_along_axis(merged_dists, order, axis=1)
            best_ids[to_update] = np.take_along_axis(merged_ids, order, axis=1)
        is_match = np.isfinite(best_dists)
        return (
            np.repeat(ids, is_match.sum(axis=1)),
            best_ids[is_match],
            best_dists[is_match],
        )


def project(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Project vectors onto ``directions``. Unlike matmul, this rounds equal vectors identically."""
    return np.stack(
        [(vectors * direction).sum(axis=1) for direction in directions], axis=1
    )


def squared_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    dists = np.zeros((len(points), len(low)))
    for values, lows, highs in zip(points.T[:, :, None], low.T, high.T):
        dists += np.square(np.clip(values, lows, highs) - values)
    return dists


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        half = value / 2
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in shapes
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.square(differences, out=differences).sum(axis=-1)
