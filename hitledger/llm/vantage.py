"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming radius.

By the triangle inequality, the distances of a matching pair to any vantage point differ by at most the
radius. Both points therefore lie beyond a node's distance threshold, or both lie within the threshold
plus the radius. The two branches overlap in that band, so no cross-branch comparisons are needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_DISTANCES = 65
_LEAF_SIZE = 384
_PROBE_SIZE = 256
_COMPARISON_BATCH_SIZE = 1 << 20
# Split a node only if its branches together cost less than this fraction of the node's cost.
_MAX_SPLIT_COST_RATIO = 0.95


def _find_best_split(
    points: np.ndarray, radius: int, exponent: int, rng: np.random.Generator
) -> tuple[np.uint64, int] | None:
    """Return the cheapest sampled (vantage point, threshold), or None if none helps. Branch cost is size ** exponent."""
    sample = (
        points[rng.integers(len(points), size=_PROBE_SIZE)]
        if len(points) > _PROBE_SIZE
        else points
    )
    # A data point can separate a dense cluster from the rest, while a random point can split the cluster itself.
    data_candidates = points[rng.integers(len(points), size=6)]
    candidates = np.concatenate(
        [data_candidates, rng.integers(1 << 64, size=6, dtype=np.uint64)]
    )
    bins = (
        np.bitwise_count(candidates[:, None] ^ sample)
        + _NUM_DISTANCES * np.arange(len(candidates))[:, None]
    )
    counts = np.bincount(
        bins.ravel(), minlength=_NUM_DISTANCES * len(candidates)
    ).reshape(-1, _NUM_DISTANCES)
    cdf = counts.cumsum(axis=1) / len(sample)
    costs = (
        cdf[:, radius:] ** exponent
        + (1 - cdf[:, : _NUM_DISTANCES - radius]) ** exponent
    )
    best, threshold = np.unravel_index(costs.argmin(), costs.shape)
    return (
        (candidates[best], int(threshold))
        if costs[best, threshold] < _MAX_SPLIT_COST_RATIO
        else None
    )


def _branch_masks(
    points: np.ndarray, vantage_point, threshold, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(points ^ vantage_point)
    return distances <= threshold + radius, distances > threshold


def find_pairs_within_radius(
    points: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield exactly the index pairs within `radius`, in bounded batches. A pair may appear more than once."""
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(node_points) > _LEAF_SIZE and (
            split := _find_best_split(node_points, radius, 2, rng)
        ):
            stack += [
                indices[mask] for mask in _branch_masks(node_points, *split, radius)
            ]
            continue
        step = _COMPARISON_BATCH_SIZE // (len(node_points) + 1) + 1
        for start in range(0, len(node_points), step):
            within_radius = (
                np.bitwise_count(
                    node_points[start : start + step, None] ^ node_points[start:]
                )
                <= radius
            )
            left, right = np.divmod(
                np.flatnonzero(within_radius), within_radius.shape[1]
            )
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


@dataclass(frozen=True)
class ShardTree:
    """The upper levels of a vantage-point tree, with shards as leaves. Any two points within the radius share a shard.

    Node `i` has its inner child at `inner[i]` and its outer child at `inner[i] + 1`. For a leaf, `inner[i]` is -1.
    """

    radius: int
    vantage: np.ndarray
    limit: np.ndarray
    inner: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, leaf_size: int) -> "ShardTree":
        """Build a tree targeting `leaf_size` sample points per leaf. The sample affects balance, not correctness.

        The split cost is cubic rather than quadratic in branch size, so a dense cluster is distributed
        across tasks even when its branches overlap too much to save comparisons.
        """
        rng = np.random.default_rng(0)
        nodes, stack, num_nodes = {}, [(0, sample)], 1
        while stack:
            node, node_points = stack.pop()
            split = (
                _find_best_split(node_points, radius, 3, rng)
                if len(node_points) > leaf_size
                else None
            )
            nodes[node] = (*split, num_nodes) if split else (0, 0, -1)
            if split:
                stack += enumerate(
                    (
                        node_points[mask]
                        for mask in _branch_masks(node_points, *split, radius)
                    ),
                    num_nodes,
                )
                num_nodes += 2
        vantage_points, thresholds, inner_children = zip(
            *(nodes[node] for node in range(num_nodes))
        )
        return cls(
            radius,
            np.array(vantage_points, np.uint64),
            np.array(thresholds),
            np.array(inner_children),
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (shard ids, points), emitting each point once per shard it belongs to."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self.inner[nodes] < 0
            yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            inner_mask, outer_mask = _branch_masks(
                points, self.vantage[nodes], self.limit[nodes], self.radius
            )
            nodes = np.concatenate(
                [self.inner[nodes[inner_mask]], self.inner[nodes[outer_mask]] + 1]
            )
            points = np.concatenate([points[inner_mask], points[outer_mask]])
