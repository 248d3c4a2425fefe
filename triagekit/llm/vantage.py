"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

Each node partitions its points into those within a radius of its vantage point and those outside. By the
triangle inequality, a point more than ``max_distance`` beyond the radius has no neighbour inside. The inner
branch therefore also includes the points in that margin, so the two branches can be searched independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_VANTAGE_TRIALS = 6
_LEAF_SIZE = 384
_COMPARISON_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Split:
    vantage: np.uint64
    radius: int

    def branches(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner branch (including its margin) and the outer branch."""
        distances = np.bitwise_count(points ^ self.vantage)
        return distances <= self.radius + max_distance, distances > self.radius


def find_best_split(points: np.ndarray, max_distance: int) -> Split | None:
    """Search a few vantage points and all radii for the split with the fewest comparisons, or None if none helps."""
    best_split = None
    best_cost = float(len(points)) ** 2
    for vantage in points[:: max(1, len(points) // _VANTAGE_TRIALS)]:
        cumulative_counts = np.bincount(
            np.bitwise_count(points ^ vantage), minlength=65 + max_distance
        ).cumsum(dtype=float)
        costs = (
            cumulative_counts[max_distance:] ** 2
            + (len(points) - cumulative_counts[:65]) ** 2
        )
        radius = int(costs.argmin())
        if costs[radius] < best_cost:
            best_split = Split(vantage, radius)
            best_cost = costs[radius]
    return best_split


def find_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of all pairs within ``max_distance`` bits, in bounded batches. Pairs in a margin may repeat."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(indices) > _LEAF_SIZE and (
            split := find_best_split(node_points, max_distance)
        ):
            stack.extend(
                indices[branch] for branch in split.branches(node_points, max_distance)
            )
            continue
        step = max(1, _COMPARISON_BATCH_SIZE // max(1, len(indices)))
        for start in range(0, len(indices), step):
            left, right = np.nonzero(
                np.bitwise_count(
                    node_points[start : start + step, None] ^ node_points[start:]
                )
                <= max_distance
            )
            is_ordered = left < right
            yield indices[start + left[is_ordered]], indices[start + right[is_ordered]]


class ShardTree:
    """The top levels of a vantage-point tree, built from a sample. Every close pair shares at least one shard.

    A leaf with at most ``max_shard_points`` sample points is a single shard. A larger leaf, which is too
    dense for any split to help, is hash-partitioned into blocks instead, with one shard per pair of blocks.
    """

    def __init__(self, sample: np.ndarray, max_distance: int, max_shard_points: float):
        self._reach = max_distance
        self._splits: dict[int, tuple[Split, int]] = {}
        self._blocks: dict[int, int] = {}
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > max_shard_points and (
                split := find_best_split(points, max_distance)
            ):
                first_child = 2 * len(self._splits) + 1
                self._splits[node] = split, first_child
                stack.extend(
                    enumerate(
                        (
                            points[branch]
                            for branch in split.branches(points, max_distance)
                        ),
                        first_child,
                    )
                )
            else:
                self._blocks[node] = max(
                    2, int(np.ceil(2 * len(points) / max_shard_points))
                )

    def route(
        self, points: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of ``(leaf, shard within the leaf, point)``. ``hashes`` determine each point's block."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if node in self._splits:
                split, first_child = self._splits[node]
                children = enumerate(
                    split.branches(points[indices], self._reach), first_child
                )
                stack.extend(
                    (child, indices[branch])
                    for child, branch in children
                    if branch.any()
                )
                continue
            n_blocks = self._blocks[node]
            block_ids = hashes[indices] % n_blocks
            for offset in range(1, n_blocks):
                paired_ids = (block_ids + offset) % n_blocks
                yield node, np.minimum(block_ids, paired_ids) * n_blocks + np.maximum(
                    block_ids, paired_ids
                ), points[indices]
