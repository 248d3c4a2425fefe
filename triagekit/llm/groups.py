"""Group near duplicates into connected components and pick a representative (``leader``) for each."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from triagekit.operators.graphs import connected_components
from triagekit.operators.joins import join_salted, with_group_totals
from triagekit.workspace import materialize


class UnionFind:
    """Union-find over one task's row indices. Reduces any number of pairs to one edge per row."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, indices: np.ndarray) -> np.ndarray:
        current = self._parents[indices]
        while ((parents := self._parents[current]) != current).any():
            self._parents[current] = self._parents[parents]
            current = parents
        self._parents[indices] = current
        return current

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )

    def links(self, nodes: pa.ChunkedArray) -> pa.Table:
        """Return an edge from each non-root ``node`` to its root (``other``)."""
        indices = np.arange(len(self._parents))
        roots = self.roots(indices)
        is_non_root = roots != indices
        return pa.table(
            {
                "node": nodes.take(indices[is_non_root]),
                "other": nodes.take(roots[is_non_root]),
            }
        )


def with_component_leaders(
    members: DataFrame, edges: DataFrame, member_col: str
) -> DataFrame:
    """Add ``leader``: the minimum ``member_col`` value in each row's connected component, including its own.

    Rows with the same ``node`` are duplicates, and ``edges`` connect ``node`` to ``other``. Handles skew:
    neither a heavily duplicated node nor a large component is collected into a single task.
    """
    joined_df = join_salted(members, connected_components(edges), ["node"], member_col)
    components = materialize(
        joined_df.withColumn("component", coalesce("component", "node")), "groups"
    )
    return with_group_totals(
        components, ["component"], member_col, leader=(F.min, member_col)
    ).drop("component")
