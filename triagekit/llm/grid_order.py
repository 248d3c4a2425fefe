"""The task-local part of the epsilon grid order join.

Based on Böhm et al., "Epsilon Grid Order: An Algorithm for the Similarity Join on Massive
High-Dimensional Data" (2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

_LEAF_ROWS = 256

_BoundingBox = tuple[np.ndarray, np.ndarray]


def normalize_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalized float64 vectors."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        matrix = (
            vectors.take(indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dim)
        )
        # Scale first so that squaring cannot overflow or underflow.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        yield indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compute_principal_axes(vectors: pa.ListArray, num_axes: int) -> np.ndarray:
    """Return the leading principal axes as orthonormal columns, zero-padded to ``num_axes`` columns.

    Only vectors of the most common dimension are used.
    """
    unit_vectors = max(
        (matrix for _, matrix in normalize_vectors(vectors)),
        key=len,
        default=np.ones((1, 1)),
    )
    basis = (
        np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
        .Vh[:num_axes]
        .T
    )
    return np.pad(basis, [(0, 0), (0, num_axes - basis.shape[1])])


def project(vectors: pa.ListArray, basis: np.ndarray) -> np.ndarray:
    """Normalize the vectors and project them onto ``basis``.

    The projection never increases the distance between unit vectors of the same dimension.
    """
    coordinates = np.zeros((len(vectors), basis.shape[1]))
    for indices, unit_vectors in normalize_vectors(vectors):
        shared_dims = min(unit_vectors.shape[1], len(basis))
        coordinates[indices] = unit_vectors[:, :shared_dims] @ basis[:shared_dims]
    return coordinates


def join_intervals(
    unit_vectors: np.ndarray,
    coordinates: np.ndarray,
    left: slice,
    right: slice,
    threshold: float,
    epsilon: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of unique index pairs whose cosine similarity is at least ``threshold``.

    Rows must be in grid order, and ``left`` must either equal or precede ``right``. Intervals are
    bisected until their bounding boxes are more than ``epsilon`` apart or they are small enough for a
    direct matrix multiplication. A float32 prefilter drops rows that miss the threshold by more than
    the rounding error bound, and the remaining candidates are verified in float64.
    """
    vectors_f32 = unit_vectors.astype(np.float32)
    f32_threshold = threshold - (unit_vectors.shape[1] + 4) * float(
        np.finfo(np.float32).eps
    )

    @cache
    def get_bounding_box(start: int, stop: int) -> _BoundingBox:
        return coordinates[start:stop].min(axis=0), coordinates[start:stop].max(axis=0)

    stack = [(left, right)] if _interval_size(left) and _interval_size(right) else []
    while stack:
        left, right = stack.pop()
        if (
            _box_distance(
                get_bounding_box(left.start, left.stop),
                get_bounding_box(right.start, right.stop),
            )
            > epsilon
        ):
            continue
        if max(_interval_size(left), _interval_size(right)) <= _LEAF_ROWS:
            rows = left.start + np.flatnonzero(
                (vectors_f32[right] @ vectors_f32[left].T).max(axis=0) >= f32_threshold
            )
            if len(rows):
                left_idx, right_idx = np.nonzero(
                    unit_vectors[rows] @ unit_vectors[right].T >= threshold
                )
                left_idx = rows[left_idx]
                right_idx = right_idx + right.start
                yield left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]
        elif left == right:
            lower, upper = _split_interval(left)
            stack += [(lower, lower), (lower, upper), (upper, upper)]
        elif _interval_size(left) >= _interval_size(right):
            stack += [(half, right) for half in _split_interval(left)]
        else:
            stack += [(left, half) for half in _split_interval(right)]


def _interval_size(interval: slice) -> int:
    return interval.stop - interval.start


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)


def _box_distance(left: _BoundingBox, right: _BoundingBox) -> float:
    (left_low, left_high), (right_low, right_high) = left, right
    axis_gaps = np.maximum(left_low - right_high, right_low - left_high)
    return float(np.linalg.norm(axis_gaps.clip(min=0)))
