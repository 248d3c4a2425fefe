"""Test that the per-task join uses double precision for pairs that are ambiguous in single precision."""

from __future__ import annotations

import numpy as np
import pytest

from triagekit.llm.grid_order import join_intervals


@pytest.mark.parametrize("length", [64, 1536])
def test_classifies_near_threshold_pairs_correctly(length):
    rng = np.random.default_rng(length)
    num_pairs = 600
    bases = np.linalg.qr(rng.normal(size=(num_pairs, length, 2))).Q
    cosines = 0.9 + np.resize([1e-12, -1e-12], num_pairs)[:, None]
    paired_vectors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    unit_vectors = np.concatenate([bases[..., 0], paired_vectors])
    all_rows = slice(0, 2 * num_pairs)
    pair_batches = join_intervals(
        unit_vectors, unit_vectors[:, :8], all_rows, all_rows, 0.9, 0.45
    )
    actual = [
        pair
        for left, right in pair_batches
        for pair in zip(left.tolist(), right.tolist(), strict=True)
    ]
    assert sorted(actual) == [(row, row + num_pairs) for row in range(0, num_pairs, 2)]
