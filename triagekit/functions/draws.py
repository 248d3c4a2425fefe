"""Deterministic hash-based sampling.

Each sample is derived from a hash of the row key, a seed and a salt. It does not depend on row
order, partitioning or task retries, and samples with different salts are independent.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, pmod, when, xxhash64

from triagekit.functions.columns import ColumnOrName

DEFAULT_SEED = 42
_RESOLUTION = 2**53


def seeded_hash(key: ColumnOrName, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a salted 64-bit hash of ``key``. Sorting by it gives a pseudorandom key order."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def sample_index(
    key: ColumnOrName, size: int, salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Sample an integer uniformly from 0 to ``size - 1``, inclusive."""
    return pmod(seeded_hash(key, salt, seed), lit(size))


def sample_weighted_label(
    key: ColumnOrName, weights: Mapping[str, float], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Sample a label with probability proportional to its weight."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError(
            "weights must not be negative, and at least one must be positive"
        )
    sample = sample_index(key, _RESOLUTION, salt, seed) * (total_weight / _RESOLUTION)
    *labels, last_label = (label for label, weight in weights.items() if weight > 0)
    upper_bounds = accumulate(weights[label] for label in labels)
    return coalesce(
        *(
            when(sample < bound, label)
            for label, bound in zip(labels, upper_bounds, strict=True)
        ),
        lit(last_label),
    )
