"""MinHash document signatures computed with NumPy, used by ``minhash_join`` to detect near duplicates."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sequence, size, substring

from triagekit.llm.batches import make_text_udf

_SHINGLE_BATCH_SIZE = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinHasher:
    """Compute signatures of ``permutations`` 32-bit values over shingles of ``shingle_words`` words.

    Text is lowercased (ASCII only) and split on ASCII whitespace. Text shorter than the shingle size
    produces a single shingle, even if it has no words, so null, empty and blank texts match only each
    other. Each permutation is ``a * x + b`` modulo 2**32 with an odd ``a``. Its high bits, which
    determine the minimum, form the universal multiply-add-shift hash.
    """

    def __init__(self, permutations: int = 128, shingle_words: int = 5, seed: int = 0):
        self.permutations = permutations
        self.shingle_words = shingle_words
        coefficients = np.frombuffer(
            hashlib.shake_128(b"minhash %d" % seed).digest(8 * permutations), "<u4"
        )
        self._factors = coefficients[::2, None] | np.uint32(1)
        self._terms = coefficients[1::2, None].copy()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a 64-bit hash of every shingle in the text, including duplicates."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ hashes >> np.uint64(29)
            ) * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
        return hashes

    def signature(self, text: bytes) -> np.ndarray:
        shingles = (self.shingles(text) >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full(self.permutations, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = self._factors * shingles[start : start + _SHINGLE_BATCH_SIZE]
            permuted += self._terms
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return min_hashes.astype(">u4")


def minhash(text: Column | str, hasher: MinHasher = MinHasher()) -> Column:
    """Return the deterministic MinHash signature of the full text as binary, four bytes per permutation."""
    return make_text_udf(lambda value: hasher.signature(value).tobytes(), "binary")(
        text
    )


def estimate_jaccard(left: str, right: str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two signature columns."""
    offsets = sequence(lit(1), length(left), lit(4))
    matching_offsets = F.filter(
        offsets,
        lambda offset: substring(left, offset, 4) == substring(right, offset, 4),
    )
    return size(matching_offsets) * 4 / length(left)
