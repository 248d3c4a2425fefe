"""Content-defined chunking of text with a gear rolling hash.

A chunk boundary is placed at every line start, and before any word whose preceding rolling hash is the
minimum of a sliding window of ``chunk_words`` words. Boundaries depend only on local content, so an
insertion affects only nearby boundaries. Unlike a fixed bit mask, the window minimum also bounds the
chunk length without forced boundaries, which would depend on where the text starts.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

GEAR = np.frombuffer(hashlib.shake_128(b"gear").digest(4 * 256), "<u4")
# Each byte shifts the 32-bit hash by four bits, giving an eight-byte rolling window.
GEAR_SHIFT = 4
# A word plus its separator takes at least two bytes.
_WORDS_IN_HASH = 32 // GEAR_SHIFT // 2


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << GEAR_SHIFT) + GEAR[byte]`` at each byte, vectorized by window doubling."""
    hashes = GEAR.take(data)
    window = 1
    while window * GEAR_SHIFT < 32:
        hashes[window:] += hashes[:-window] << (window * GEAR_SHIFT)
        window *= 2
    return hashes


@dataclass(frozen=True)
class Chunker:
    """Chunks texts so that any two sharing ``passage_words`` consecutive words also share a span.

    A chunk has at most ``chunk_words`` words, which is short enough to match by chance. Texts are
    therefore compared by span: a run of consecutive chunks covering at least ``stretch_words`` words.
    """

    passage_words: int = 50
    chunk_words: int = 10

    def __post_init__(self):
        if self.chunk_words < 1 or self.stretch_words < self.chunk_words:
            raise ValueError(
                f"passages of {self.passage_words} words are too short for chunks of {self.chunk_words}"
            )

    @property
    def stretch_words(self) -> int:
        """Minimum number of words between a passage's first and last context-independent boundaries."""
        return self.passage_words - 2 * self.chunk_words - _WORDS_IN_HASH + 1

    def stretches(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end byte offsets of the spans starting at each boundary or ending at each line end."""
        data = np.frombuffer(text, np.uint8)
        is_whitespace = np.ones(len(data) + 2, bool)
        is_whitespace[1:-1] = (data == 32) | ((data >= 9) & (data <= 13))
        word_edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        starts, ends = word_edges[::2], word_edges[1::2]
        num_words = len(starts)
        min_words = self.stretch_words
        if num_words < min_words:
            return starts[:0], ends[:0]

        is_boundary = np.zeros(num_words + 1, bool)
        is_boundary[[0, num_words]] = True
        is_boundary[starts.searchsorted(np.flatnonzero(data == 10))] = True
        is_uncovered_line_end = is_boundary.copy()
        if num_words > self.chunk_words:
            windows = sliding_window_view(
                gear_hashes(data)[starts[1:] - 1], self.chunk_words
            )
            is_boundary[windows.argmin(axis=1) + np.arange(1, len(windows) + 1)] = True
        boundaries = np.flatnonzero(is_boundary)

        span_starts = boundaries[boundaries <= num_words - min_words]
        span_ends = boundaries[boundaries.searchsorted(span_starts + min_words)]
        is_uncovered_line_end[span_ends] = False
        line_ends = np.flatnonzero(is_uncovered_line_end[min_words:]) + min_words
        tail_starts = boundaries[
            boundaries.searchsorted(line_ends - min_words, side="right") - 1
        ]
        return (
            starts[np.concatenate([span_starts, tail_starts])],
            ends[np.concatenate([span_ends, line_ends]) - 1],
        )
