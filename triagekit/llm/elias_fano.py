"""Elias-Fano encoding of sorted integers, using about ``2 + log2(mean gap)`` bits per value with random access."""

from __future__ import annotations

import struct

import numpy as np

_HEADER = "<IIB"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_BYTES = 64
_VALUE_BATCH_SIZE = 2**14


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of fewer than 2**32 unsigned 64-bit integers.

    The low bits of each value are bit-packed. Value ``i`` also sets the bit at position ``i`` plus its
    high bits in a bit vector, and a rank directory stores the number of set bits before each 512-bit
    block. The layout is a header (value count, block count, low-bit width), the directory, the bit
    vector and the low bits, all little-endian.
    """
    values = np.asarray(values, np.uint64)
    count = len(values)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must not decrease")
    if not count:
        return struct.pack(_HEADER, 0, 0, 0)
    low_width = max(0, ((int(values[-1]) + 1) // count).bit_length() - 1)
    positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(count)
    num_blocks = int(positions[-1]) // (8 * _BLOCK_BYTES) + 1
    high_bits = np.zeros(num_blocks * 8 * _BLOCK_BYTES, bool)
    high_bits[positions] = True
    directory = positions.searchsorted(np.arange(num_blocks) * 8 * _BLOCK_BYTES).astype(
        "<u4"
    )
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    low_bits = np.unpackbits(value_bytes, axis=1, count=low_width, bitorder="little")
    sections = (
        directory,
        np.packbits(high_bits, bitorder="little"),
        np.packbits(low_bits, bitorder="little"),
    )
    return struct.pack(_HEADER, count, num_blocks, low_width) + b"".join(
        section.tobytes() for section in sections
    )


class EliasFano:
    """Random-access reader that queries the output of :func:`encode` without fully decoding it."""

    def __init__(self, encoded: bytes):
        self._count, num_blocks, self._width = struct.unpack_from(_HEADER, encoded)
        self._directory = np.frombuffer(encoded, "<u4", num_blocks, _HEADER_BYTES)
        payload = np.frombuffer(encoded, np.uint8)[
            _HEADER_BYTES + self._directory.nbytes :
        ]
        self._highs = payload[: num_blocks * _BLOCK_BYTES].reshape(
            num_blocks, _BLOCK_BYTES
        )
        self._lows = payload[num_blocks * _BLOCK_BYTES :]

    def __len__(self) -> int:
        return self._count

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based positions."""
        ranks = np.asarray(ranks, np.int64)
        if ((ranks < 0) | (ranks >= self._count)).any():
            raise IndexError(f"the list has {self._count} values")
        values = np.empty(len(ranks), np.uint64)
        for start in range(0, len(ranks), _VALUE_BATCH_SIZE):
            batch = ranks[start : start + _VALUE_BATCH_SIZE]
            high_bits = (self._set_bit_positions(batch) - batch).astype(np.uint64)
            values[start : start + len(batch)] = high_bits << np.uint64(
                self._width
            ) | self._low_bits(batch)
        return values

    def _set_bit_positions(self, ranks: np.ndarray) -> np.ndarray:
        """Locate each rank's set bit: find the block via the directory, then the byte and bit via popcounts."""
        row_idx = np.arange(len(ranks))
        block = self._directory.searchsorted(ranks.astype("<u4"), side="right") - 1
        rank_in_block = ranks - self._directory[block]
        popcounts = np.bitwise_count(self._highs[block])
        cumulative_counts = popcounts.cumsum(axis=1, dtype=np.int16)
        byte = (cumulative_counts > rank_in_block[:, None]).argmax(axis=1)
        rank_in_byte = (
            rank_in_block - cumulative_counts[row_idx, byte] + popcounts[row_idx, byte]
        )
        bits = np.unpackbits(
            self._highs[block, byte][:, None], axis=1, bitorder="little"
        )
        bit = (bits.cumsum(axis=1, dtype=np.int8) > rank_in_byte[:, None]).argmax(
            axis=1
        )
        return (block * _BLOCK_BYTES + byte) * 8 + bit

    def _low_bits(self, ranks: np.ndarray) -> np.ndarray:
        bit_offsets = ranks[:, None] * self._width + np.arange(self._width)
        bits = (self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(np.uint64)
        return (bits << np.arange(self._width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
