"""Vectorised rolling hashes and sliding window minima."""

from __future__ import annotations

import numpy as np

# 2^64 divided by the golden ratio. It is odd, so it has an inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_LOW_HALF = np.uint64(0xFFFFFFFF)


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that the high output bits depend on every input bit."""
    return (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_BASE)


class SpanHasher:
    """Hashes any span of a byte array in constant time, from the prefix sums of a polynomial modulo 2^64.

    The hash is not collision-resistant, so use it only to find candidates and verify matches separately.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            (data + np.uint64(1)) * self._powers(_BASE, len(data)), out=self._sums[1:]
        )
        self._shifts = self._powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix_hash_bits(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        )

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, base, np.uint64))


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, comparing only the high 32 bits.

    Ties go to the first index. Selection depends only on the window's contents, so identical windows select the same
    hash regardless of their position.
    """
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    packed_minima = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & _LOW_HALF).view(np.int64)
