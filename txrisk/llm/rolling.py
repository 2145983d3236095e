"""Position-independent hashes of byte strings and words, vectorised over many texts.

Texts are handled as one byte buffer with text boundaries. Every byte maps to
a fixed 64-bit value; a string's hash is the polynomial of those values modulo
2^64, so the hash of any slice comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)

#: Texts are hashed in groups of about this many bytes, so working memory
#: follows this figure or the longest single text, whichever is larger.
GROUP_BYTES = 1 << 18

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i < n; kept up to the group size, computed anew beyond it."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, GROUP_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = np.cumprod(factors, dtype=np.uint64)
        if n <= 8 * GROUP_BYTES:
            _powers[base] = have
    return have[:n]


class SliceHashes:
    """Hashes of slices of one byte buffer, equal for equal bytes wherever they stand."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers_of(_BASE, n), out=self._sums[1:])
        self._shift = _powers_of(_BASE_INVERSE, n + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._shift[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of each slice of ``length`` bytes, by start."""
        count = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:count]) * self._shift[:count])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def grouped(texts: list[bytes], limit: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts in groups of about ``limit`` bytes, each with the index of its first text."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One buffer of all texts and the offsets that bound each."""
    offsets = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    return np.frombuffer(b"".join(texts), dtype=np.uint8), offsets
