"""Hashed word shingles of whole texts, computed for a text at a time in NumPy.

A word's hash is a polynomial in its bytes, read off running sums over the whole
text, so no Python code runs for each word.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse modulo 2^64, made longer when a longer text comes."""

    up = _powers(_BASE, 1 << 12)
    down = _powers(pow(_BASE, -1, 1 << 64), 1 << 12)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = 1 << (n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up, cls.down


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: bytes between ASCII whitespace, with A-Z in lower case."""
    data = np.frombuffer(text.lower(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    up, down = _Powers.upto(len(data))
    edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * up[:len(data)], out=sums[1:])
    return _mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes | None, n_words: int) -> np.ndarray:
    """Sorted distinct hashes (int64) of all runs of ``n_words`` words.

    A text with fewer words gives one shingle of all of them; one without words, or null, none.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return np.empty(0, np.int64)
    n = min(n_words, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for at in range(n):
        out = _mix(out * np.uint64(_BASE) + words[at:at + len(out)])
    return np.unique(out.view(np.int64))
