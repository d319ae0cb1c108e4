"""Vectorised hashing of the words of one text, for use inside Arrow batches.

Words are runs of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return; letters A-Z count as a-z.  A word's hash is 64 bits wide and the same in every process.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: nearby inputs get unrelated outputs."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U))
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_powers = [np.ones(1, dtype=_U), np.ones(1, dtype=_U)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, grown to the longest text seen."""
    if len(_powers[0]) < n + 1:
        size = 1 << (n + 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=_U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    edges = np.flatnonzero(np.diff(_WORD_BYTE[data], prepend=False, append=False))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    powers, inverses = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_BYTE_VALUE[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(_U))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; of the whole sequence if it is shorter; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    out = np.full(runs, size, dtype=_U)
    for k in range(size):
        out = mix(out * _U(_BASE) + words[k:k + runs])
    return out


def text_shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of one text."""
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = word_spans(data)
    return np.unique(shingle_hashes(word_hashes(data, starts, ends), size))
