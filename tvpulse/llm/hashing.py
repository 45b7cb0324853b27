"""Vectorised hashes over the bytes and words of one text.

``Hashed`` holds prefix sums of a polynomial hash modulo 2**64, so the hash of
any byte range costs one subtraction and one multiplication.  All constants
come from a fixed integer mixer: hashes are the same in every process.
"""

from __future__ import annotations

import numpy as np

U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalising steps of splitmix64)."""
    x = np.asarray(x, dtype=U)
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit constants."""
    return mix(np.arange(1, n + 1, dtype=U) + U(seed << 32)) | U(1)


BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_CODES = constants(256, 1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, dtype=U), np.ones(1, dtype=U)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, factor in enumerate((BASE, INVERSE)):
            steps = np.full(size, factor, dtype=U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U)
    return _powers[0][:n], _powers[1][:n]


class Hashed:
    """Prefix sums over the bytes of one text."""

    def __init__(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=U)
        np.cumsum(np.take(codes, data, mode="clip") * up[:-1], out=self.sums[1:])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``[start, end)``."""
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]

    def windows(self, length: int) -> np.ndarray:
        """Hashes of every byte string of ``length``, in text order."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, dtype=U)
        return (self.sums[length:] - self.sums[:-length]) * self.down[:n]


LOWER_CODES = BYTE_CODES[LOWER]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes that are not ASCII white space."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_and(data != 32, (data - np.uint8(9)) > 4, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word, A-Z taken as a-z."""
    starts, ends = word_bounds(data)
    return mix(Hashed(data, LOWER_CODES).ranges(starts, ends) + (ends - starts).astype(U))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words.

    A shorter, non-empty sequence is one shingle.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, dtype=U)
    for k, factor in enumerate(constants(size, 2)):
        total += words[k:len(words) - size + 1 + k] * factor
    total = np.sort(mix(total + U(size)))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
