"""Hashes of words and of any stretch of a sequence, computed for a whole text at once."""

from __future__ import annotations

import functools

import numpy as np

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all the others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
#: The same values with A-Z taken as a-z.
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
#: Words end at a space and at the bytes 9 to 13.
BLANK = np.isin(np.arange(256), [32, *range(9, 14)])


@functools.lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for sequences of up to 2**bits values."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(1 << bits, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


class Stretches:
    """Hashes of any stretch of a sequence of 64-bit values, from one running sum."""

    def __init__(self, values: np.ndarray):
        powers, self.inverse = _powers(max(16, int(len(values)).bit_length()))
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * powers[:len(values)], out=self.sums[1:])

    def hash(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hash of values[start:end], elementwise; equal stretches have equal hashes."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all stretches of ``size`` values."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:size + n] - self.sums[:n]) * self.inverse[:n])


def words(data: bytes, byte_values: np.ndarray = BYTE_VALUES,
          between: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word of UTF-8 text; words are parted by the bytes marked in ``between``."""
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], between[codes], [True])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    return Stretches(byte_values[codes]).hash(starts, ends), starts, ends
