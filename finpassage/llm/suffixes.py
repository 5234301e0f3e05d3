"""Suffix arrays by two-stage sorting.

Only suffixes that are smaller than their successor are sorted directly. One pass over the
buckets of first bytes, from the smallest, then puts every other suffix in its place: it
follows from the place of its successor, which has come by already.
"""

from __future__ import annotations

import numpy as np


def _eight_bytes(text: np.ndarray, depth: int) -> np.ndarray:
    """The 8 bytes from each position on as one number, with zeros after the end."""
    padded = np.concatenate((text, np.zeros(depth + 16, dtype=np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        padded = (padded[:-step] << np.uint64(8 * step)) | padded[step:]
    return padded


def _sorted_directly(starts: np.ndarray, key: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in order of their first ``depth`` bytes, 8 at a time; only ties are looked at again."""
    order = starts[np.argsort(key[starts], kind="stable")]
    new = np.append(True, np.diff(key[order]) != 0)[:len(order)]
    for at in range(8, depth + 8, 8):
        tied = ~new
        tied[:-1] |= ~new[1:]
        among = np.flatnonzero(tied)
        if not len(among):
            break
        group, word = np.cumsum(new)[among], key[order[among] + at]
        resolved = np.lexsort((word, group))
        order[among], word = order[among][resolved], word[resolved]
        new[among] |= np.append(True, np.diff(word) != 0) | np.append(True, np.diff(group) != 0)
    return order


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of all suffixes, sorted by at least their first ``depth`` bytes, and whether
    each has ``depth`` bytes in common with the one before it."""
    n = len(text)
    if not n:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=bool)
    key = _eight_bytes(text, depth)

    # A suffix is smaller than its successor if the next different byte is larger.
    step = np.sign(np.diff(text.astype(np.int16)))
    changes = np.flatnonzero(step)
    following = np.append(0, np.cumsum(step != 0))
    rises = np.append(step[changes], -1)[following] > 0

    direct = _sorted_directly(np.flatnonzero(rises), key, depth)
    of_byte = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))  # its successor, the empty suffix, is the smallest
    ordered = []
    for byte in range(256):
        placed = []
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, dtype=np.int64)
        while len(wave):
            placed.append(wave)
            before = wave[wave > 0] - 1
            wave = before[(text[before] == byte) & ~rises[before]]
        bucket = np.concatenate([*placed, direct[of_byte[byte]:of_byte[byte + 1]]])
        ordered.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        firsts = text[before]
        order = np.argsort(firsts, kind="stable")
        before, firsts = before[order], firsts[order]
        for start, end in zip(starts := np.flatnonzero(np.diff(firsts, prepend=-1)), [*starts[1:], len(firsts)]):
            waiting[firsts[start]].append(before[start:end])
    array = np.concatenate(ordered).astype(np.int64)

    alike = np.arange(1, n)
    for at in [*range(0, depth - 7, 8), depth - 8]:
        alike = alike[key[array[alike] + at] == key[array[alike - 1] + at]]
    common = np.zeros(n, dtype=bool)
    common[alike] = True
    return array, common
