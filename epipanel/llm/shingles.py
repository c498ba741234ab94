"""Word shingles of a text as sets of 64-bit hashes.

Words are the runs between ASCII white space after lower-casing A-Z. A text
shorter than one shingle counts as a single shingle; a text without words has
an empty set. Hashing runs over whole arrays of bytes, not word by word.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(7919)
_BYTES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[65:91] = _BYTES[97:123]  # A-Z as a-z
BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


#: Powers of the base and of its inverse, for texts up to this many bytes.
_READY = 1 << 18
_UP, _DOWN = powers(BASE, _READY), powers(pow(BASE, -1, 2**64), _READY)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value with its bits spread evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, in order."""
    data = np.frombuffer(text, np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    blank = np.concatenate([[True], _SPACE[data], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _UP, _DOWN
    if len(data) > _READY:
        up, down = powers(BASE, len(data)), powers(pow(BASE, -1, 2**64), len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words."""
    hashes = word_hashes(text)
    size = min(words, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total = mixed(total + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(total)
