"""Suffix arrays of byte blocks by two-stage sorting.

Only suffixes smaller than their successor are sorted directly. The others
follow by one scan over the buckets of first bytes: when a suffix has its final
place, the larger suffix that starts one byte earlier takes the next free place
of its own bucket. Both stages work on whole arrays.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray, reach: int) -> np.ndarray:
    """The eight bytes from each position as one number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(reach + 8, np.uint8)]).astype(np.uint64)
    total = np.zeros(len(text) + reach, np.uint64)
    for i in range(8):
        total = (total << np.uint64(8)) | padded[i : i + len(total)]
    return total


def _smaller_than_successor(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one never is."""
    step = np.sign(np.diff(text.astype(np.int16), append=-1))
    places = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    next_step = np.minimum.accumulate(places[::-1])[::-1]  # where the run of equal bytes ends
    return step[next_step] > 0


def _sorted_directly(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes that follow them."""
    if not len(starts):
        return starts
    order = starts[np.argsort(words[starts], kind="stable")]
    key = words[order]
    group = np.cumsum(np.concatenate([[False], key[1:] != key[:-1]]))
    tied = np.arange(len(order))
    for reach in range(8, depth, 8):
        same = group[1:] == group[:-1]
        keep = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        tied, group = tied[keep], group[keep]
        if not len(tied):
            break
        rows = order[tied]
        key = words[rows + reach]
        inner = np.lexsort((key, group))
        order[tied] = rows[inner]
        key = key[inner]
        group = np.cumsum(np.concatenate([[False], (key[1:] != key[:-1]) | (group[1:] != group[:-1])]))
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (bytes), in order of their first ``depth`` bytes or more."""
    if not len(text):
        return np.zeros(0, np.int64)
    smaller = _smaller_than_successor(text)
    direct = _sorted_directly(_words(text, depth + 8), np.flatnonzero(smaller), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))
    result = []

    def induce(placed: np.ndarray, byte: int) -> np.ndarray:
        """Place the larger predecessors; returns those of the bucket being scanned."""
        before = placed[placed > 0] - 1
        before = before[~smaller[before]]
        first = text[before]
        own = before[first == byte]
        others, first = before[first != byte], first[first != byte]
        if len(others):
            order = np.argsort(first, kind="stable")
            others, first = others[order], first[order]
            cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
            for part in np.split(others, cuts):
                induced[text[part[0]]].append(part)
        return own

    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        while len(wave):
            result.append(wave)
            wave = induce(wave, byte)
        own = direct[bounds[byte] : bounds[byte + 1]]
        if len(own):
            result.append(own)
            induce(own, byte)
    return np.concatenate(result)


def shares_prefix(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For neighbours in ``order``, whether their common prefix has ``length`` bytes or more.

    Each position must have ``length`` bytes of text after it; the first row is False.
    """
    words = _words(text, 8)
    shares = np.zeros(len(order), bool)
    alive = np.arange(1, len(order))
    steps = [*range(0, length - 7, 8), length - 8] if length >= 8 else []
    for reach in steps:
        alive = alive[words[order[alive] + reach] == words[order[alive - 1] + reach]]
    if length < 8:
        shift = np.uint64(64 - 8 * length)
        alive = alive[words[order[alive]] >> shift == words[order[alive - 1]] >> shift]
    shares[alive] = True
    return shares
