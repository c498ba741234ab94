"""A semi-Markov conditional random field over short runs of tokens.

A segmentation covers a region with entities and single tokens outside. An entity
has up to ``MAX_TOKENS`` tokens, or is the whole region, however long. Features describe a whole candidate span, not its tokens,
and dynamic programming over all segmentations finds boundaries and types
together. Weights maximise the likelihood of labelled segmentations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np

#: Tokens of the longest entity within a region; a card number can be 19 single digits.
MAX_TOKENS = 20

Span = tuple[int, int]  # first token, and the one after the last


def spans_of(n: int) -> list[Span]:
    """All spans that an entity may take in a region of ``n`` tokens."""
    whole = [(0, n)] if n > MAX_TOKENS else []
    first = [(0, j) for j in range(1, min(n, MAX_TOKENS) + 1)]
    return first + whole + [(i, j) for i in range(1, n) for j in range(i + 1, min(n, i + MAX_TOKENS) + 1)]


def best_segmentation(n: int, score: Callable[[int, int], Sequence[float]]) -> list[tuple[int, int, int]]:
    """Entities (first token, end, type) of the best segmentation; outside tokens score 0."""
    best, back = [0.0] * (n + 1), [None] * (n + 1)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        starts = range(max(0, j - MAX_TOKENS), j)
        for i in (0, *starts) if j == n > MAX_TOKENS else starts:
            for kind, value in enumerate(score(i, j)):
                if best[i] + value > best[j]:
                    best[j], back[j] = best[i] + value, (i, kind)
    found, j = [], n
    while j:
        if back[j] is None:
            j -= 1
        else:
            i, kind = back[j]
            found.append((i, j, kind))
            j = i
    return found[::-1]


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high)) if low > -math.inf else high


def _marginals(n: int, spans: list[Span], scores: list[list[float]]) -> list[list[float]]:
    """How likely each span is an entity of each type, by forward and backward sums."""
    ahead, behind = [-math.inf] * (n + 1), [-math.inf] * (n + 1)
    ahead[0] = behind[n] = 0.0
    ending = sorted(range(len(spans)), key=lambda s: spans[s][1])
    at = 0
    for j in range(1, n + 1):
        ahead[j] = ahead[j - 1]
        while at < len(ending) and spans[ending[at]][1] == j:
            for value in scores[ending[at]]:
                ahead[j] = _add(ahead[j], ahead[spans[ending[at]][0]] + value)
            at += 1
    at = len(spans) - 1
    for i in range(n - 1, -1, -1):
        behind[i] = behind[i + 1]
        while at >= 0 and spans[at][0] == i:
            for value in scores[at]:
                behind[i] = _add(behind[i], behind[spans[at][1]] + value)
            at -= 1
    return [[math.exp(ahead[i] + v + behind[j] - ahead[n]) for v in row] for (i, j), row in zip(spans, scores, strict=True)]


def fit(regions: list[tuple[int, list[list[str]], dict[Span, int]]], kinds: int, steps: int = 60, decay: float = 0.01) -> dict[str, list[float]]:
    """Weights per feature and type.

    A region has its number of tokens, the features of each of its ``spans_of``,
    and its entities. Full gradients with steps that adapt to each weight.
    """
    numbers: dict[str, int] = {}
    rows = [numbers.setdefault(f, len(numbers)) for _, features, _ in regions for span in features for f in span]
    sizes = [len(span) for _, features, _ in regions for span in features]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    weights, seen = np.zeros((len(numbers), kinds)), np.full((len(numbers), kinds), 1e-8)
    gold = np.zeros((len(sizes), kinds))
    at = 0
    for n, _, entities in regions:
        for span in spans_of(n):
            if span in entities:
                gold[at, entities[span]] = 1
            at += 1
    for _ in range(steps):
        scores = np.zeros((len(sizes), kinds))
        np.add.at(scores, owner, weights[rows])
        expected, at = [], 0
        for n, features, _ in regions:
            expected += _marginals(n, spans_of(n), scores[at : at + len(features)].tolist())
            at += len(features)
        slope = -decay * len(regions) / 100 * weights
        np.add.at(slope, rows, (gold - np.array(expected).reshape(gold.shape))[owner])
        seen += slope**2
        weights += slope / np.sqrt(seen)
    return {f: weights[i].tolist() for f, i in numbers.items()}
