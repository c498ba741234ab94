"""Spelling groups against a plain comparison of all words, over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from epipanel.llm.spelling import document_spellings, pivots

SCHEMA = "doc_id long, text string, word string, n long"


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(texts):
    words = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= 6)
    words = {w: n for w, n in words.items() if n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 5 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def spellings(spark, texts):
    rows = [(i, text, "clash", i) for i, text in enumerate(texts)]
    return {r[0]: tuple(r)[1:] for r in document_spellings(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_groups_equal_a_plain_comparison(spark):
    draw = random.Random(3)
    letters = "abé"  # few letters, so that many words are near and many bigrams tie
    pool = ["".join(draw.choices(letters, k=draw.randint(5, 9))) for _ in range(150)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "÷÷÷÷÷÷ß"]
    texts = []
    for word in pool:
        texts += [" ".join([word] * draw.choice([1, 4, 5, 30]))] * draw.choice([1, 1, 6])
    texts += [None, "", "12 34", "Longword-LONGWORD\nlongword longwörd " * 9, "longwor " * 5, "longword " * 5000]
    found = spellings(spark, texts)
    assert found == plain_groups(texts)
    assert any(root != form for form, root, *_ in found.values() if form)
    assert spellings(spark, []) == {}


@pytest.mark.parametrize("prefix", [[(0, 5), (1, 1), (2, 5)], [(0, 1), (1, 0), (2, 9), (5, 3)], [(2, 4), (3, 4), (4, 4)]])
def test_pivots_are_the_rarest_pair_apart(prefix):
    ranks = dict(prefix)
    least = min(ranks[a] + ranks[b] for a in ranks for b in ranks if b - a > 1)
    low, high = sorted(pivots(prefix))
    assert high - low > 1 and ranks[low] + ranks[high] == least
