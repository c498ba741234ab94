"""Removed passages against a search for every string of 100 bytes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from epipanel.llm import repeated_passages
from epipanel.llm.repeated_passages import remove_repeats
from epipanel.llm.suffix_sorting import shares_prefix, suffix_array


def searched(rows):
    texts = {i: (text or "").encode() for i, text in rows}
    seen, out = set(), {}
    for i in sorted(texts):
        text = texts[i]
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            part = text[at : at + 100]
            if part in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(part)
        kept = bytes(b for b, x in zip(text, gone) if not x)
        out[i] = len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]), hashlib.sha256(kept).hexdigest()
    return out


def corpus():
    draw = random.Random(11)
    text = lambda n: "".join(draw.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (90, 100, 101, 130, 250, 900)]
    rows = [(i, text(draw.randint(0, 300)) + draw.choice(shared) + text(draw.randint(0, 200))) for i in range(150)]
    rows += [(i, shared[5][: draw.randint(80, 900)] + text(3)) for i in range(150, 200)]
    rows += [(i, rows[3][1]) for i in range(200, 230)]
    rows += [(300, None), (301, ""), (302, "x" * 5000), (303, "ab" * 3000), (304, shared[5] * 3), (-5, rows[3][1])]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("small_steps", [False, True])
def test_every_repeated_string_is_removed(spark, monkeypatch, small_steps):
    if small_steps:  # long texts cut into slices, and anchors split over blocks
        for name, value in {"SLICE": 150, "ANCHOR_PIECES": 3, "BLOCK_BYTES": 5000}.items():
            monkeypatch.setattr(repeated_passages, name, value)
    rows = corpus()
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert {r[0]: tuple(r)[1:5] for r in found.collect()} == searched(rows)


def test_repeated_rows_and_missing_ids_stay_whole(spark):
    text = "".join(random.Random(2).choices("abcdefgh", k=400))
    rows = [(1, text, "a"), (1, text, "a"), (None, text, "b"), (None, text, None)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, bytes string")).collect()
    assert [(r.n_removed, r.kept.decode()) for r in found] == [(0, text)] * 4


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_order():
    draw = random.Random(5)
    for _ in range(500):
        text = bytes(draw.choice(b"aabc" if draw.random() < 0.5 else b"a") for _ in range(draw.randint(1, 60)))
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data, 64)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        for length in (3, 9):
            whole = order[order + length <= len(text)]
            pairs = [False] + [text[a : a + length] == text[b : b + length] for a, b in zip(whole, whole[1:])]
            assert shares_prefix(data, whole, length).tolist() == pairs[: len(whole)]
