"""Secret spans against Python's regular expressions. All secrets here are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

from pyspark.sql import functions as F

from epipanel.llm.secret_scan import accepted_bins, find_secrets, randomness

PATTERNS = (
    ("assign", r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", r"AKIA[A-Z0-9]+"),
    ("hex", r"[0-9a-f]+"),
)


def searched(text):
    spans = []
    for rank, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or "", re.I | re.A if kind == "assign" else 0):
            if len(m[2] if kind == "assign" else m[0]) >= (8, 16, 32)[rank]:
                spans.append((m.start(), rank, m.end(), kind))
    spans.sort()
    joined = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
    return *(sum(s[3] == k for s in spans) for k, _ in PATTERNS), hashlib.sha256(joined.encode()).hexdigest()


def test_known_forms(spark):
    draw = random.Random(8)
    parts = ["password", "PassWD", "token", "api_key", "apikey", "Secret", "=", ": ", "'", '"', " ", "é", "😀", "abc", "AKIA", "AKIA" * 5]
    parts += ["0123456789abcdef" * 2, "deadbeef" * 5, "x.y=z", "longvalue123", "\n", "A1B2C3D4E5F6G7"]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 30)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "token=x " * 3000), (3, rows[5][1]), (None, "token=abcdefgh1")]
    clash = dict.fromkeys(("id", "row", "base", "random", "start", "spans"), F.lit("clash"))
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string").withColumns(clash))
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted((tuple(r)[:5] for r in found.collect()), key=key) == sorted(((i, *searched(t)) for i, t in rows), key=key)


def test_random_strings_are_told_from_words(spark):
    draw = random.Random(4)
    letters = string.ascii_letters + string.digits
    keys = ["".join(draw.choices(letters, k=40)) for _ in range(50)]
    words = ["".join(draw.choices(["tion", "the", "an", "er", "is", "schaft", "Lich", "_", "2024"], k=10)) for _ in range(1000)]
    rows = [(i, f"see {x} here") for i, x in enumerate(keys + words)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).where("n_random > 0").collect()
    right = {r.doc_id for r in found if r.doc_id < len(keys)}
    assert len(right) >= 45 and len(found) - len(right) <= 5
    assert all(r.spans == "random:4:44" for r in found if r.doc_id in right)


def plain_randomness(text):
    """How likely written text looks as random, by the three tests that ``randomness`` joins."""
    n = len(text)
    forms = ((r"[0-9a-f]+|[0-9A-F]+", 16), (r"[A-Z2-7]+=*", 32), (r"[a-z]+|[A-Z]+", 26))
    m = next((size for form, size in forms if re.fullmatch(form, text)), 64)
    chi_squared = sum((k - n / m) ** 2 / (n / m) for k in Counter(text).values()) + (m - len(set(text))) * n / m
    expected = (m - 1) + (n - 1) * (m * 0.065 - 1)
    breaks = len(re.findall("[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+", text)) - 1
    codes = [ord(c) - sum(map(ord, text)) / n for c in text]
    serial = sum(a * b for a, b in zip(codes, codes[1:], strict=False)) / max(sum(x * x for x in codes), 1e-9)
    scores = (
        (expected - chi_squared) / (m / n * math.sqrt(2 * n * (n - 1) * 0.065)),
        (breaks - (n - 1) * 0.3) / math.sqrt((n - 1) * 0.3 * 0.7),
        ((0.3 if breaks else 0) - serial) * math.sqrt(n),
    )
    tails = [max(1 / (1 + math.exp(min(1.5976 * z + 0.070566 * z**3, 700))), 1e-15) for z in scores]  # of the normal distribution
    logs = sum(map(math.log, tails))
    return math.exp(logs) * (1 - logs + logs**2 / 2)


def test_randomness_against_a_plain_computation(spark):
    draw = random.Random(6)
    alphabets = ["0123456789abcdef", string.ascii_lowercase, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", string.ascii_letters + string.digits + "+/"]
    tokens = ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(20, 90))) for _ in range(200)] + ["a" * 30, "someLongName_of2things"]
    found = randomness(spark.createDataFrame([(t,) for t in tokens], "found string")).collect()
    for text, p in found:
        assert math.isclose(math.log10(p), math.log10(min(max(plain_randomness(text), 1e-30), 1)), abs_tol=1e-6), text


def test_false_discoveries_are_controlled_per_length(spark):
    draw = random.Random(7)
    tested = [(octave, int(draw.expovariate(1 / (8 * octave)))) for octave in (4, 5, 6) for _ in range(500)]
    expected = {}
    for octave in (4, 5, 6):
        own = sorted((m for o, m in tested if o == octave), reverse=True)
        passed = [m for m in set(own) if 10 ** (-m / 10) <= 0.05 * sum(x >= m for x in own) / len(own)]
        if passed:
            expected[octave] = min(passed)
    found = accepted_bins(spark.createDataFrame(tested, "octave long, magnitude long"), 0.05)
    assert {r.octave: r.accepted for r in found.collect()} == expected and expected


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
