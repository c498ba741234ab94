"""Benchmark passages against a search of every window in every document."""

from __future__ import annotations

import hashlib
import random
import re

from epipanel.llm.decontamination import contamination, drop_contaminated

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(text, items, window=10):
    found, hit, own = words(text), set(), set()
    for item_id, item in items:
        wanted = words(item)
        m = min(window, len(wanted))
        for i in range(len(wanted) - m + 1 if m else 0):
            for j in range(len(found) - m + 1):
                if found[j : j + m] == wanted[i : i + m]:
                    hit |= set(range(j, j + m))
                    own.add(item_id)
    return len(found), len(hit), len(own), hashlib.sha256(",".join(sorted(own)).encode()).hexdigest(), bool(hit)


def tables(spark):
    draw = random.Random(3)
    vocabulary = ["Élan", "and", "the", "Über", "x1", "of", "ÉLAN", *[f"w{i}" for i in range(40)]]
    text = lambda n: " ".join(draw.choice(vocabulary) for _ in range(n))
    items = [(str(i), text(draw.randint(1, 40))) for i in range(12)] + [("7", text(30)), ("a", ""), ("b", None), ("c", "w1 w2")]
    items.append(("d", "the " * 25))
    rows = [(i, text(draw.randint(0, 60))) for i in range(60)]
    for i in range(60, 120):
        source = draw.choice(items)[1] or ""
        cut = source.split(" ")[draw.randint(0, 5) :]
        rows.append((i, f"{text(5)}, {' - '.join(cut).upper() if i % 2 else ' '.join(cut)}! {text(9)}"))
    rows += [(200, None), (201, ""), (202, "?!"), (203, "the " * 3000), (204, items[3][1])]
    return rows, items, spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id string, text string")


def test_every_window_is_found(spark):
    rows, items, documents, benchmark = tables(spark)
    found = {r[0]: tuple(r)[1:6] for r in contamination(documents, benchmark).collect()}
    assert found == {i: searched(text, items) for i, text in rows}


def test_close_terms_without_the_passage(spark):
    benchmark = spark.createDataFrame([("q", "red green blue white one two three four five six seven")], "item_id string, text string")
    documents = spark.createDataFrame(
        [(1, "white x blue x green x red x one two three four five six seven"), (2, "green " + "x " * 90 + "red")], "doc_id long, text string"
    )
    found = {r.doc_id: (r.n_near, r.contaminated) for r in contamination(documents, benchmark).collect()}
    assert found == {1: (1, False), 2: (0, False)}


def test_long_items_and_unknown_words_are_near(spark):
    """Whole copies of items of any length, and an item with a word that no document has."""
    items = [(str(n), " ".join(f"t{n}x{i}" for i in range(n))) for n in (1, 3, 30, 31, 59, 100)]
    rows = [(n, f"before {text} after") for n, (_, text) in enumerate(items)]
    rows += [(10, "one x two x three x four x five"), (11, "five " + "x " * 40 + "one two three four")]
    benchmark = spark.createDataFrame([*items, ("q", "one two three four five nowhere"), ("r", "x unseen1 unseen2 unseen3")], "item_id string, text string")
    found = {r.doc_id: r.n_near for r in contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert found == {n: 1 for n in range(len(items))} | {10: 1, 11: 0}


def test_clean_documents_stay_with_all_columns(spark):
    benchmark = spark.createDataFrame([("q", "a b c")], "item_id string, text string")
    documents = spark.createDataFrame(
        [(1, "x a b c", "k", 1), (2, "a b", "k", 2), (None, "a b c", None, 3), (2, "a b", "k", 2)],
        "doc_id long, text string, item_id string, n long",
    )
    assert sorted(r.n for r in drop_contaminated(documents, benchmark).collect()) == [2, 2, 3]


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([("q", "a b c")], "item_id string, text string")
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert contamination(documents.limit(0), benchmark).count() == 0
    assert [r.contaminated for r in contamination(documents, benchmark.limit(0)).collect()] == [False]
