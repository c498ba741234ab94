"""Copies, near copies, packing and quality against plain searches over small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from epipanel.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from epipanel.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from epipanel.llm.packing import load_tokenizer, pack, read_vocabulary, token_ids
from epipanel.llm.quality_classifier import classify

SCHEMA = "doc_id long, text string, keep_id string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(9)
    vocabulary = [f"w{i}" for i in range(200)] + ["É", "😀"]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, 120))) for _ in range(60)]
    for _ in range(90):
        words = draw.choice(texts[:60]).split(" ")
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = "edited"
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return [(i, text, "clash") for i, text in enumerate([*texts, None, "", " \t", "one two", "ONE two", "w1 " * 5000])]


def test_exact_copies(spark, rows):
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g
    }
    documents = spark.createDataFrame(rows, SCHEMA)
    assert {r[0]: tuple(r)[1:5] for r in duplicate_groups(documents).collect()} == expected
    assert drop_exact_duplicates(documents).count() == len(groups)


def test_near_copies(spark, rows):
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words=3, percent=85).collect()
    assert {r[0]: tuple(r)[1:4] for r in found} == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_repeated_rows_stay_once(spark):
    long = " ".join(f"w{i}" for i in range(40))
    rows = [(1, long, "a"), (1, long, "a"), (2, long, "b"), (3, "other text", "c"), (3, "other  text", "c"), (3, long + " ", "c"), (4, None, "d"), (4, None, "d"), (None, "no id", "e")]
    documents = spark.createDataFrame(rows, SCHEMA)
    kept = lambda found: sorted(map(tuple, found.collect()), key=str)
    assert kept(drop_exact_duplicates(documents)) == sorted([rows[4], rows[5], rows[6], rows[8]], key=str)
    assert kept(drop_near_duplicates(documents)) == sorted([rows[0], rows[6], rows[8]], key=str)


def test_packing_is_whole_and_gapless(spark, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack(spark.createDataFrame(rows, SCHEMA), read_vocabulary()).toPandas()
    for i, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length)]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 1024
    assert pieces.sequence_id.nunique() == -(-pieces.length.sum() // 1024)


@pytest.mark.parametrize("blank", [" ", "\n", " \n\t\r", "\u3000 "])
def test_ids_around_long_runs_of_white_space(blank):
    from tokenizers import Tokenizer

    tokenizer = load_tokenizer(read_vocabulary())
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    run = "".join(random.Random(2).choices(blank, k=2_000_000))
    for before, after in [("", ""), ("end.", "Start"), ("7 ", " 'll"), ("<|endoftext|>", "<|endoftext|>"), ("a", "\x1f!" + run + "b")]:
        text = before + run + after
        assert token_ids(tokenizer, text).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]


def test_boilerplate_and_copies_in_split_buckets(spark, monkeypatch):
    monkeypatch.setattr("epipanel.llm.near_dedup.TOGETHER", 8)
    draw = random.Random(4)
    word = lambda: f"u{draw.randrange(10**9)}"
    shared = [word() for _ in range(60)]
    pages = [shared + [word() for _ in range(12)] for _ in range(60)]  # 71 % of each pair's shingles
    copies = [[*page[:-1], word()] for page in pages[:20] for _ in range(4)]
    rows = [(i, " ".join(page), "clash") for i, page in enumerate([*pages, *copies])]
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i if i < 60 else (i - 60) // 4 for i, *_ in rows}


def test_near_copies_take_few_jobs(spark):
    draw = random.Random(5)
    page = [f"u{draw.randrange(10**9)}" for _ in range(100)]
    rows = [(i, " ".join(page[:i] + [f"edit{i}"] + page[i + 1 :]), "made up") for i in range(100)]
    context = spark.sparkContext
    context.setJobGroup("near copies", "counted by the test")
    try:
        found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), words=3, percent=85).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert {r.component_id for r in found} == {0}
    assert len(context.statusTracker().getJobIdsForGroup("near copies")) < 100


def test_quality_on_held_out_documents(spark):
    draw = random.Random(1)
    good = lambda: " ".join(draw.choices(["the", "river", "was", "calm,", "and", "people", "walked.", "Later"], k=60))
    poor = lambda: "".join(draw.choices("#$%BUY!! 0123", k=300))
    labels = [(i, i % 2) for i in range(300)]
    documents = spark.createDataFrame([(i, good() if y else poor()) for i, y in labels] + [(999, None)], "doc_id long, text string")
    found = classify(documents, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    held = [r for r in found if r.held_out and r.doc_id < 300]
    assert len(found) == 301 and held and all(r.predicted == r.doc_id % 2 for r in held)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (duplicate_groups(none), near_duplicate_groups(none), pack(none, read_vocabulary()), classify(none, labels)):
        assert found.count() == 0
