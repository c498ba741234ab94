"""The whole pipeline on a small made-up corpus: what must go goes, and clean documents stay."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ri", "wal", "cal", "peo", "gar", "lan", "sto", "mor") for b in ("ver", "ked", "m", "ple", "den", "tern", "ne", "ning")]
    prose = lambda n=80: " ".join(draw.choice(vocabulary) + draw.choice(["", "", "", ",", "."]) for _ in range(n))
    junk = lambda: "".join(draw.choices("#$%BUY!! 0123", k=400))
    clean = {i: prose() for i in range(100)}
    poor = {i: junk() for i in range(100, 160)}
    copies = {200 + i: clean[i].replace(" ", "  ") + "\n" for i in range(5)}  # longer, so these stay
    near = {300 + i: clean[i] + " ending" for i in range(10, 15)}
    passages = [prose(20) for _ in range(3)]
    leaked = {400 + i: f"{prose(40)} {passage} {prose(40)}" for i, passage in enumerate(passages)}
    odd = {500: None, 501: ""}
    documents = clean | poor | copies | near | leaked | odd
    spark.createDataFrame(list(documents.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 100)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    items = [(f"q{i}", passage) for i, passage in enumerate(passages)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, scratch).toPandas()
    kept = set(packed["doc_id"]) - odd.keys()
    assert kept == (clean.keys() - set(range(5))) | copies.keys()
    assert (packed.groupby("sequence_id")["length"].sum() <= 1024).all()
