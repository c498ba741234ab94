"""The discriminant against a plain computation with normal densities, and which documents a filter drops."""

from __future__ import annotations

import random

import numpy as np

from epipanel.llm.quality_classifier import FEATURES, classify, document_statistics, drop_poor, fit, score

DOCUMENTS = "doc_id long, text string, __poor_id string, score string, features string"


def good(draw):
    return " ".join(draw.choices(["the", "river", "was", "calm,", "and", "people", "walked.", "Later"], k=60))


def poor(draw):
    return "".join(draw.choices("#$%BUY!! 0123", k=300))


def test_scores_are_ratios_of_normal_densities(spark):
    draw = np.random.default_rng(3)
    d = len(FEATURES)
    labels = draw.integers(0, 2, 400)
    x = draw.normal(size=(400, d)) @ draw.normal(size=(d, d)) / 4 + labels[:, None] * 0.3
    rows = [(i, features.tolist(), int(y)) for i, (features, y) in enumerate(zip(x, labels, strict=True))]
    table = spark.createDataFrame([*rows, (400, [9.0] * d, None), (401, [9.0] * d, 7)], "id long, features array<double>, label int")
    model = fit(table, shrinkage=0.2)

    overall = np.diag(x.var(axis=0))
    densities = []
    for y in (0, 1):
        own = x[labels == y]
        covariance = 0.8 * np.cov(own.T, bias=True) + 0.2 * overall
        centred = x - own.mean(axis=0)
        distance = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        densities.append(len(own) * np.exp(-distance / 2) / np.sqrt(np.linalg.det(covariance)))
    expected = densities[1] / (densities[0] + densities[1])
    found = score(table.select("id", "features"), model).where("id < 400").toPandas().sort_values("id")
    assert np.allclose(found["score"], expected, atol=1e-9)
    assert (found["predicted"] == (found["score"] >= 0.3)).all()


def test_statistics_of_odd_texts():
    assert document_statistics(b"") == [0.0] * len(FEATURES)
    assert np.isfinite([document_statistics(t) for t in (b" ", b"\n" * 9, b"\xff\x00", b"a", b"word " * 500_000)]).all()


def test_filter_keeps_good_rows_whole(spark):
    """Repeated rows, rows without id or text, a long text, and columns named like the filter's own."""
    draw = random.Random(2)
    clash = ("a", "b", "c")
    labelled = [(i, good(draw) if i % 2 else poor(draw), *clash) for i in range(200)]
    odd = [labelled[1], labelled[0], (None, poor(draw), *clash), (501, " ".join(good(draw) for _ in range(3000)), *clash)]
    documents = spark.createDataFrame(labelled + odd, DOCUMENTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    kept = drop_poor(documents, labels)
    assert kept.columns == documents.columns
    expected = [r for r in labelled if r[0] % 2] + [odd[0], odd[2], odd[3]]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    assert classify(documents, labels).count() == len(labelled + odd)


def test_without_examples_of_both_classes_all_stay(spark):
    documents = spark.createDataFrame([(1, "#!", *"abc"), (2, None, *"abc")], DOCUMENTS)
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, quality int")
    assert drop_poor(documents, labels).count() == 2
