"""Hand-checked results on the invented fixture in ``tests/golden.py``."""

from __future__ import annotations

import datetime as dt

import pytest

from epipanel.plans import (
    stringency,
)
from tests.golden import write_golden_tables


@pytest.fixture(scope="module")
def golden(spark):
    import tempfile

    return write_golden_tables(spark, tempfile.mkdtemp(prefix="epipanel-golden-"))


def day(n):
    return dt.datetime(2021, 1, n)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_most_stringent(spark, golden):
    out = rows(stringency.most_stringent(spark, golden))
    assert out == [
        ("Alder", 80.0, day(2), pytest.approx(0.01)),
        ("Birch", 80.0, day(3), pytest.approx(0.00005)),
    ]


def test_stringency_day_counts(spark, golden):
    assert stringency.low_stringency_days(spark, golden).first()[0] == 4
    assert stringency.high_stringency_days(spark, golden).first()[0] == 2


def test_stringency_comparison_labels(spark, golden):
    published = {r.cohort: (r.mean_stringency, r.mean_death_ratio)
                 for r in stringency.stringency_comparison(spark, golden).collect()}
    assert published["Over 50"] == (pytest.approx(50.0), pytest.approx(0.0099))
    assert published["Under 50"] == (pytest.approx(80.0), pytest.approx(0.005025))
    corrected = {r.cohort: r.mean_stringency
                 for r in stringency.stringency_comparison_corrected(spark, golden).collect()}
    assert corrected == {"Over 50": pytest.approx(80.0), "Under 50": pytest.approx(50.0)}


def test_empty_cohort_still_gives_two_rows(spark, golden, scratch):
    from pyspark.sql import functions as F

    from epipanel.operators.panel import location_day_panel
    from epipanel.sources.tables import typed_deaths, typed_vaccinations

    panel = location_day_panel(typed_deaths(spark, golden), typed_vaccinations(spark, golden))
    low_only = panel.where(F.col("stringency_index") <= 50)
    out = {r.cohort: r.mean_stringency for r in stringency.compare_cohorts(low_only).collect()}
    assert out == {"Over 50": pytest.approx(50.0), "Under 50": None}
