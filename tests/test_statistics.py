"""Approximate and fitted results against brute-force computations.

Per-location inputs are computed by Spark, collected (they are small here) and
checked with numpy and pandas.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from epipanel.operators.panel import location_day_panel
from epipanel.plans import  stringency
from epipanel.sources.tables import typed_deaths, typed_vaccinations


def _per_location(spark, tables):
    panel = location_day_panel(typed_deaths(spark, tables), typed_vaccinations(spark, tables))
    return panel


def test_stringency_regression_matches_least_squares(spark, sf001):
    panel = _per_location(spark, sf001)
    pts = (
        panel.where(stringency.complete_country_days() & (F.col("new_cases") >= 1))
        .groupBy("location")
        .agg(F.max("stringency_index").alias("x"),
             F.try_divide(F.max("total_deaths"), F.max("population")).alias("y"))
        .toPandas()
        .dropna()
    )
    slope, intercept = np.polyfit(pts.x, pts.y, 1)
    r2 = np.corrcoef(pts.x, pts.y)[0, 1] ** 2
    out = stringency.stringency_death_regression(spark, sf001).first()
    assert out.n_locations == len(pts)
    assert out.slope == pytest.approx(slope, rel=1e-6)
    assert out.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-12)
    assert out.r_squared == pytest.approx(r2, rel=1e-6)
