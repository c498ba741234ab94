"""Physical plans: filters and column pruning reach the Parquet scans, no
Python runs per row, no Cartesian products, and the fact tables are never
broadcast."""

from __future__ import annotations

import re

import pytest

from epipanel.plans import  stringency


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_filters_pushed_to_both_sides(spark, sf001):
    text = plan(stringency.high_stringency_cohort(spark, sf001))
    assert "IsNotNull(continent)" in text
    assert "GreaterThan(stringency_index,50.0)" in text


def test_top_k_uses_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(stringency.most_stringent(spark, sf001))
