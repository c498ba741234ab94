"""Laws that relate queries to each other, and the sorts that results promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from epipanel.plans import  stringency
from epipanel.sources.tables import read_vaccination_reports


def test_stringency_bands_partition_non_null_rows(spark, odd):
    low = stringency.low_stringency_days(spark, odd).first().n_rows
    high = stringency.high_stringency_days(spark, odd).first().n_rows
    present = read_vaccination_reports(spark, odd).where(F.col("stringency_index").isNotNull()).count()
    assert low + high == present


def test_band_summary_equals_cohorts(spark, odd):
    summary = stringency.stringency_band_summary(spark, odd)
    high = stringency.high_stringency_cohort(spark, odd).withColumn("band", F.lit("over_50"))
    low = stringency.low_stringency_cohort(spark, odd).withColumn("band", F.lit("at_most_50"))
    both = high.unionByName(low).select(*summary.columns)
    assert sorted(map(tuple, summary.collect())) == sorted(map(tuple, both.collect()))


def _assert_sorted(rows, key):
    keys = [key(r) for r in rows]
    assert keys == sorted(keys)


def _nulls_first(v):
    return (v is not None, v if v is not None else 0)


def _nulls_last_desc(v):
    return (v is None, -(v or 0))
