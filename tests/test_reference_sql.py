"""Each job against its reference SQL run in DuckDB, on the regular tables and
on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from tests.cases import WITH_SQL
from tests.oracle import compare


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_reference_sf001(spark, sf001, name):
    job, sql = WITH_SQL[name]
    assert compare(job(spark, sf001), sf001, sql) == []


@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_matches_reference_odd(spark, odd, name):
    job, sql = WITH_SQL[name]
    assert compare(job(spark, odd), odd, sql) == []
