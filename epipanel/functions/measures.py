"""Scopes of report rows and the ratios computed from them.

Report tables mix three kinds of rows: countries and their subnational units
(``continent`` set) and aggregates (``continent`` NULL): the world, continents
and other totals stored beside them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(a: str | Column, b: str | Column) -> Column:
    """a / b as a double, NULL when either is NULL or b is zero."""
    return F.try_divide(_col(a), _col(b))


def pct(a: str | Column, b: str | Column) -> Column:
    """a / b * 100, divided first and then scaled; NULL for a zero divisor."""
    return ratio(a, b) * F.lit(100)


def is_country(continent: str = "continent") -> Column:
    """Country and subnational rows: those with a continent."""
    return F.col(continent).isNotNull()


def is_aggregate(continent: str = "continent") -> Column:
    """World, continent and other total rows: continent is NULL."""
    return F.col(continent).isNull()


def contains_world(location: str = "location") -> Column:
    """Location names containing 'world' in any letter case (World, World excl. X)."""
    return F.lower(F.col(location)).contains("world")


def is_exactly_world(location: str = "location") -> Column:
    """The location named 'World', compared ignoring case."""
    return F.lower(F.col(location)) == F.lit("world")
