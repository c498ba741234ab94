"""A hand-checked fixture: fifteen invented report rows from January 2021.

The names, numbers and dates are made up for the tests. They cover NULLs, a
zero divisor, the 388 and 50 boundaries, negative corrections, text maxima
that differ from numeric ones, unmatched keys on both sides, and aggregate rows
that are independent inputs rather than sums of country rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import types as T

DEATHS_SCHEMA = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("total_cases", T.DoubleType()),
        T.StructField("new_cases", T.DoubleType()),
        T.StructField("total_deaths", T.StringType()),
        T.StructField("new_deaths", T.StringType()),
        T.StructField("new_cases_smoothed", T.DoubleType()),
        T.StructField("reproduction_rate", T.DoubleType()),
    ]
)
VACC_SCHEMA = T.StructType(
    [
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("total_vaccinations", T.DoubleType()),
        T.StructField("people_vaccinated", T.DoubleType()),
        T.StructField("new_vaccinations", T.StringType()),
        T.StructField("stringency_index", T.DoubleType()),
        T.StructField("population_density", T.DoubleType()),
        T.StructField("median_age", T.DoubleType()),
        T.StructField("cardiovasc_death_rate", T.DoubleType()),
    ]
)
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("iso_code", T.StringType()),
        T.StructField("continent", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)

N = None
# in, continent, location, day, population, total_cases, new_cases, total_deaths,
# new_deaths, new_vaccinations, population_density, stringency_index, cardiovasc_death_rate
ROWS = [
    ("both", "North", "Alder", 1, 10000, 0, 0, "0", "0", N, 500, 40, 300),
    ("both", "North", "Alder", 2, 10000, 1000, 1000, "99", "99", "10", 500, 50, 300),
    ("both", "North", "Alder", 3, 10000, 2000, 1000, "100", "1", "20", 500, 80, 300),
    ("both", "North", "Birch", 2, 20000, 2, 2, N, N, "0", 388, 30, 100),
    ("both", "North", "Birch", 3, 20000, 4, 2, "1", "1", "5", 388, 80, 100),
    ("both", "South", "Cedar", 3, N, N, N, N, N, "1", N, N, N),
    ("both", N, "North", 1, 30000, 10, 10, N, N, N, N, N, N),
    ("both", N, "North", 2, 30000, 30, 20, "2", "2", N, N, N, N),
    ("both", N, "North", 3, 30000, 60, 30, "2", "0", "15000", N, N, N),
    ("both", N, "North", 4, 30000, 60, 0, "1", "-1", "30000", N, N, N),
    ("both", N, "World", 2, 8e9, 30, 20, "2", "2", "2000000000", N, N, N),
    ("both", N, "World", 3, 8e9, 60, 30, "2", "0", "2000000000", N, N, N),
    ("both", N, "World", 4, 8e9, 60, 0, "1", "-1", N, N, N, N),
    ("deaths", N, "South", 3, 5000, 5, 5, N, N, N, N, N, N),
    ("vacc", "South", "Dogwood", 3, N, N, N, N, N, "7", 24, 10, 100),
]


def _f(v):
    return None if v is None else float(v)


def write_golden_tables(spark: SparkSession, folder: str) -> str:
    """Write the fixture as death_reports, vaccination_reports and
    location_register under ``folder``; returns ``folder``."""
    deaths, vacc = [], []
    for where, cont, loc, day, pop, tc, nc, td, nd, nv, dens, stri, cardio in ROWS:
        date = dt.datetime(2021, 1, day)
        if where in ("both", "deaths"):
            deaths.append((loc, cont, loc, date, _f(pop), _f(tc), _f(nc), td, nd, None, None))
        if where in ("both", "vacc"):
            vacc.append((loc, cont, loc, date, None, None, nv, _f(stri), _f(dens), None, _f(cardio)))
    register = [
        (1, "Alder", "Alder", "North", "country"),
        (2, "Birch", "Birch", "North", "country"),
        (3, "Birch", "Birch", "North", "country"),
        (4, "Elm", "Elm", "South", "country"),
    ]
    spark.createDataFrame(deaths, DEATHS_SCHEMA).write.parquet(f"{folder}/death_reports.parquet")
    spark.createDataFrame(vacc, VACC_SCHEMA).write.parquet(f"{folder}/vaccination_reports.parquet")
    spark.createDataFrame(register, REGISTER_SCHEMA).write.parquet(f"{folder}/location_register.parquet")
    return folder
