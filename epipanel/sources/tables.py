"""The report tables: where they live, what they hold, and their typed form.

Tables are Parquet, one dataset per name under a tables folder
(``<tables_dir>/<name>.parquet``). Jobs that pass whole rows on ask for
``all_columns``, which merges the schemas of all files, so columns that a provider
adds in later files are kept; other reads take one file's schema. The columns the analyses need are checked
by name and type when the plan is built, before any data is read.

Counts may also be stored as whole numbers already, so a folder with typed tables
is itself a tables folder for every analysis that doesn't return delivered text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epipanel.functions.counts import parse_count

DEATH_REPORTS = "death_reports"
VACCINATION_REPORTS = "vaccination_reports"
LOCATION_REGISTER = "location_register"

# Text counts, typed to bigint by ``parse_count``.
DEATH_COUNT_COLUMNS = ("total_deaths", "new_deaths")
VACCINATION_COUNT_COLUMNS = ("new_vaccinations",)
COUNT_COLUMNS = DEATH_COUNT_COLUMNS + VACCINATION_COUNT_COLUMNS

# Columns the analyses rely on, with their stored types.
DEATH_REPORTS_COLUMNS = {
    "iso_code": T.StringType(),
    "continent": T.StringType(),
    "location": T.StringType(),
    "date": T.TimestampNTZType(),
    "population": T.DoubleType(),
    "total_cases": T.DoubleType(),
    "new_cases": T.DoubleType(),
    "total_deaths": T.StringType(),
    "new_deaths": T.StringType(),
}
VACCINATION_REPORTS_COLUMNS = {
    "iso_code": T.StringType(),
    "continent": T.StringType(),
    "location": T.StringType(),
    "date": T.TimestampNTZType(),
    "new_vaccinations": T.StringType(),
    "stringency_index": T.DoubleType(),
    "population_density": T.DoubleType(),
    "cardiovasc_death_rate": T.DoubleType(),
}
LOCATION_REGISTER_COLUMNS = {
    "location_id": T.LongType(),
    "location": T.StringType(),
    "iso_code": T.StringType(),
    "level": T.StringType(),
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of the dataset ``name`` under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_columns(df: DataFrame, required: dict[str, T.DataType], name: str) -> DataFrame:
    """Fail fast, at plan time, when a needed column is missing or mistyped."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = [
        f"{c} ({'missing' if c not in have else have[c].simpleString()}, want {t.simpleString()})"
        for c, t in required.items()
        if have.get(c) != t and not (c in COUNT_COLUMNS and have.get(c) == T.LongType())
    ]
    if problems:
        raise ValueError(f"{name}: unexpected columns: {', '.join(problems)}")
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, all_columns: bool = False) -> DataFrame:
    return spark.read.option("mergeSchema", all_columns).parquet(table_path(tables_dir, name))


def read_death_reports(spark: SparkSession, tables_dir: str, all_columns: bool = False) -> DataFrame:
    """Raw death reports, counts still as delivered text."""
    df = read_table(spark, tables_dir, DEATH_REPORTS, all_columns)
    return check_columns(df, DEATH_REPORTS_COLUMNS, DEATH_REPORTS)


def read_vaccination_reports(spark: SparkSession, tables_dir: str, all_columns: bool = False) -> DataFrame:
    """Raw vaccination reports, the dose count still as delivered text."""
    df = read_table(spark, tables_dir, VACCINATION_REPORTS, all_columns)
    return check_columns(df, VACCINATION_REPORTS_COLUMNS, VACCINATION_REPORTS)


def read_location_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = read_table(spark, tables_dir, LOCATION_REGISTER)
    return check_columns(df, LOCATION_REGISTER_COLUMNS, LOCATION_REGISTER)


def _typed_counts(raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return raw.withColumns({c: parse_count(c) for c in columns if raw.schema[c].dataType == T.StringType()})


def typed_death_reports(raw: DataFrame) -> DataFrame:
    """Death reports with total_deaths and new_deaths as bigint, in place."""
    return _typed_counts(raw, DEATH_COUNT_COLUMNS)


def typed_vaccination_reports(raw: DataFrame) -> DataFrame:
    """Vaccination reports with new_vaccinations as bigint, in place."""
    return _typed_counts(raw, VACCINATION_COUNT_COLUMNS)


def typed_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed death reports read straight from the raw table (typing is lazy)."""
    return typed_death_reports(read_death_reports(spark, tables_dir))


def typed_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed vaccination reports read straight from the raw table."""
    return typed_vaccination_reports(read_vaccination_reports(spark, tables_dir))
