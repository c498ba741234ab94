"""Typing of the text counts that the data provider delivers.

Death and dose counts arrive as text. Most values are plain integers, but some
are padded with blanks (``' 12 '``), written with a zero fraction (``'12.0'``),
empty, or junk (``'n/a'``, ``'12.5'``, ``'1,204'``). The rule used everywhere:

* trim blanks; empty text is NULL;
* an optionally signed run of digits, optionally followed by a point and only
  zeros, is that integer;
* any other text, or a whole number beyond 64 bits, is NULL in the typed
  value and is a *reject*, so no value is lost without a record.

The Spark expressions stay inside whole-stage code generation; no Python runs
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number as delivered: optional sign, digits, optional ".000".
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0+)?\z"
_INTEGER_PART = r"^[+-]?[0-9]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: str | Column) -> Column:
    """Text count to a 64-bit integer, NULL for blank or non-whole text."""
    t = F.trim(_col(c))
    return F.when(
        t.rlike(WHOLE_NUMBER_PATTERN),
        F.regexp_extract(t, _INTEGER_PART, 0).try_cast("bigint"),
    )


def count_is_not_whole(c: str | Column) -> Column:
    """True for non-blank text that is no whole number, however large."""
    t = F.trim(_col(c))
    return (t != F.lit("")) & ~t.rlike(WHOLE_NUMBER_PATTERN)


def count_is_rejected(c: str | Column) -> Column:
    """True for non-blank text that does not type to a 64-bit integer: text
    that is not a whole number, or one too large to hold. NULL stays NULL."""
    return (F.trim(_col(c)) != F.lit("")) & parse_count(c).isNull()


def count_sql(column: str) -> str:
    """The same typing rule as a DuckDB SQL expression, for reference queries."""
    return (
        f"(CASE WHEN regexp_full_match(trim({column}), '[+-]?[0-9]+(\\.0+)?') "
        f"THEN TRY_CAST(regexp_extract(trim({column}), '^[+-]?[0-9]+') AS BIGINT) END)"
    )


def count_spark_sql(column: str) -> str:
    """The same typing rule as Spark SQL text, for stored views."""
    return (
        f"(CASE WHEN trim({column}) RLIKE r'{WHOLE_NUMBER_PATTERN}' "
        f"THEN try_cast(regexp_extract(trim({column}), r'{_INTEGER_PART}', 0) AS BIGINT) END)"
    )
