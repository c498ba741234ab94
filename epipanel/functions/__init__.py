"""Column expressions shared by the analyses."""

from epipanel.functions.counts import (
    WHOLE_NUMBER_PATTERN,
    count_is_rejected,
    count_sql,
    parse_count,
)
from epipanel.functions.measures import (
    contains_world,
    is_aggregate,
    is_country,
    is_exactly_world,
    pct,
    ratio,
)

__all__ = [
    "WHOLE_NUMBER_PATTERN",
    "contains_world",
    "count_is_rejected",
    "count_sql",
    "is_aggregate",
    "is_country",
    "is_exactly_world",
    "parse_count",
    "pct",
    "ratio",
]
