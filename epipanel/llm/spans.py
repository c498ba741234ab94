"""Spans of regular-expression matches, by DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Matches that are placed together. Arrays grow by copying, so one for all would cost its square.
BLOCK = 128
SPANS = "array<struct<start:int,end:int,found:string>>"


def matches(text: str, pattern: str) -> Column:
    """The texts of all leftmost non-overlapping matches; NULL gives NULL."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _blocks(items: Column) -> Column:
    """``items`` in arrays of up to ``BLOCK``."""
    numbers = lambda held: F.sequence(F.lit(0), F.floor((F.size(held) - 1) / BLOCK).cast("int"))
    cut = lambda held: F.transform(numbers(held), lambda i: F.slice(held, i * BLOCK + 1, F.lit(BLOCK)))
    return F.get(F.transform(F.array(items), cut), F.lit(0))  # so that items are worked out once


def located(text: str, pattern: str, found: str) -> Column:
    """``start``, ``end`` (exclusive) and ``found`` of each match, in code points.

    ``found`` is a column with the ``matches`` of the same pattern, which must
    not match the empty string or look beyond its match. The stretches between
    matches give the distances.
    """
    gaps = F.slice(F.split(text, pattern), 1, F.size(found))
    pairs = F.zip_with(gaps, found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("found")))

    def placed(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def appended(done: Column, block: Column) -> Column:
        """One more block of spans, which begins where the last one ended."""
        begin = F.struct(F.element_at(done, -1)["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.concat(done, F.array(F.aggregate(block, begin, placed)))

    begin = F.array(F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")))
    spans = F.aggregate(_blocks(pairs), begin, appended, lambda done: F.flatten(F.transform(done, lambda b: b["spans"])))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPANS))
