"""The text-count typing rule on the faults delivered data contains."""

import pytest
from pyspark.sql import functions as F

from epipanel.functions.counts import count_is_rejected, parse_count

CASES = [
    (None, None, None),
    ("", None, False),
    ("   ", None, False),
    (" 7 ", 7, False),
    ("12.0", 12, False),
    ("12.000", 12, False),
    ("-3", -3, False),
    ("+4", 4, False),
    ("007", 7, False),
    ("12.5", None, True),
    ("abc", None, True),
    ("1,204", None, True),
    ("n/a", None, True),
    ("--", None, True),
    ("7e", None, True),
    ("12.", None, True),
    ("12\n", None, True),
    ("12.0\n", None, True),
    ("99999999999999999999999", None, True),
]


@pytest.mark.parametrize("text,value,rejected", CASES)
def test_count_rule(spark, text, value, rejected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(parse_count("t").alias("v"), count_is_rejected("t").alias("r")).first()
    assert row.v == value
    assert row.r == rejected


def test_typed_column_is_bigint(spark):
    df = spark.createDataFrame([("5",)], "t string")
    assert dict(df.select(parse_count(F.col("t")).alias("v")).dtypes)["v"] == "bigint"
