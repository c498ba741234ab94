"""Which rows of a table of vectors can be compared, and their values as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(rows: DataFrame, vector: str, parts: int = 1) -> DataFrame:
    """The rows whose ``vector`` is whole and as long as most others.

    NULL vectors and those that hold a NULL or non-finite component are left
    out. So are empty ones, lengths that don't divide by ``parts``, and of the
    other lengths all but the commonest (of equally common ones, the longest).
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above all numbers
    sound = rows.where(whole & (F.size(vector) > 0) & (F.size(vector) % parts == 0))
    lengths = sound.groupBy(F.size(vector).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return sound.where(F.size(vector) == (usual["length"] if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as one row of doubles each."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
