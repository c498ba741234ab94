"""Document quality by a regularised quadratic discriminant.

Every document is reduced to a short vector of statistics of its text. Each
class (good, poor) is a Gaussian over these vectors with its own mean and its
own covariance, shrunk towards the overall variances so that a class with few
examples stays well conditioned. A document's score is the probability of the
good class: the difference of the two log densities, each a Mahalanobis
distance solved with the Cholesky factor kept in the fitted model.

Fitting needs only sums, so all labelled rows take part: each task adds up
counts, sums and products per class, and one row per class and task reaches the
driver whatever the size of the corpus.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.sources.storage import written

#: Share of the overall variances in each class covariance.
SHRINKAGE = 0.1
#: Lowest score of a document that counts as good.
THRESHOLD = 0.3

FEATURES = (
    "log_bytes",
    "upper_share",
    "digit_share",
    "space_share",
    "stop_share",
    "symbol_share",
    "shout_share",
    "line_share",
    "mean_word_length",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
)


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256)
    table[list(characters)] = 1
    return table


_UPPER = _class(bytes(range(65, 91)))
_LETTER = _UPPER + _class(bytes(range(97, 123))) + _class(bytes(range(128, 256)))
_CLASSES = np.stack(
    [
        _UPPER,
        _class(b"0123456789"),
        _class(b" \t"),
        _class(b".,;:"),
        _class(b"#$%&*|<>{}[]=@^~\\_/+"),
        _class(b"!?"),
        _class(b"\n\r"),
        _LETTER,
    ]
)


def document_statistics(text: bytes) -> list[float]:
    """The values of ``FEATURES`` for one text in UTF-8; an empty text has zeros."""
    if not text:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, digit, space, stop, symbol, shout, line, letter = (_CLASSES @ counts).tolist()
    size = len(text)
    words = text.split()
    n = len(words)
    tally = Counter(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        math.log1p(size),
        math.sqrt(upper / max(letter, 1)),
        math.sqrt(digit / size),
        math.sqrt(space / size),
        math.sqrt(stop / size),
        math.sqrt(symbol / size),
        math.sqrt(shout / size),
        math.sqrt(line / size),
        math.log1p((size - space - line) / max(n, 1)),
        len(tally) / max(n, 1) ** 0.8,
        math.sqrt(max(tally.values(), default=0) / max(n, 1)),
        pairs / max(n - 1, 1),
    ]


def text_statistics(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the array ``features`` of each row; NULL text counts as empty."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            rows = [document_statistics(texts[i].as_py() or b"") for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=[id_col, "features"]
            )

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col), F.col(text_col).cast("binary")).mapInArrow(
        per_batch, f"`{id_col}` {kind}, features array<double>"
    )


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class (poor, good): mean, Cholesky factor and log prior less log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Log odds of the good class for each row of ``features``."""
        density = [
            offset - 0.5 * np.square(np.linalg.solve(factor, (features - mean).T)).sum(axis=0)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True)
        ]
        return density[1] - density[0]


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant | None:
    """Fit on all rows of ``labelled`` (``features``, ``label`` 0 or 1).

    Other labels are ignored. Without examples of both classes there is nothing
    to tell apart, and the result is None.
    """
    d = len(FEATURES)

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = np.array(batch.column(0).to_pylist(), float).reshape(-1, d)
            y = np.array(batch.column(1).to_pylist(), int)
            for label in (0, 1):
                z = x[y == label]
                total[label] += np.concatenate([[len(z)], z.sum(axis=0), (z.T @ z).ravel()])
        yield pa.RecordBatch.from_arrays(
            [pa.array([0, 1], pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
            names=["label", "moments"],
        )

    rows = labelled.where("label in (0, 1)").select("features", F.col("label").cast("int"))
    parts = rows.mapInArrow(moments, "label int, moments array<double>")
    sums = parts.select("label", F.posexplode("moments")).groupBy("label", "pos").agg(F.sum("col"))
    total = np.zeros((2, 1 + d + d * d))
    for label, position, value in sums.collect():  # two rows per moment
        total[label, position] = value
    n = total[:, 0]
    if not n.all():
        return None
    means = total[:, 1 : 1 + d] / n[:, None]
    squares = total[:, 1 + d :].reshape(2, d, d)
    overall = total.sum(axis=0) / n.sum()
    variances = np.diag(overall[1 + d :].reshape(d, d)) - overall[1 : 1 + d] ** 2
    target = np.diag(np.maximum(variances, 1e-6))
    factors = np.stack(
        [
            np.linalg.cholesky(
                (1 - shrinkage) * (squares[k] / n[k] - np.outer(means[k], means[k])) + shrinkage * target
            )
            for k in (0, 1)
        ]
    )
    offsets = np.log(n / n.sum()) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return QuadraticDiscriminant(means, factors, offsets)


def score(statistics: DataFrame, model: QuadraticDiscriminant | None, threshold: float = THRESHOLD) -> DataFrame:
    """``statistics`` (id column, ``features``) with ``score`` (0 to 1) and ``predicted``.

    Without a model every row scores 1 and is kept.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), float).reshape(-1, len(FEATURES))
            odds = model.log_odds(x) if model else np.full(len(x), np.inf)
            scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype("int32"))],
                names=[batch.schema.names[0], "score", "predicted"],
            )

    id_field = statistics.schema[0]
    return statistics.mapInArrow(
        per_batch, f"`{id_field.name}` {id_field.dataType.simpleString()}, score double, predicted int"
    )


def held_out(id_column: Column) -> Column:
    """Every fifth document by the checksum of its id is never learned from."""
    return F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(5)) == 0


def classify(documents: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of ``documents``.

    Learns from the rows of ``labels`` (``doc_id``, ``quality``) that are not
    held out; only the text is an input of the score.
    """
    statistics = written(text_statistics(documents), "text_statistics")
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    model = fit(statistics.join(known, "doc_id"), shrinkage)
    return score(statistics, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted"
    )


def drop_poor(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that score at least the threshold, with all their columns.

    Documents without an id are kept, as nothing can name them.
    """
    poor = classify(documents, labels).where("predicted = 0").select(F.col("doc_id").alias("__poor_id")).distinct()
    return documents.join(poor, documents["doc_id"] == poor["__poor_id"], "left_anti")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores for the whole ``documents`` table, learned from ``labels``."""
    return classify(
        spark.read.parquet(f"{tables_dir}/documents.parquet"),
        spark.read.parquet(f"{tables_dir}/labels.parquet"),
    )
