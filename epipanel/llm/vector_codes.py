"""Vector codes: each vector as a few small numbers, one per part of its components.

Components become whole numbers, and vectors are cut into equal parts. Every
part position has a codebook; a part's code is the index of the nearest entry.
Codebooks are refined by moving each entry to the mean of the parts it is
nearest to.

The distinct parts of a batch, sorted, are the leaves of a trie over their
components. It is walked depth-first with one distance to every entry at hand:
parts that begin alike share what their common components add to it, and equal
parts are looked up once, however many vectors hold them. Leaves take the nearest
entry and add their part, times its count, to that entry's sum.

Vectors never move between tasks. Only the sums, a table of the codebooks' size,
leave a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.vectors import comparable, matrix
from epipanel.sources.storage import written

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Largest magnitude of a component whose squares still add up within 64 bits.
LIMIT = 2.0**18
#: Leaves of a subtree that is finished level by level, which bounds the distances held at once.
SUBTREE = 8192
#: Groups among which rows with one label are spread when they meet its total.
SALTS = 16


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of each part; of equals the lowest index.

    ``parts`` are distinct rows in lexicographic order.
    """
    found, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)

    def added(values: np.ndarray, depth: int) -> np.ndarray:
        return (values[:, None] - entries[None, :, depth]) ** 2

    def descend(low: int, high: int, depth: int, shared: np.ndarray) -> None:
        rows = parts[low:high]
        if high - low > SUBTREE and depth < parts.shape[1]:
            starts = np.flatnonzero(np.diff(rows[:, depth], prepend=rows[0, depth] - 1))
            for start, end in zip(starts, [*starts[1:], high - low], strict=True):
                descend(low + start, low + end, depth + 1, shared + added(rows[start : start + 1, depth], depth))
            return
        node = np.zeros(len(rows), np.int64)  # of each leaf, its ancestor at this depth
        for level in range(depth, parts.shape[1]):
            fresh = np.diff(node, prepend=-1) != 0
            fresh[1:] |= rows[1:, level] != rows[:-1, level]
            shared = shared[node[fresh]] + added(rows[fresh, level], level)
            node = np.cumsum(fresh) - 1
        found[low:high] = shared.argmin(axis=1)[node]
        distance[low:high] = shared.min(axis=1)[node]

    if len(parts):
        descend(0, len(parts), 0, np.zeros((1, len(entries)), np.int64))
    return found, distance


def _distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, the one that each row equals, and their counts."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    fresh = np.ones(len(parts), bool)
    fresh[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(parts), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ordered[fresh], place, np.bincount(place)


def _cut(column: pa.Array, parts: int) -> np.ndarray:
    """Whole-number components by part position, vector, and place within the part."""
    whole = np.floor(matrix(column) * SCALE).astype(np.int64)
    return whole.reshape(len(column), parts, -1).transpose(1, 0, 2)


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean, rounded down, of the parts nearest to it."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for k, parts in enumerate(_cut(batch.column(1), len(codebooks)) if len(batch) else []):
                leaves, _, n = _distinct(parts)
                entry, _ = nearest_entries(leaves, codebooks[k])
                np.add.at(totals[k], entry, leaves * n[:, None])
                np.add.at(counts[k], entry, n)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], list(totals[part, entry])]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names=["part", "entry", "n", "total"]
        )

    width = codebooks.shape[2]
    rows = (
        vectors.mapInArrow(sums, "part long, entry long, n long, total array<long>")
        .groupBy("part", "entry")
        .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total"))
        .collect()  # a row per entry of the codebooks
    )
    moved = codebooks.copy()
    for part, entry, n, total in rows:
        moved[part, entry] = [x // n for x in total]
    return moved


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part position, entry and component, for rows of (id, vector).

    They start as the parts of the vectors with the smallest ids and are refined
    ``rounds`` times over all vectors. An entry that no part is nearest to stays.
    """
    first = vectors.orderBy(*vectors.columns).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    seeds = pa.array([row[1] for row in first], pa.list_(pa.float64()))
    codebooks = _cut(seeds, parts)
    for _ in range(rounds):
        codebooks = _refined(vectors, codebooks)
    return codebooks


def codebooks_text(codebooks: np.ndarray) -> str:
    """All components by part position, entry and place within the part, joined by commas."""
    return ",".join(map(str, codebooks.ravel().tolist()))


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Rows of (id, vector, ...) with ``code`` (an index per part) and ``error`` instead of the vector.

    ``error`` is the squared distance between the whole-number components and
    the entries that stand for them.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.zeros((len(batch), len(codebooks)), np.int64), np.zeros(len(batch), np.int64)
            for k, parts in enumerate(_cut(batch.column(1), len(codebooks)) if len(batch) else []):
                leaves, place, _ = _distinct(parts)
                entry, distance = nearest_entries(leaves, codebooks[k])
                codes[:, k] = entry[place]
                error += distance[place]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *batch.columns[2:], pa.array(list(codes), pa.list_(pa.int64())), pa.array(error)],
                names=[*(batch.schema.names[i] for i in range(len(batch.columns)) if i != 1), "code", "error"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for i, f in enumerate(vectors.schema) if i != 1)
    return vectors.mapInArrow(per_batch, f"{kept}, code array<long>, error long")


def compress(
    rows: DataFrame,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's ``code``, ``error`` and ``label_error`` (summed over its label), and the codebooks.

    Vectors that are NULL, hold a NULL, non-finite or larger component than
    ``LIMIT``, or have another length than most, are left out. Rows that share
    an id are coded one by one; NULL labels are one label; an empty table gives
    no rows. Other columns are not read.
    """
    named = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    small = F.forall("vector", lambda x: F.abs(x) <= LIMIT)
    vectors = comparable(named, "vector", parts).where(small)
    codebooks = train_codebooks(vectors.select("id", "vector"), parts, entries, rounds)
    coded = written(encode(vectors, codebooks), "vector_codes")
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    spread = totals.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("id", "error"), F.lit(SALTS)).cast("int")).alias("a")
    same = F.expr("a.salt = b.salt and a.label <=> b.label")
    found = salted.join(spread.alias("b"), same).select(F.col("id").alias(id_col), "code", "error", "label_error")
    return found, codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``embeddings`` table in codes of 16 two-digit hex indexes."""
    found, codebooks = compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digits = F.transform("code", lambda x: F.lower(F.lpad(F.hex(x), 2, "0")))
    digest = hashlib.sha256(codebooks_text(codebooks).encode()).hexdigest()
    return found.select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
