"""Approximate nearest neighbours by vantage-point trees.

1. Equal vectors become one point, which keeps as many of its smallest ids as a
   result can need. A vector that a third of all rows share costs no more than
   any other.
2. A bounded sample of points serves as the top of the tree: every point goes to
   the cell of its nearest sample point, and cells are dealt out to shards of
   bounded size.
3. Each shard builds a vantage-point tree: points are halved by their distance to
   a vantage point, again and again. A search walks it depth-first and skips a
   half that, by the triangle inequality, has nothing nearer than what is known.
4. Queries search their own cell first. What they find there says which other
   cells can be skipped, so that a query travels only where it may find more.

``relax`` multiplies the bound of the triangle inequality before it is compared:
with 1 nothing nearer can be skipped and the search is exact; larger values skip
more and may miss some neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm.vectors import comparable, matrix
from epipanel.sources.storage import written

NEAREST = 10
RELAX = 4.0
#: Sample points are as many as shards of this size are needed, within these bounds.
SHARD_ROWS, FEWEST_CELLS, MOST_CELLS = 50_000, 64, 4096
#: Points of a leaf, which are compared all at once, and queries that search together.
LEAF, TOGETHER = 512, 1024
#: Share of a distance by which rounding may shift a bound, at the very most.
ROUNDING = 1e-6
#: Groups among which queries with one vector are spread when they meet its result.
SALTS = 16


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of each row of ``a`` to the same row of ``b``, or to its only row."""
    return np.sqrt(((a - b) ** 2).sum(axis=1))


class Tree:
    """A vantage-point tree over the rows of ``points``."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.squares = (points**2).sum(axis=1)
        self.root = self._grown(np.arange(len(points)))

    def _grown(self, rows: np.ndarray):
        """A leaf's rows, or the vantage point and per half its least and greatest distance and its subtree."""
        if len(rows) <= LEAF:
            return rows
        away = distances(self.points[rows], self.points[rows[:1]])
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        return self.points[rows[:1]], [(away[x[0]], away[x[-1]], self._grown(rows[x])) for x in halves]

    def search(self, queries: np.ndarray, bounds: np.ndarray, nearest: int, relax: float) -> tuple[np.ndarray, ...]:
        """Query, point and distance of each of the ``nearest`` points that lie within a query's bound."""
        best, reach = np.full((len(queries), nearest), np.inf), bounds.copy()
        squares = (queries**2).sum(axis=1)
        found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

        def compare(rows: np.ndarray, active: np.ndarray) -> None:
            sums = squares[active, None] + self.squares[rows]
            rough = sums - 2 * queries[active] @ self.points[rows].T
            slack = 1e-9 * sums  # far above what rounding adds to the rough squares
            limit = reach[active] ** 2
            if len(rows) > nearest:
                limit = np.minimum(limit, np.partition(rough + slack, nearest - 1, axis=1)[:, nearest - 1])
            i, j = np.nonzero(rough - slack <= limit[:, None])
            exact = distances(queries[active[i]], self.points[rows[j]])
            found.append((active[i], rows[j], exact))
            rank = np.arange(len(i)) - np.searchsorted(i, i)
            fresh = np.full((len(active), rank.max(initial=-1) + 1), np.inf)
            fresh[i, rank] = exact
            best[active] = np.sort(np.hstack([best[active], fresh]), axis=1)[:, :nearest]
            reach[active] = np.minimum(reach[active], best[active, -1])

        def descend(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                compare(node, active)
                return
            vantage, halves = node
            away = distances(queries[active], vantage)
            gaps = [np.maximum(np.maximum(low - away, away - high), 0) for low, high, _ in halves]
            inner = gaps[0] <= gaps[1]
            # The half that holds most queries comes first, so that their bounds are tight for the other.
            for k in (0, 1) if 2 * inner.sum() >= len(active) else (1, 0):
                descend(halves[k][2], active[relax * (gaps[k] - ROUNDING * away) <= reach[active]])

        descend(self.root, np.arange(len(queries)))
        query, point, away = map(np.concatenate, zip(*found, strict=True))
        within = away <= reach[query]
        return query[within], point[within], away[within]


def _points(rows: DataFrame, ids: int) -> DataFrame:
    """One row per distinct ``vector`` with up to ``ids`` of its smallest ids."""
    order = Window.partitionBy("vector").orderBy("id")
    kept = rows.distinct().withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= ids)
    return kept.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def _in_cells(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """``points`` with the ``cell`` of their nearest centre and how far ``away`` it is."""
    squares = (centres**2).sum(axis=1)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = matrix(batch.column(0))
                cell = (squares - 2 * vectors @ centres.T).argmin(axis=1)
                away = distances(vectors, centres[cell])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell), pa.array(away)], names=[*batch.schema.names, "cell", "away"]
                )

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema)
    return points.mapInArrow(per_batch, f"{kept}, cell long, away double")


class Cells:
    """Where each cell's points lie: distances to its centre, and the shards that hold them."""

    def __init__(self, points: DataFrame, centres: np.ndarray) -> None:
        self.centres = centres
        self.low, self.high = np.full(len(centres), np.inf), np.full(len(centres), -np.inf)
        count = np.zeros(len(centres), np.int64)
        stats = points.groupBy("cell").agg(F.min("away"), F.max("away"), F.count(F.lit(1)))
        for cell, low, high, n in stats.collect():  # a row per cell
            self.low[cell], self.high[cell], count[cell] = low, high, n
        size = min(SHARD_ROWS, -(-int(count.sum()) // len(centres)))
        self.shards = -(-count // max(size, 1))
        self.first = np.cumsum(self.shards) - self.shards

    def shard(self, cell: Column, vector: Column) -> Column:
        """The shard of a point."""
        shards, first = (F.array(*[F.lit(int(x)) for x in values]) for values in (self.shards, self.first))
        return F.get(first, cell) + F.pmod(F.xxhash64(vector), F.get(shards, cell)).cast("int")

    def to_search(self, queries: DataFrame, own: bool, relax: float) -> DataFrame:
        """Each query once per shard of its own cell, or of the others that may hold nearer points."""

        def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), TOGETHER):
                    block = batch.slice(start, TOGETHER)
                    vectors, home = matrix(block.column("vector")), block.column("cell").to_numpy()
                    if own:
                        wanted = np.zeros((len(block), len(self.centres)), bool)
                        wanted[np.arange(len(block)), home] = True
                    else:
                        away = np.stack([distances(vectors, centre) for centre in self.centres], axis=1)
                        gap = np.maximum(self.low - away, away - self.high)
                        gap = np.maximum(gap, (away - away[np.arange(len(block)), home][:, None]) / 2)
                        wanted = relax * (gap - ROUNDING * away) <= block.column("bound").to_numpy()[:, None]
                        wanted[np.arange(len(block)), home] = False
                    row, cell = np.nonzero(wanted & (self.shards > 0))
                    copies = self.shards[cell]
                    row, base = np.repeat(row, copies), np.repeat(self.first[cell], copies)
                    shard = base + np.arange(len(row)) - np.repeat(np.cumsum(copies) - copies, copies)
                    taken = block.select(["point", "vector", "bound"]).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(shard), *taken.columns], names=["shard", *taken.schema.names])

        kinds = dict(queries.dtypes)
        return queries.mapInArrow(per_batch, f"shard long, point {kinds['point']}, vector {kinds['vector']}, bound double")


def _searched(points: DataFrame, queries: DataFrame, shards: int, nearest: int, relax: float) -> DataFrame:
    """The nearest points of each query in each shard it was sent to.

    A shard's points come before its queries in the same partition. The tree is
    kept while the queries stream past it.
    """
    kind = dict(queries.dtypes)["point"]
    none = F.array().cast(f"array<{kind}>")
    both = points.select("shard", F.lit(0).alias("kind"), F.lit(None).cast(kind).alias("point"), "vector", F.lit(0.0).alias("bound"), "ids")
    both = both.union(queries.select("shard", F.lit(1), "point", "vector", "bound", none))
    dealt = both.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "kind")

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, tree = None, [], None
        for batch in batches:
            key = batch.column("shard").to_numpy() * 2 + batch.column("kind").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)] if len(key) else [0]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                run = batch.slice(start, end - start)
                shard, searching = divmod(int(key[start]), 2)
                if shard != at:
                    at, held, tree = shard, [], None
                if not searching:
                    held.append((matrix(run.column("vector")), run.column("ids")))
                    continue
                if tree is None:
                    tree, ids = Tree(np.vstack([x for x, _ in held])), pa.chunked_array([x for _, x in held])
                for first in range(0, len(run), TOGETHER):
                    block = run.slice(first, TOGETHER)
                    query, point, away = tree.search(
                        matrix(block.column("vector")), block.column("bound").to_numpy(), nearest, relax
                    )
                    columns = [block.column("point").take(pa.array(query)), ids.take(pa.array(point)).combine_chunks(), pa.array(away)]
                    yield pa.RecordBatch.from_arrays(columns, names=["point", "ids", "score"])

    return dealt.mapInArrow(per_partition, f"point {kind}, ids array<{kind}>, score double")


def _nearest(found: DataFrame, nearest: int) -> DataFrame:
    """Each ``point`` with its nearest rows (``score`` and ``id``), nearest first."""
    order = Window.partitionBy("point").orderBy("score", "id")
    ranked = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= nearest)
    return ranked.groupBy("point").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near"))


def nearest_neighbours(
    rows: DataFrame,
    wanted: Column,
    nearest: int = NEAREST,
    relax: float = RELAX,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``nearest`` other rows of each row that is ``wanted``, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's ``id_col`` and
    ``score``, the distance in double precision; of equally near rows, smaller
    ids come first. Rows that share an id are one row, as far as their vectors
    are equal, and never each other's neighbours. NULL ids take no part, nor do
    vectors that are NULL, all zero, hold a NULL or non-finite component, or have
    another length than most. An empty table gives no rows; with fewer other rows
    than ``nearest``, all are returned. Other columns are only read for
    ``wanted``.
    """
    named = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), wanted.alias("wanted"))
    sound = comparable(named, "vector").where(F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0))
    more = nearest + 1  # a query finds itself
    points = written(_points(sound.select("vector", "id"), more), "neighbour_points")
    cells = min(max(-(-points.count() // SHARD_ROWS), FEWEST_CELLS), MOST_CELLS)
    sample = points.orderBy(F.xxhash64("vector"), "vector").limit(cells).select("vector").collect()
    if not sample:
        return sound.selectExpr("id as query_id", "0 as rank", f"id as `{id_col}`", "0D as score").limit(0)
    centres = np.array([row[0] for row in sample], np.float64)
    placed = written(_in_cells(points, centres), "neighbour_cells")
    index = Cells(placed, centres)
    shards = int(index.shards.sum())
    sharded = placed.withColumn("shard", index.shard(F.col("cell").cast("int"), F.col("vector")).cast("long"))

    asked = sound.where("wanted").select(F.col("id").alias("query_id"), "vector")
    queries = asked.groupBy("vector").agg(F.min("query_id").alias("point"))
    queries = written(_in_cells(queries, centres).withColumn("bound", F.lit(float("inf"))), "neighbour_queries")

    def search(probes: DataFrame) -> DataFrame:
        found = _searched(sharded, probes, shards, more, relax)
        return found.select("point", "score", F.explode("ids").alias("id"))

    home = written(_nearest(search(index.to_search(queries, True, relax)), more), "neighbours_at_home")
    bound = F.when(F.size("near") == more, F.element_at("near", -1)["score"]).otherwise(float("inf"))
    bounded = queries.drop("bound").join(home.select("point", bound.alias("bound")), "point")
    abroad = search(index.to_search(bounded, False, relax))
    near = _nearest(abroad.union(home.select("point", F.explode("near").alias("x")).select("point", "x.score", "x.id")), more)

    answers = queries.select("point", "vector").join(near, "point").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = asked.distinct().withColumn("salt", F.pmod(F.xxhash64("query_id"), F.lit(SALTS)).cast("int"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, nearest)
    ranked = salted.join(answers, ["vector", "salt"]).select("query_id", F.posexplode(others).alias("at", "x"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias(id_col), "x.score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth row of the whole ``embeddings`` table."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(rows, F.col("vec_id") % 100 == 0)
