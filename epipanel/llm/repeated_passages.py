"""Long passages that occur before, removed byte by byte.

A byte goes when some string of 100 bytes that covers it also starts earlier in
the corpus. Comparing all suffixes of a large corpus in one place is out of the
question, so texts are first cut where equal strings are cut equally:

1. Every string of 100 bytes has an anchor, the gram with the smallest hash in
   it. Neighbouring strings with one anchor form a piece, so equal strings always
   lie in pieces with equal anchors.
2. Tasks drop pieces they have met before and send on the first of each. These
   are range-partitioned by anchor and content, which also splits an anchor that
   a third of all documents share; of equal pieces the earliest stays.
3. What remains open are different pieces with one anchor, the edges of shared
   passages. Their bytes meet in small blocks, whose suffix arrays are built by
   two-stage sorting; neighbours with a common prefix of 100 bytes are repeats.
4. Where the pieces of an anchor fill several blocks, the strings that are first
   in their block are compared once more by a 128-bit hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm.shingles import BASE, mixed, powers
from epipanel.llm.suffix_sorting import shares_prefix, suffix_array
from epipanel.sources.storage import written

#: Bytes of a repeated string, and of the grams among which its anchor is chosen.
LENGTH, GRAM = 100, 32
#: Starts of one slice of a long text, and bytes hashed at a time.
SLICE, CHUNK = 1 << 18, 1 << 19
#: Pieces of one anchor that share a block, and the bytes that a block should have.
ANCHOR_PIECES, BLOCK_BYTES = 2048, 1 << 21

_UP, _DOWN = powers(BASE, 1 << 20), powers(pow(BASE, -1, 2**64), 1 << 20)
_WEIGHTS = np.random.default_rng(104729).integers(1, 2**63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Hashes:
    """64-bit hashes of any stretch of a block of bytes, from running sums."""

    def __init__(self, data: np.ndarray, kind: int = 0):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_WEIGHTS[kind][data] * _UP[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * _DOWN[starts])


def _pieces(slices: list[bytes]) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, slice, start and size of each piece."""
    data = np.frombuffer(b"".join(slices), np.uint8)
    ends = np.cumsum([len(x) for x in slices])
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 5
    hashes = _Hashes(data)
    starts = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(starts, starts + GRAM)
    low = np.uint64(CHUNK * 2 - 1)
    least = (grams & ~low) | starts.astype(np.uint64)  # ties go to the first
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchors = (least & low).astype(np.int64)
    owner = np.repeat(np.arange(len(slices)), np.diff(ends, prepend=0))[: len(anchors)]
    inside = np.flatnonzero(np.arange(len(anchors)) + LENGTH <= ends[owner])
    key = anchors[inside] * len(slices) + owner[inside]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    last = np.append(first[1:], len(inside)) - 1
    a, b = inside[first[: len(inside)]], inside[last[: len(inside)]] + LENGTH
    begin = ends[owner[a]] - np.array([len(x) for x in slices])[owner[a]]
    return grams[anchors[a]].view(np.int64), hashes.of(a, b).view(np.int64), owner[a], a - begin, b - a


def _runs(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches that overlap or touch within one owner, joined; sorted by owner and start."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    shift = owner.astype(np.int64) * (int(end.max()) + 1)  # owners are small numbers
    reach = np.maximum.accumulate(end + shift)
    new = np.concatenate([[True], (start + shift)[1:] > reach[:-1]])
    first = np.flatnonzero(new)
    return owner[first], start[first], (reach - shift)[np.append(first[1:], len(owner)) - 1]


def _table(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names.split())


PLACES = "anchor long, content long, id long, start long, size long"


def cut_pieces(documents: DataFrame) -> DataFrame:
    """For rows of (``id``, ``bytes``): the pieces that a task meets first.

    Stretches known to be repeats already have a NULL ``content``.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found, slices, source, held = [], [], [], 0

            def flush() -> None:
                anchor, content, nth, start, size = _pieces(slices)
                rows = np.array(source, np.int64).reshape(-1, 2)[nth]
                found.append(np.stack([anchor, content, rows[:, 0], rows[:, 1] + start, size]))

            for i in range(len(ids)):
                text = batch.column(1)[i].as_py() or b""
                for at in range(0, max(len(text) - LENGTH + 1, 0), SLICE):
                    part = text[at : at + SLICE + LENGTH - 1]
                    if held + len(part) > CHUNK:
                        flush()
                        slices, source, held = [], [], 0
                    slices.append(part)
                    source.append((i, at))
                    held += len(part)
            flush()
            anchor, content, row, start, size = np.concatenate(found, axis=1)
            order = np.lexsort((start, ids[row], content, anchor))
            anchor, content, row, start, size = (x[order] for x in (anchor, content, row, start, size))
            again = np.zeros(len(row), bool)
            again[1:] = (anchor[1:] == anchor[:-1]) & (content[1:] == content[:-1])
            leader = np.maximum.accumulate(np.where(again, 0, np.arange(len(row))))
            again &= (ids[row] != ids[row[leader]]) | (start != start[leader])  # a repeated row is no repeat
            yield _table("anchor content id start size", *(x[~again] for x in (anchor, content, ids[row], start, size)))
            row, begin, end = _runs(row[again], start[again], (start + size)[again])
            spread = mixed(ids[row].astype(np.uint64)).view(np.int64)
            yield _table("anchor content id start size", spread, [None] * len(row), ids[row], begin, end - begin)

    return documents.mapInArrow(per_batch, PLACES)


def compare_pieces(pieces: DataFrame) -> DataFrame:
    """Repeated stretches (``anchor`` NULL), and the first pieces of anchors with different pieces.

    ``chunk`` numbers groups of such pieces within an anchor. The ends of a
    partition may cut an anchor in two, so pieces there count as open.
    """

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        names = "anchor chunk id start size"
        last = None  # the latest first piece, not yet sent on, and its number within its anchor
        number, joined = 0, True
        for batch in batches:
            known = batch.filter(batch.column(1).is_null())
            if len(known):
                yield _table(names, [None] * len(known), [None] * len(known), *known.columns[2:])
            batch = batch.filter(batch.column(1).is_valid())
            if not len(batch):
                continue
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if last is not None:
                rows = np.concatenate([last[:, None], rows], axis=1)
            new = np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)])
            leader = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            again = ~new & (rows[2:4] != rows[2:4, leader]).any(axis=0)
            repeats = rows[2:, again]
            yield _table(names, [None] * repeats.shape[1], [None] * repeats.shape[1], *repeats)
            firsts = rows[:, new]
            same = firsts[0, 1:] == firsts[0, :-1]
            places = np.arange(firsts.shape[1])
            begin = np.maximum.accumulate(np.where(np.concatenate([[False], ~same]), places, 0))
            numbers = places - begin + np.where(begin == 0, number, 0)
            before = np.concatenate([[joined], same])
            open_ = (before[:-1] | same).nonzero()[0]
            chunks = (part << 32) + numbers[open_] // ANCHOR_PIECES
            yield _table(names, firsts[0, open_], chunks, *firsts[2:, open_])
            last, number, joined = firsts[:, -1], int(numbers[-1]), bool(before[-1])
        if last is not None:
            yield _table(names, [last[0]], [(part << 32) + number // ANCHOR_PIECES], *last[2:, None])

    ordered = pieces.repartitionByRange("anchor", "content").sortWithinPartitions("anchor", "content", "id", "start")
    return ordered.mapInArrow(per_partition, "anchor long, chunk long, id long, start long, size long")


def repeats_in_block(texts: list[bytes], ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compare all strings of ``LENGTH`` bytes in a block of pieces by its suffix array.

    Returns the block's bytes, and for each string its position there, its piece,
    and whether an equal string starts earlier in the corpus.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    order = suffix_array(data, LENGTH)
    order = order[order + LENGTH <= ends[owner[order]]]
    group = np.cumsum(~shares_prefix(data, order, LENGTH))
    piece = owner[order]
    place = starts[piece] + order - (ends - sizes)[piece]
    by_age = np.lexsort((place, ids[piece], group))
    order, piece, place, group = order[by_age], piece[by_age], place[by_age], group[by_age]
    first = np.searchsorted(group, group)
    repeated = (ids[piece] != ids[piece[first]]) | (place != place[first])
    back = np.argsort(order)
    return data, order[back], piece[back], repeated[back]


def compare_blocks(pieces: DataFrame) -> DataFrame:
    """Repeated stretches (``high`` NULL) and, for split anchors, the strings still open with their hash."""

    def per_block(table: pa.Table) -> pa.Table:
        ids, starts, split = (table.column(c).to_numpy() for c in ("id", "start", "split"))
        data, at, piece, repeated = repeats_in_block(table.column("bytes").to_pylist(), ids, starts)
        sizes = np.array([len(x) for x in table.column("bytes").to_pylist()])
        place = starts[piece] + at - (np.cumsum(sizes) - sizes)[piece]
        owner, begin, end = _runs(piece[repeated], place[repeated], place[repeated] + LENGTH)
        names = "high low id start size"
        found = _table(names, [None] * len(owner), [None] * len(owner), ids[owner], begin, end - begin)
        left = ~repeated & split[piece]
        parts = [found]
        if left.any():
            high, low = (_long_hashes(data, at[left], kind) for kind in (0, 1))
            parts.append(_table(names, high, low, ids[piece[left]], place[left], np.full(left.sum(), LENGTH)))
        return pa.Table.from_batches(parts)

    return pieces.groupBy("block").applyInArrow(per_block, "high long, low long, id long, start long, size long")


def _long_hashes(data: np.ndarray, at: np.ndarray, kind: int) -> np.ndarray:
    """Hashes of the strings at sorted positions ``at``, in steps that the tables of powers cover."""
    out = np.zeros(len(at), np.uint64)
    for begin in range(0, len(data), CHUNK):
        a, b = np.searchsorted(at, [begin, begin + CHUNK])
        if a < b:
            own = at[a:b] - begin
            out[a:b] = _Hashes(data[begin : begin + CHUNK + LENGTH], kind).of(own, own + LENGTH)
    return out.view(np.int64)


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """For rows of (``id``, ``bytes``): ``id``, ``start`` and ``size`` of stretches to remove; they may overlap."""
    compared = written(compare_pieces(cut_pieces(documents)), "passage_pieces")
    open_pieces = compared.where("anchor is not null")
    anchor = Window.partitionBy("anchor")
    several = F.min("chunk").over(anchor) < F.max("chunk").over(anchor)
    split = open_pieces.select("anchor", "chunk").distinct().withColumn("split", several).where("split")
    blocks = max(1, int((open_pieces.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES))
    wanted = (
        open_pieces.join(split, ["anchor", "chunk"], "left")
        .select(
            "id",
            F.struct(
                "start",
                "size",
                F.coalesce("split", F.lit(False)).alias("split"),
                F.pmod(F.xxhash64("anchor", "chunk"), F.lit(blocks)).alias("block"),
            ).alias("piece"),
        )
        .groupBy("id")
        .agg(F.collect_list("piece").alias("pieces"))
    )
    cut = F.transform(
        "pieces",
        lambda p: F.struct(p.alias("p"), F.substring("bytes", (p["start"] + 1).cast("int"), p["size"].cast("int")).alias("bytes")),
    )
    texts = documents.join(wanted, "id").select("id", F.explode(cut).alias("cut")).select("id", "cut.p.*", "cut.bytes")
    strings = written(compare_blocks(texts), "passage_strings")
    first = F.min(F.struct("id", "start")).over(Window.partitionBy("high", "low"))
    late = strings.where("high is not null").withColumn("first", first).where("struct(id, start) <> first")
    columns = ("id", "start", "size")
    return (
        compared.where("anchor is null").select(*columns).union(strings.where("high is null").select(*columns)).union(late.select(*columns))
    )


def _without(text: bytes, stretches: list[dict]) -> tuple[bytes, int]:
    """``text`` without the stretches, and the number of runs taken out."""
    pairs = np.array([(x["start"], x["start"] + x["size"]) for x in stretches], np.int64).reshape(-1, 2)
    _, starts, ends = _runs(np.zeros(len(pairs), np.int64), pairs[:, 0], pairs[:, 1])
    kept, at = [], 0
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), len(starts)


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's text as UTF-8 without repeated passages.

    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs taken out),
    ``kept_sha256`` and the remaining bytes as ``kept``. "Earlier" means a smaller
    id, or an earlier start in the same document. Ids are whole numbers and name
    one text each: a row that occurs twice is one document. Rows without an id
    stay whole and are compared with nothing; NULL texts are empty. Other columns
    are not read.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("bytes"))
    named = texts.where("id is not null")
    stretches = repeated_stretches(named).groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("stretches"))

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                text = batch.column(1)[i].as_py() or b""
                kept, spans = _without(text, batch.column(2)[i].as_py() or [])
                rows.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]],
                names=[id_col, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return texts.join(stretches, "id", "left").mapInArrow(
        per_batch, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages of 100 bytes take out of the whole ``documents`` table."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("kept")
