"""Packing: documents cut into pieces that fill training sequences of one length.

1. Documents are tokenised once. Every whole window of a long document is a
   sequence of its own; what remains of each document is shorter than a window.
2. The remainders are counted by length. Shallow combinations of lengths that
   exactly fill a window (pairs, and one, two or three equal pieces beside
   another) are the columns of a non-negative least squares problem, whose
   solution says how often each combination should repeat to use up the counts.
3. The repeats are rounded down to what the counts allow. Each remainder finds
   its place by its rank among the remainders of its length.
4. Residual remainders are laid end to end and cut where a window is full, so
   only the very last sequence of the corpus can need padding.

Only the counts by length, fewer than a window has tokens, reach the driver.
Tasks number their own rows and are set apart by offsets, so a length that a
third of all documents share is never gathered in one place.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.sources.storage import written

#: Tokens of a sequence.
WINDOW = 1024
#: Closes each document.
SEPARATOR = 0
#: Sequences that one document fills are numbered above this, apart from shared ones.
OWN_SEQUENCES = 36

#: How the vocabulary's authors split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space (by Unicode's definition) so long that they are set apart before that split.
LONG = 50_000
LONG_BLANK = re.compile(rf"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG},}}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_tokenizer(vocabulary: str) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """The byte-level BPE of a JSON vocabulary text, and one that takes a text as a single word.

    The first gives the ids that the ``tokenizers`` library gives for the same
    file, several times faster.
    """
    content = json.loads(vocabulary)
    special = {x["content"]: x["id"] for x in content["added_tokens"]}
    letters = _byte_letters()
    ranks = {
        bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special
    }
    return tuple(
        tiktoken.Encoding(f"byte_bpe_{name}", pat_str=split, mergeable_ranks=ranks, special_tokens=special)
        for name, split in (("text", SPLIT), ("word", "(?s:.+)"))
    )


def token_ids(tokenizer: tuple[tiktoken.Encoding, tiktoken.Encoding], text: str) -> np.ndarray:
    """The ids of one text with the closing separator.

    The split looks ahead from every place of a run of white space, which a run
    of a million exhausts. Such a run is a word of its own, but for its last
    character, which belongs to what follows if anything does.
    """
    encoding, word = tokenizer
    ids, at = [], 0
    for run in LONG_BLANK.finditer(text) if len(text) >= LONG else ():
        last = run.end() == len(text) or text.startswith(tuple(encoding.special_tokens_set), run.end())
        end = run.end() if last else run.end() - 1
        ids += [encoding.encode_to_numpy(text[at : run.start()], allowed_special="all"), word.encode_ordinary(text[run.start() : end])]
        at = end
    return np.concatenate([*ids, encoding.encode_to_numpy(text[at:], allowed_special="all"), [SEPARATOR]]).astype("<u4")


def tokenised(documents: DataFrame, vocabulary: str, id_col: str, text_col: str, window: int) -> DataFrame:
    """Each row's token count, checksums of its whole windows, and ids of the remainder.

    ``part`` and ``nth`` number the remainders of one length within a task, and
    ``nth_own`` the whole windows. The caller stores the result, which fixes them.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        part = TaskContext.get().partitionId()
        seen = np.zeros(window, np.int64)
        own = 0
        for batch in batches:
            texts, rows, known = batch.column(1), [], {}
            for i in range(len(texts)):
                text = texts[i].as_py() or ""
                if text not in known:
                    ids = token_ids(tokenizer, text)
                    whole = len(ids) // window
                    checks = [zlib.crc32(ids[k * window : (k + 1) * window]) for k in range(whole)]
                    known[text] = len(ids), checks, ids[whole * window :].tobytes()
                count, checks, rest = known[text]
                length = count % window
                rows.append((part, length, int(seen[length]), own, count, checks, rest))
                seen[length] += 1
                own += len(checks)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)]],
                names=["id", "part", "length", "nth", "nth_own", "doc_tokens", "checks", "rest"],
            )

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(F.col(id_col).alias("id"), F.col(text_col)).mapInArrow(
        per_batch,
        f"id {kind}, part long, length int, nth long, nth_own long, doc_tokens long, checks array<long>, rest binary",
    )


def combinations(window: int) -> list[tuple[int, ...]]:
    """Lengths that fill a window: some equal pieces and one other."""
    found = {
        tuple(sorted([a] * times + [window - times * a]))
        for times in (1, 2, 3)
        for a in range(1, (window - 1) // times + 1)
    }
    return sorted(found, key=lambda x: (len(x), x))


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray, steps: int = 400) -> np.ndarray:
    """The ``x`` >= 0 that brings ``matrix @ x`` closest to ``target``, by accelerated projected gradients."""
    normal, goal = matrix.T @ matrix, matrix.T @ target
    pace = 1 / np.abs(normal).sum(axis=1).max()
    x = ahead = np.zeros(matrix.shape[1])
    for k in range(steps):
        new = np.maximum(0, ahead - pace * (normal @ ahead - goal))
        ahead = new + k / (k + 3) * (new - x)
        x = new
    return x


@dataclass(frozen=True)
class Layout:
    """Where the remainders of each length go, by their rank.

    ``slots[length]`` has, for each place that takes remainders of this length,
    the first rank, the first sequence and the offset; later ranks take later
    sequences. From rank ``placed[length]`` on they lie end to end from token
    ``tail[length]`` of the sequences that start at ``tail_sequence``.
    """

    slots: dict[int, np.ndarray]
    placed: np.ndarray
    tail: np.ndarray
    tail_sequence: int


def plan_layout(counts: np.ndarray, window: int) -> Layout:
    """The layout for ``counts[length]`` remainders of each length below ``window``."""
    shapes = combinations(window)
    uses = np.zeros((window, len(shapes)))
    for k, shape in enumerate(shapes):
        np.add.at(uses[:, k], list(shape), 1)
    wanted = non_negative_least_squares(uses, counts.astype(float))
    left = counts.copy()
    left[0] = 0
    repeats = np.zeros(len(shapes), np.int64)
    for most in (np.floor(wanted + 1e-6).astype(np.int64), np.full(len(shapes), counts.sum())):
        for k, shape in enumerate(shapes):  # first the rounded solution, then what still fits exactly
            times = min([most[k], *(left[a] // shape.count(a) for a in set(shape))])
            repeats[k] += times
            for a in shape:
                left[a] -= times
    slots: dict[int, list[tuple[int, int, int]]] = {}
    placed = np.zeros(window, np.int64)
    sequence = 0
    for k in np.flatnonzero(repeats):
        offset = 0
        for a in shapes[k]:
            slots.setdefault(a, []).append((placed[a], sequence, offset))
            placed[a] += repeats[k]
            offset += a
        sequence += int(repeats[k])
    tail = np.concatenate([[0], np.cumsum(left * np.arange(window))[:-1]])
    return Layout({a: np.array(x) for a, x in slots.items()}, placed, tail, sequence)


def place(layout: Layout, window: int, length: int, rank: int) -> list[tuple[int, int, int, int]]:
    """Start within the remainder, length, sequence and offset of each of its pieces."""
    if rank < layout.placed[length]:
        slots = layout.slots[length]
        first, sequence, offset = slots[np.searchsorted(slots[:, 0], rank, side="right") - 1]
        return [(0, length, int(sequence + rank - first), int(offset))]
    at = int(layout.tail[length] + (rank - layout.placed[length]) * length)
    pieces, start = [], 0
    while start < length:
        sequence, offset = divmod(at + start, window)
        size = min(length - start, window - offset)
        pieces.append((start, size, layout.tail_sequence + sequence, offset))
        start += size
    return pieces


def _pieces(ranked: DataFrame, layout: Layout, id_col: str, window: int) -> DataFrame:
    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            source, rows = [], []
            for i, (part, length, rank, own, count, checks, rest) in enumerate(
                zip(*[column.to_pylist() for column in batch.columns[1:]], strict=True)
            ):
                first = ((part + 1) << OWN_SEQUENCES) + own
                rows += [(k * window, window, check, count, first + k, 0) for k, check in enumerate(checks)]
                for start, size, sequence, offset in place(layout, window, length, rank) if length else []:
                    check = zlib.crc32(rest[4 * start : 4 * (start + size)])
                    rows.append((len(checks) * window + start, size, check, count, sequence, offset))
                source += [i] * (len(rows) - len(source))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int32())), *[pa.array(x, pa.int64()) for x in columns]],
                names=[id_col, *names],
            )

    kind = ranked.schema["id"].dataType.simpleString()
    return ranked.select("id", "part", "length", "rank", "nth_own", "doc_tokens", "checks", "rest").mapInArrow(
        per_batch,
        f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def pack(
    documents: DataFrame, vocabulary: str, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence.

    Returns ``id_col``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens`` (with the separator), ``sequence_id`` and ``offset`` there.
    ``vocabulary`` is the text of a byte-level BPE file. A NULL or empty text is
    a single separator; rows that share an id are packed one by one; an empty
    table gives no rows. Other columns are not read.
    """
    rows = written(tokenised(documents, vocabulary, id_col, text_col, window), "packing_tokens")
    tasks = rows.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    offsets = written(tasks.select("length", "part", "n", before.alias("before")), "packing_offsets")
    counts = np.zeros(window, np.int64)
    for length, n in offsets.groupBy("length").agg(F.sum("n")).collect():  # a row per length below the window
        counts[length] = n
    ranked = rows.join(offsets.drop("n"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    return _pieces(ranked, plan_layout(counts, window), id_col, window)


def read_vocabulary(tokenizer_dir: str | None = None) -> str:
    """The text of ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default the folder in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table in sequences of 1,024 tokens."""
    return pack(spark.read.parquet(f"{tables_dir}/documents.parquet"), read_vocabulary())
