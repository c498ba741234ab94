"""Near duplicates: documents that share most of their word shingles.

1. Every document gets the minima of many universal hash functions over its
   shingles. Runs of minima form bands, and documents that agree on a whole
   band share a bucket.
2. Documents with equal shingle sets are represented by the smallest id, so
   thousands of copies cost no more than one.
3. Candidates are verified by a long signature, one bit of each of 1,024
   minima, and then by their full shingle sets, which alone decide.
4. Links become groups by alternating large-star and small-star steps.

A bucket can hold a large family, so its pairs are never enumerated. First every
document is compared with a few documents drawn from its buckets, which joins
most of a family of edited copies into one group. A bucket that still holds
several groups may be a family of another kind: pages that share much of their
text but too little to be linked. Documents that differ in all of their rarest
shingles can't be similar enough, and what such pages have in common isn't among
these. So only documents with a rare shingle that occurs in several groups go on.
Their pairs from two groups are verified, the likely ones first. What these join
need not be compared again, and no link that would join two groups is lost.

Each of these passes is a chain of shuffles, which cost time and memory for
planning and scheduling however few rows they move. So all partners are drawn
in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm.components import connected_components
from epipanel.llm.exact_dedup import repeated_ids
from epipanel.llm.shingles import mixed, shingle_set
from epipanel.sources.storage import written

#: Two sets with similarity 0.85 miss all bands once in about 1.3 million pairs.
BANDS, ROWS = 24, 5
SIGNATURE_BITS = 1024
#: Standard deviations that a signature may fall below the wanted similarity.
DEVIATIONS = 4.5
#: How often large buckets are dealt into parts, and documents drawn from each part.
ROUNDS, DRAWS = 3, 3
#: Rows of one bucket or shingle that are joined in one place; more are split.
TOGETHER = 256
#: Groups among which the documents that hold one shingle are spread to meet its count.
SALTS = 8

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**63, SIGNATURE_BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 2**63, SIGNATURE_BITS, dtype=np.uint64)
_MASKS = _RANDOM.integers(0, 2**62, (ROUNDS, DRAWS)).tolist()


def minima(shingles: np.ndarray, functions: int) -> np.ndarray:
    """The smallest value of each of the first hash functions over a set of shingles."""
    low = np.full(functions, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 512):
        block = np.multiply.outer(_FACTORS[:functions], shingles[start : start + 512])
        block += _SHIFTS[:functions, None]
        np.minimum(low, block.min(axis=1), out=low)
    return low >> np.uint64(32)


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in minima(shingles, BANDS * ROWS).reshape(BANDS, ROWS).T:
        keys = mixed(keys + column)
    return keys.view(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    column = batch.column(1)
    return (column[i].as_py() or b"" for i in range(len(column)))


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """For rows of (``id``, ``text``): set size, set fingerprint and band keys."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, bands = [], [], []
            for text in _texts(batch):
                found = shingle_set(text, words)
                sizes.append(len(found))
                prints.append([int(x.sum().view(np.int64)) for x in (found, mixed(found))])
                bands.append(_band_keys(found) if len(found) else None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, longs), pa.array(bands, longs)],
                names=["id", "n_shingles", "fingerprint", "bands"],
            )

    return documents.mapInArrow(
        per_batch, "id long, n_shingles long, fingerprint array<long>, bands array<long>"
    )


def full_sets(documents: DataFrame, words: int) -> DataFrame:
    """For rows of (``id``, ``text``): the whole shingle set and the bits of the signature."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in _texts(batch)]
            bits = [np.packbits((minima(x, SIGNATURE_BITS) & np.uint64(1)).astype(bool)).view(np.int64) for x in sets]
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x.view(np.int64) for x in sets], longs), pa.array(bits, longs)],
                names=["id", "shingles", "bits"],
            )

    return documents.mapInArrow(per_batch, "id long, shingles array<long>, bits array<long>")


def _parts(n: str) -> Column:
    """Into how many parts ``n`` rows with one key are split."""
    return F.ceil(F.col(n) / TOGETHER).cast("int")


def _part(n: str, *seed: str) -> Column:
    """The part of the row with this ``id``, another one for each value of the ``seed`` columns."""
    return F.pmod(F.xxhash64("id", *seed), _parts(n)).cast("int")


def _every_part(n: str) -> Column:
    return F.explode(F.sequence(F.lit(0), _parts(n) - 1))


def _drawn_pairs(members: DataFrame) -> DataFrame:
    """Each document with a few other documents of its buckets.

    Large buckets are split anew for each deal, so that no document is everyone's partner.
    """
    dealt = members.select("bucket", "id", "n", F.explode(F.sequence(F.lit(0), F.lit(ROUNDS - 1))).alias("deal"))
    dealt = dealt.select("bucket", "id", "deal", _part("n", "deal").alias("part"))
    masks = [F.array(*[F.lit(deal[i]) for deal in _MASKS])[F.col("deal")] for i in range(DRAWS)]
    draws = [F.min(F.col("id").bitwiseXOR(mask)).alias(f"draw{i}") for i, mask in enumerate(masks)]
    drawn = dealt.groupBy("bucket", "deal", "part").agg(*draws)
    best = [
        F.min(F.when(F.col("deal") == deal, F.col(f"draw{i}"))).bitwiseXOR(F.lit(mask))
        for deal, of_deal in enumerate(_MASKS)
        for i, mask in enumerate(of_deal)
    ]
    partners = dealt.join(drawn, ["bucket", "deal", "part"]).groupBy("id").agg(F.array_distinct(F.array(*best)).alias("partners"))
    return partners.select(F.col("id").alias("a"), F.explode("partners").alias("b")).where("a <> b")


def _in_several_groups(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs in more than one ``group``, with the ``largest`` of these.

    ``n`` is how many rows have the key.
    """
    sizes = rows.groupBy(key, "n", "group").agg(F.count(F.lit(1)).alias("members"))
    several = (
        sizes.groupBy(key, "n")
        .agg(F.max(F.struct("members", "group")).alias("top"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
        .select(key, F.col("top.group").alias("largest"), _every_part("n").alias("part"))
    )
    return rows.withColumn("part", _part("n")).join(several, [key, "part"])


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles of each document by which all similar ones can be found, with how many documents have them.

    A similar document has at least ``percent`` % of the shingles. So it has one
    of the rarest of them, if these are one more than it may lack. Shingles that
    no other document has are the rarest, and aren't returned.
    """
    held = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    salted = held.withColumn("salt", F.pmod("id", F.lit(SALTS)).cast("int")).join(
        common.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), ["shingle", "salt"]
    )
    document = Window.partitionBy("id")
    own = F.col("size") - F.count(F.lit(1)).over(document)
    may_lack = F.floor(F.col("size") * (100 - percent) / 100)
    nth = F.row_number().over(document.orderBy("n", "shingle"))
    return salted.select("id", "shingle", "n", (nth + own <= may_lack + 1).alias("rare")).where("rare").drop("rare")


def _crossing_pairs(
    members: DataFrame, groups: DataFrame, rare: DataFrame, cards: DataFrame, percent: int, slack: float
) -> DataFrame:
    """All pairs of a bucket that lie in two groups and may be similar enough.

    Both have a rare shingle that occurs in several groups, and their signatures
    agree. ``slack`` is by how many standard deviations these may fall below the
    wanted similarity.

    One side of the join leaves out each bucket's largest group, so the members
    of a family that has already come together are not paired with each other.
    """
    likely = _in_several_groups(rare.join(groups, "id"), "shingle").select("id").distinct()
    every = _in_several_groups(members.join(likely, "id").join(groups, "id"), "bucket").join(cards, "id")
    few = every.where("group <> largest").drop("part").withColumn("part", _every_part("n"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        columns = ("id", "group", "size", "bands", "bits")
        return rows.select("bucket", "part", "band", "largest", *[F.col(c).alias(f"{c}_{name}") for c in columns])

    share = (1 + percent / 100) / 2  # of equal bits, as other minima agree on every second bit
    most = SIGNATURE_BITS * (1 - share) + slack * (SIGNATURE_BITS * share * (1 - share)) ** 0.5
    unequal = F.aggregate(
        F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x
    )
    met_before = F.expr("arrays_overlap(slice(bands_a, 1, band), slice(bands_b, 1, band))")
    wanted = (
        F.expr("group_a <> group_b and (group_b = largest or id_a < id_b)")
        & F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)")
        & ~met_before
        & (unequal <= most)
    )
    pairs = side(few, "a").join(side(every, "b").drop("band", "largest"), ["bucket", "part"])
    return pairs.where(wanted).selectExpr("id_a as a", "id_b as b", "group_a", "group_b")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .where(100 * both >= percent * (F.size("shingles_a") + F.size("shingles_b") - both))
        .drop("shingles_a", "shingles_b")
    )


def _placed(groups: DataFrame, components: DataFrame) -> DataFrame:
    """``groups`` with the component of each group, where it has one, in place of the group."""
    joined = groups.join(components.toDF("group", "component"), "group", "left")
    return written(joined.select("id", F.coalesce("component", "group").alias("group")), "near_groups")


def near_duplicate_groups(
    documents: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each row's ``n_shingles``, ``component_id`` (smallest id of its group) and ``kept``.

    Documents are linked when their sets of ``words``-word shingles overlap by
    at least ``percent`` % of their union, and groups are the connected
    components of these links. NULL and wordless texts have no shingles and are
    linked with nothing; a NULL id is a group of its own. Rows that share an id
    are one document to the links. Ids are whole numbers; other columns are not
    read.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    known = written(sketches(texts, words), "near_sketches")
    filled = known.where("n_shingles > 0 and id is not null")
    leaders = filled.groupBy("n_shingles", "fingerprint", "bands").agg(F.min("id").alias("id"))
    banded = leaders.select("id", F.posexplode("bands").alias("band", "bucket"))
    crowded = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = written(banded.join(crowded, "bucket"), "near_buckets")
    candidates = members.select("id").distinct()
    sets = written(full_sets(texts.join(candidates, "id", "left_semi"), words), "near_sets")

    families = connected_components(_confirmed(_drawn_pairs(members), sets, percent).select("a", "b"))
    groups = _placed(candidates.withColumn("group", F.col("id")), families)

    crowded = _in_several_groups(members.join(groups, "id"), "bucket").select("id").distinct()
    rare = written(_rarest_shingles(sets.join(crowded, "id", "left_semi"), percent), "near_rare_shingles")
    cards = sets.select("id", F.size("shingles").alias("size"), "bits").join(known.select("id", "bands"), "id")
    for slack in (0.0, DEVIATIONS):
        links = _confirmed(_crossing_pairs(members, groups, rare, cards, percent, slack), sets, percent)
        joined = connected_components(links.select("group_a", "group_b"))
        groups = _placed(groups, joined)

    placed = leaders.join(groups, "id", "left").select("n_shingles", "fingerprint", F.coalesce("group", "id").alias("group"))
    component = F.coalesce("group", "id")
    return known.join(placed, ["n_shingles", "fingerprint"], "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``documents`` that stay, one of each group, with all their columns.

    Of rows that share an id, the one with the longest text stays; rows without
    an id all stay.
    """
    found = near_duplicate_groups(documents, words, percent, id_col, text_col)
    dropped = found.where(~F.col("kept")).select(F.col(id_col).alias("__dropped_id"))
    kept = documents.join(dropped, documents[id_col] == dropped["__dropped_id"], "left_anti")
    again = repeated_ids(documents, id_col)
    if again.isEmpty():
        return kept
    repeated = kept[id_col] == again["__again"]
    longest = Window.partitionBy(id_col).orderBy(F.length(text_col).desc_nulls_last(), text_col)
    firsts = kept.join(again, repeated, "left_semi").withColumn("__nth", F.row_number().over(longest)).where("__nth = 1")
    return kept.join(again, repeated, "left_anti").union(firsts.drop("__nth"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups over the whole ``documents`` table by three-word shingles at 85 % overlap."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=85)
