"""Benchmark passages in training documents, by a positional inverted index.

1. Every training word that some benchmark item uses is stored as a posting:
   term, document and position.
2. Each window of an item is looked up by its two rarest terms, counted over all
   postings. Positions are adjusted by the term's place in the item, so the lists
   of one passage meet at the same document and shift.
3. Places where the lists intersect are compared with the document word by word,
   which decides. A window that occurs marks all its words as hit.

The same index answers proximity searches: items of which some stretch has its
rarest terms close together in a document, in any order.

Everything is DataFrame functions and joins. The small benchmark side is stored
first, so Spark knows its size and broadcasts it only below its own threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.sources.storage import written

#: Consecutive item words that make a match.
WINDOW = 10
#: Rarest terms of a window whose lists are intersected.
LOOKUPS = 2
#: Rarest terms of a stretch, and the words within which they count as close; no stretch is longer.
NEAR_TERMS, NEAR_SPAN = 4, 30

_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all other letters as they are."""
    ascii_only = F.octet_length(word) == F.length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def _items(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row per item that has words: ``item``, ``item_id`` and its ``words``."""
    words = F.transform(F.filter(F.split(text_col, _BETWEEN), lambda w: w != ""), lower_ascii)
    return benchmark.select(
        F.monotonically_increasing_id().alias("item"),
        F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item_id"),
        words.alias("words"),
    ).where(F.size("words") > 0)


def postings(documents: DataFrame, terms: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``term``, ``id`` and ``position`` of each document word whose hash is in ``terms``."""
    words = documents.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, _BETWEEN)).alias("position", "word"))
    found = words.where("word <> ''").select(F.xxhash64(lower_ascii(F.col("word"))).alias("term"), "id", "position")
    return found.join(terms, "term")


def _ranked_terms(items: DataFrame, index: DataFrame) -> DataFrame:
    """Per item, its places in order: ``offset``, ``term`` and ``n`` (postings of the term)."""
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    places = items.select("item", F.posexplode("words").alias("offset", "word"))
    return places.withColumn("term", F.xxhash64("word")).join(counts, "term", "left").na.fill(0, ["n"])


def _lookups(ranked: DataFrame, window: int) -> DataFrame:
    """The places of each item that are among the rarest of one of its windows."""
    places = ranked.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("offset", "n", "term"))).alias("places"))
    last = F.greatest(F.size("places") - window, F.lit(0)) + 1

    def rarest(start: Column) -> Column:
        by_count = F.transform(F.slice("places", start, window), lambda p: F.struct(p["n"], p["offset"], p["term"]))
        return F.slice(F.array_sort(by_count), 1, LOOKUPS)

    chosen = F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), last), rarest)))
    return places.select("item", F.size("places").alias("size"), F.explode(chosen).alias("place")).select(
        "item", "size", "place.offset", "place.term"
    )


def phrase_matches(
    documents: DataFrame, items: DataFrame, index: DataFrame, ranked: DataFrame, window: int, id_col: str, text_col: str
) -> DataFrame:
    """``id``, ``item_id`` and the ``positions`` of document words inside an item's windows."""
    lookups = written(_lookups(ranked, window), "benchmark_lookups")
    shifts = (
        index.join(lookups, "term")
        .groupBy("id", "item", "size", (F.col("position") - F.col("offset")).alias("shift"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= F.least(F.lit(LOOKUPS), "size"))
    )
    places = shifts.groupBy("id").agg(F.collect_list(F.struct("item", "size", "shift")).alias("places"))
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # explode(array(...)) keeps the split from being repeated for each place
    split_once = texts.join(places, "id").select("id", "places", F.explode(F.array(F.split("text", _BETWEEN))).alias("words"))

    def passage(p: Column) -> Column:
        skipped = F.greatest(-p["shift"], F.lit(0))
        first = F.greatest(p["shift"], F.lit(0))
        return F.struct(
            p["item"].alias("item"),
            first.alias("first"),
            skipped.alias("skipped"),
            F.slice("words", first + 1, p["size"] - skipped).alias("found"),
        )

    rows = split_once.select("id", F.explode(F.transform("places", passage)).alias("p")).select("id", "p.*")
    wanted = F.expr("slice(words, skipped + 1, size(found))")
    same = F.zip_with("found", wanted, lambda a, b: F.when(lower_ascii(a) == b, "1").otherwise("0"))
    compared = rows.join(items, "item").select(
        "id", "item_id", "first", F.least(F.size("words"), F.lit(window)).alias("m"), F.array_join(same, "").alias("same")
    )
    starts = F.expr("filter(sequence(1, length(same) - m + 1), i -> substr(same, i, m) = repeat('1', m))")
    hits = compared.where("length(same) >= m").withColumn("starts", starts).where("size(starts) > 0")
    covered = F.expr("array_distinct(flatten(transform(starts, i -> sequence(first + i - 1, first + i + m - 2))))")
    return hits.select("id", "item_id", covered.alias("positions"))


def proximity_matches(items: DataFrame, index: DataFrame, ranked: DataFrame, span: int = NEAR_SPAN) -> DataFrame:
    """``id`` and ``item_id`` where the rarest terms of a stretch of the item all stand within ``span`` words.

    An item is cut into even stretches of at most ``span`` words. Terms that no
    document has are left out. If that leaves fewer than ``NEAR_TERMS``, they must
    be most of the stretch's terms, or a few common words would match anywhere.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("item"))
    stretch = F.floor(F.col("offset") * F.ceil(size / span) / size)
    distinct = ranked.withColumn("stretch", stretch).groupBy("item", "stretch", "term").agg(F.first("n").alias("n"))
    whole = Window.partitionBy("item", "stretch")
    keys = distinct.withColumns(
        {"rank": F.row_number().over(whole.orderBy(F.col("n") == 0, "n", "term")), "known": F.count_if(F.col("n") > 0).over(whole), "terms": F.count(F.lit(1)).over(whole)}
    )
    keys = keys.where((F.col("n") > 0) & (F.col("rank") <= NEAR_TERMS) & ((F.col("known") >= NEAR_TERMS) | (2 * F.col("known") > F.col("terms"))))
    keys = written(keys.select("item", "stretch", "term", F.least("known", F.lit(NEAR_TERMS)).alias("wanted")), "benchmark_near_terms")
    ahead = Window.partitionBy("id", "item", "stretch").orderBy("position").rangeBetween(0, span - 1)
    close = index.join(keys, "term").withColumn("met", F.size(F.collect_set("term").over(ahead)))
    return close.where("met = wanted").select("id", "item").distinct().join(items.select("item", "item_id"), "item")


def contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and in which items.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``window``
    words matches as a whole. Returns ``id_col``, ``n_words``, ``n_hit``,
    ``n_items``, ``items_sha256`` (of the sorted ids, joined by commas),
    ``contaminated`` and ``n_near`` (items with a stretch whose rarest terms stand
    close together). NULL texts have no words; documents without an id are counted but
    not searched, and rows that share an id share one verdict. Items without an
    id count under an empty one. Other columns are not read.
    """
    items = written(_items(benchmark, "item_id", "text"), "benchmark_items")
    terms = written(
        items.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term")).distinct(), "benchmark_terms"
    )
    index = written(postings(documents, terms, id_col, text_col), "postings")
    ranked = written(_ranked_terms(items, index), "benchmark_ranks")
    exact = phrase_matches(documents, items, index, ranked, window, id_col, text_col)
    hits = exact.groupBy("id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("items"),
    )
    near = proximity_matches(items, index, ranked).groupBy("id").agg(F.count_distinct("item_id").alias("n_near"))
    words = F.filter(F.split(text_col, _BETWEEN), lambda w: w != "")
    counted = documents.select(F.col(id_col), F.greatest(F.size(words), F.lit(0)).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        counted.join(hits.withColumnRenamed("id", id_col), id_col, "left")
        .join(near.withColumnRenamed("id", id_col), id_col, "left")
        .select(
            id_col,
            "n_words",
            n_hit.alias("n_hit"),
            F.greatest(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``documents`` without any benchmark passage, with all their columns."""
    found = contamination(documents, benchmark, window, id_col)
    bad = found.where("contaminated").select(F.col(id_col).alias("__bad_id")).distinct()
    return documents.join(bad, documents[id_col] == bad["__bad_id"], "left_anti")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of the whole ``benchmark`` table in the whole ``documents`` table."""
    return contamination(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
