"""Spelling variants: rare words grouped under a far commoner word one letter away.

Words one edit apart are found without comparing all pairs, by pivotal grams:

1. Bigrams are ranked by how many words hold them. A word's prefix is its three
   rarest bigrams and whatever ties with the last of them.
2. Two bigrams of the prefix that don't overlap, the rarest such pair, are the
   word's pivots, chosen by dynamic programming. One edit leaves at least one of
   them whole: the first if it comes after it, else the second.
3. Of two words one edit apart, the one whose prefix ends at the rarer bigram has
   that pivot in the other's prefix. Its place, from the start for the first pivot
   and from the end for the second, and all letters up to there are the same in
   both. They make one join key with the length, which changes by one at most.
4. Candidates are verified, first by the letters they hold, then by their edit
   distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epipanel.sources.storage import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A letter of a word. Once A-Z are lower-cased there are 90, so at most 8,100 bigrams.
LETTER = r"[A-Za-zÀ-ÿ]"
#: Fewest letters and occurrences of a word that takes part.
LENGTH, OCCURRENCES = 6, 5
#: A form is at least so many times as common as its variant.
COMMONER = 5
#: Rarest bigrams of a prefix, and pivots among them, for words one edit apart.
PREFIX, PIVOTS = 3, 2


def word_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``id`` and every ``word`` of at least ``LENGTH`` letters in its text, repeats included.

    Words are whole runs of letters with A-Z lower-cased. NULL texts have none.
    """
    runs = F.regexp_extract_all(text_col, F.lit(f"{LETTER}{{{LENGTH},}}"), F.lit(0))
    run = F.col("run")
    lower = F.when(run.rlike("[A-Z]"), F.translate(run, UPPER, LOWER)).otherwise(run)
    return documents.select(F.col(id_col).alias("id"), F.explode(runs).alias("run")).select("id", lower.alias("word"))


def word_counts(occurrences: DataFrame) -> DataFrame:
    """``word`` and ``n`` of the long and common enough words, for a row per occurrence."""
    words = occurrences.where(F.length("word") >= LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return words.where(F.col("n") >= OCCURRENCES)


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, ...]:
    """Places, in order, of the ``PIVOTS`` bigrams with the smallest ranks in all that don't overlap.

    ``prefix`` has the place and rank of each bigram, in order of place.
    """
    # choices[i][k]: the best k bigrams among the first i, as their sum and places.
    choices: list[list[tuple[float, tuple[int, ...]]]] = [[(0, ())] + [(float("inf"), ())] * PIVOTS]
    for i, (at, rank) in enumerate(prefix):
        before = next((j for j in range(i, 0, -1) if prefix[j - 1][0] < at - 1), 0)
        taken = [(cost + rank, (*places, at)) for cost, places in choices[before]]
        choices.append([(0, ()), *(min(choices[i][k], taken[k - 1]) for k in range(1, PIVOTS + 1))])
    return choices[-1][PIVOTS][1]


def _prefixes(words: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """A row per bigram of each word's prefix, with its ``place`` and which pivot it is, from 0, or NULL.

    ``last`` is the rank at which the prefix ends, and ``held`` has a bit for each letter in the word.
    """
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        for batch in batches:
            source, rows = [], []
            for i, word in enumerate(batch.column(0).to_pylist()):
                own = [ranks[word[at : at + 2]] for at in range(len(word) - 1)]
                last = sorted(own)[PREFIX - 1]
                prefix = [(at, rank) for at, rank in enumerate(own) if rank <= last]
                chosen = {at: k for k, at in enumerate(pivots(prefix))}
                held = sum({1 << ord(letter) % 63 for letter in word})
                rows += [(last, held, at, chosen.get(at)) for at, _ in prefix]
                source += [i] * len(prefix)
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [*batch.take(pa.array(source, pa.int32())).columns, *[pa.array(x, pa.int64()) for x in columns]],
                names=["word", "n", "last", "held", "place", "pivot"],
            )

    return words.mapInArrow(per_batch, "word string, n long, last long, held long, place long, pivot long")


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, in both directions: ``word``, ``n``, ``near`` and ``near_n``."""
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    counts = grams.groupBy("gram").count().orderBy("count", "gram").collect()  # bounded by the alphabet
    prefixes = written(_prefixes(words, {gram: rank for rank, (gram, _) in enumerate(counts)}), "word_prefixes")
    sides = "inline(array(struct(0 as side, left(word, place + 2) as letters), struct(1 as side, substr(word, place + 1) as letters)))"
    keyed = prefixes.select("word", "n", "last", "held", "pivot", F.length("word").alias("length"), F.expr(sides))
    lengths = F.explode(F.expr("sequence(length - 1, length + 1)"))
    probes = keyed.where("pivot = side").select("word", "n", "last", "held", "side", "letters", lengths.alias("length"))
    others = keyed.selectExpr("word as near", "n as near_n", "last as near_last", "held as near_held", "side", "letters", "length")
    likely = F.expr("last <= near_last and bit_count(held ^ near_held) <= 2")
    found = probes.join(others, ["side", "letters", "length"]).where(likely & (F.levenshtein("word", "near", 1) == 1))
    both_ways = "inline(array(struct(word, n, near, near_n), struct(near as word, near_n as n, word as near, n as near_n)))"
    return found.select(F.expr(both_ways)).distinct()


def _roots(variants: DataFrame) -> DataFrame:
    """``word`` and the ``root`` at the end of its chain of forms, each step skipping twice as far."""
    roots = written(variants.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        further = written(further, "word_roots")
        roots = further.drop("next")
        if further.where("next is not null").isEmpty():
            return roots


def spelling_groups(words: DataFrame) -> DataFrame:
    """Each word's ``form``, the far commoner word that it is a variant of, and the ``root`` of its group.

    ``words`` has distinct words (``word``) of at least ``LENGTH`` letters and
    their counts (``n``). The form is the commonest word one inserted, deleted or
    replaced letter away (of equals, the first in code-point order), if it is at
    least ``COMMONER`` times as common; else NULL. Forms can have forms: the root
    is the last, or the word itself. ``n_near`` counts all words one letter away.
    No words give no rows.
    """
    words = written(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    common = -F.col("best.less") >= COMMONER * F.col("n")
    near = written(
        best.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")),
        "near_words",
    )
    roots = _roots(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"
    )


def document_spellings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spelling groups of all words in the texts of ``documents``.

    Texts are read whole. Rows that share an id count one by one; an empty table
    gives no rows. Other columns are not read.
    """
    return spelling_groups(word_counts(word_runs(documents, id_col, text_col)))
