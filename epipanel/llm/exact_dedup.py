"""Exact duplicates: documents whose texts are equal once white space is deleted.

Texts meet in three steps, and each compares the full normalised text beside
its digest, so equality never rests on a hash alone:

1. every task merges the equal texts among its own rows;
2. what is left of a text is merged within a few salted groups, so the copies
   of one text that fill a third of the corpus never land in a single task;
3. the winners of the salts, at most one row per text and salt, are merged into
   one winner per text.

Groups are reduced to a winner and a count, never gathered into a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.sources.storage import written

#: Groups among which the copies of one text are spread before the last merge.
SALTS = 16


def normalised(text: Column) -> Column:
    """``text`` without blanks, tabs and line breaks; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def distinct_texts(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS
) -> DataFrame:
    """One row per distinct normalised text.

    Returns ``text_sha256`` and ``text_xxhash64`` of the normalised text,
    ``keep_id`` (the row with the longest original text, then the smallest id)
    and ``group_size``. An empty table gives no rows; NULL and blank texts are
    all the same empty text.
    """
    text = F.col(text_col)
    rows = documents.select(
        normalised(text).alias("content"),
        F.struct(
            (-F.length(F.coalesce(text, F.lit("")))).alias("shortness"),
            F.col(id_col).alias("id"),
        ).alias("rank"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    salted = rows.groupBy("text_sha256", "content", "salt").agg(
        F.min("rank").alias("rank"), F.count(F.lit(1)).alias("copies")
    )
    merged = salted.groupBy("text_sha256", "content").agg(
        F.min("rank").alias("rank"), F.sum("copies").alias("group_size")
    )
    return merged.select(
        "text_sha256",
        F.xxhash64("content").alias("text_xxhash64"),
        F.col("rank.id").alias("keep_id"),
        "group_size",
    )


def duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS
) -> DataFrame:
    """Every row of ``documents`` with the row that stays of its group.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Other columns are not read. Rows that share an id are rows
    of their own and share its verdict.
    """
    content = normalised(F.col(text_col))
    members = documents.select(
        F.col(id_col).alias("member_id"),
        F.sha2(content, 256).alias("text_sha256"),
        F.xxhash64(content).alias("text_xxhash64"),
    )
    groups = distinct_texts(documents, id_col, text_col, salts)
    return members.join(groups, ["text_sha256", "text_xxhash64"]).select(
        F.col("member_id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("member_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def repeated_ids(documents: DataFrame, id_col: str) -> DataFrame:
    """The ids, as ``__again``, that more than one row has."""
    counts = documents.groupBy(F.col(id_col).alias("__again")).agg(F.count(F.lit(1)).alias("n"))
    return written(counts.where("n > 1").select("__again"), "repeated_ids")


def drop_exact_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = SALTS
) -> DataFrame:
    """The rows of ``documents`` that stay, one of each text, with all their columns.

    A row that occurs again stays once. Ids that name several texts keep those
    for which they were chosen.
    """
    found = distinct_texts(documents, id_col, text_col, salts)
    winners = found.select(F.col("keep_id").alias("__keep_id"), F.col("text_sha256").alias("__digest"))
    chosen = documents[id_col].eqNullSafe(F.col("__keep_id"))
    again = repeated_ids(documents, id_col)
    if again.isEmpty():
        return documents.join(winners, chosen, "left_semi")
    repeated = documents[id_col].eqNullSafe(again["__again"])
    once = documents.join(again, repeated, "left_anti").join(winners, chosen, "left_semi")
    digest = F.sha2(normalised(F.col(text_col)), 256)
    same = Window.partitionBy("__keep_id", "__digest").orderBy(F.length(text_col).desc_nulls_last())
    several = documents.join(again, repeated, "left_semi").join(winners, chosen & (digest == F.col("__digest")))
    return once.union(several.withColumn("__nth", F.row_number().over(same)).where("__nth = 1").select(*documents.columns))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups over the whole ``documents`` table."""
    return duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
