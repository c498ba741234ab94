"""URL verdicts from host rules, and from path templates learned per host.

Rules name a host, with its subdomains, and a start of the path; the longest rule
that fits decides. Pages that a rule decides are the labelled examples for the
rest:

1. The paths of each host form a tree. Going down level by level, a segment that
   holds a fair share of its branch, or many pages, stays as it is; all others
   vary, like ids and titles, and become one wildcard.
2. Templates of one host that differ only in fixed segments are siblings. Those
   whose shares of blocked pages agree statistically with all siblings together
   are merged, which gives small branches more examples.
3. A template is rejected when its smoothed share of blocked examples is high.
   All examples under one value of its first wildcard count as one, so a single
   section says little about the others. Without examples a template is allowed.

All work is done by DataFrame functions. A level needs counts per branch and
segment, which tasks add up before the shuffle, so one host may hold most pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.sources.storage import written

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
#: A fixed segment holds this part of its branch's pages, or this many pages.
FIXED_SHARE, FIXED_PAGES = 0.05, 50
#: Standard deviations by which a merged branch may differ from its siblings.
SIMILAR = 2.0
#: Undecided examples added to each template, and the blocked share that rejects it.
SMOOTHING, REJECTED = 4.0, 0.7


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both are empty without a ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct with ``rule`` and ``verdict``, or NULL."""
    fitting = []
    for verdict, rule in rules:
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def path_templates(pages: DataFrame) -> DataFrame:
    """``pages`` (``host``, ``path`` and others) with the ``template`` of each path.

    ``varying`` is the path up to the template's first wildcard, or NULL without one.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = pages.withColumns({"segments": segments, "template": F.lit(""), "varying": F.lit(None).cast("string")})
    ended, level = [], 0
    while True:
        rows = written(rows.withColumn("segment", F.get("segments", F.lit(level))), "url_levels")
        ended.append(rows.where("segment is null").drop("segment", "segments"))
        rows = rows.where("segment is not null")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, ended)
        # a branch with a single path has nothing to tell apart further down, so it ends here
        single = F.min(F.xxhash64("path")) == F.max(F.xxhash64("path"))
        branches = rows.groupBy("host", "template").agg(F.count(F.lit(1)).alias("pages"), single.alias("single"))
        counts = rows.groupBy("host", "template", "segment").agg(F.count(F.lit(1)).alias("n"))
        enough = F.greatest(F.lit(2), F.least(FIXED_SHARE * F.col("pages"), F.lit(FIXED_PAGES)))
        known = counts.join(branches, ["host", "template"]).withColumn("fixed", F.col("n") >= enough).where("fixed or single")
        rows = rows.join(known.select("host", "template", "segment", "fixed", "single"), ["host", "template", "segment"], "left")
        fixed, single = F.coalesce("fixed", F.lit(False)), F.coalesce("single", F.lit(False))
        taken = F.slice("segments", level + 1, F.when(single, F.size("segments")).otherwise(1))
        step = F.array_join(F.transform(taken, lambda s: F.when(fixed, F.concat(F.lit("/"), s)).otherwise("/*")), "")
        rows = rows.withColumns(
            {
                "template": F.concat("template", step),
                "varying": F.coalesce("varying", F.when(~fixed, F.concat("template", F.lit("/"), "segment"))),
                "segments": F.when(~single, F.col("segments")).otherwise(F.array().cast("array<string>")),
            }
        ).drop("segment", "fixed", "single")
        level += 1


def template_verdicts(labelled: DataFrame) -> DataFrame:
    """``host``, ``template`` and ``rejected`` from rows with ``varying`` and ``blocked`` (1, 0, or NULL if unknown)."""
    known = labelled.withColumn("shape", F.regexp_replace("template", "[^/]+", "*"))
    rows = known.groupBy("host", "shape", "template", "varying").agg(F.count("blocked").alias("pages"), F.sum("blocked").alias("blocked"))
    rows = written(rows, "url_examples")

    def examples(*keys: str) -> DataFrame:
        """How many examples there are per ``keys``, and how many of them are blocked."""
        sums = rows.groupBy(*keys, "varying").agg(F.sum("pages").alias("pages"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"))
        n = F.when(F.col("varying").isNull(), F.col("pages")).otherwise(F.least("pages", F.lit(1)))
        bad = F.when(F.col("pages") > 0, n * F.col("blocked") / F.col("pages")).otherwise(0.0)
        return sums.groupBy(*keys).agg(F.sum(n).alias("n"), F.sum(bad).alias("bad"))

    counts = examples("host", "shape", "template")
    siblings = examples("host", "shape").withColumnsRenamed({"n": "all_n", "bad": "all_bad"})
    pooled = counts.join(siblings, ["host", "shape"])
    share = (F.col("all_bad") + 1) / (F.col("all_n") + 2)
    distance = F.abs(F.col("bad") - F.col("n") * share) / F.sqrt(F.greatest(F.col("n"), F.lit(1)) * share * (1 - share))
    merged = (F.col("n") > 0) & (distance <= SIMILAR)
    n, bad = F.when(merged, F.col("all_n")).otherwise(F.col("n")), F.when(merged, F.col("all_bad")).otherwise(F.col("bad"))
    return pooled.select("host", "template", ((bad + SMOOTHING / 2) / (n + SMOOTHING) >= REJECTED).alias("rejected"))


def judge_urls(pages: DataFrame, rules=RULES, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``template`` of each row.

    ``rules`` are pairs of a verdict and ``host/path``. A NULL url, or one
    without ``://``, has an empty host and path. Rows that share an id are judged
    one by one; an empty table gives no rows. Other columns are not read.
    """
    host, path = url_parts(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules))
    blocked = F.when(F.col("ruled").isNotNull(), (F.col("ruled.verdict") == "block").cast("int"))
    rows = written(path_templates(ruled.withColumn("blocked", blocked)), "url_templates")
    learned = F.when(F.col("rejected"), "block").otherwise("allow")
    return rows.join(template_verdicts(rows), ["host", "template"], "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", learned).alias("verdict"),
        "template",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the urls of the whole ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
