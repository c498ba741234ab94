"""Secrets in texts: known forms, and strings too random to be written text.

Three known forms are found by pattern: values assigned to a telling name,
access key ids, and long runs of hex digits. Beside them, every long run of
letters, digits and the signs of base64 goes through a battery of tests for its
encoding: chi-squared uniformity of the alphabet, runs of letters and digits,
and serial correlation of neighbouring characters. Each test says how unlikely
written text or an identifier of the same length would look that random, and
Fisher's method joins the three.

What counts as random is decided over the whole corpus: tests are grouped by
length, and in each group the false-discovery rate is held by the
Benjamini-Hochberg rule. Its step needs only counts by length and magnitude of
the p-value, a table of fixed size.

All work is done by DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epipanel.llm.spans import located, matches
from epipanel.sources.storage import written

KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Characters that an assigned value needs.
VALUE_LENGTH = 8
#: Share of findings by randomness that may be written text.
FALSE_DISCOVERIES = 0.01
#: Written text and identifiers: chance that two characters are equal, that a run of
#: one class of characters ends, and correlation of neighbours where classes mix.
TEXT_EQUAL, TEXT_BREAKS, TEXT_CORRELATION = 0.065, 0.3, 0.3
#: p-values are counted by tenths of their magnitude, down to this one.
BINS, LEAST = 10, 30


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about four digits."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * F.pow(z, F.lit(3))))


def randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` (column ``found``) with ``p``: how likely written text looks that random."""
    found = F.col("found")
    n = F.length(found)
    alphabet = (
        F.when(found.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16).when(found.rlike("^[A-Z2-7]+=*$"), 32).when(found.rlike("^([a-z]+|[A-Z]+)$"), 26)
    ).otherwise(64)
    letters = tokens.withColumns({"n": n, "m": alphabet, "codes": F.transform(F.split(found, ""), lambda c: F.ascii(c))})
    distinct = F.array_distinct("codes")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    counted = letters.withColumns(
        {
            "squares": total(
                F.transform(distinct, lambda c: F.pow(F.col("n") - F.length(F.replace(found, F.char(c), F.lit(""))), F.lit(2)))
            ),
            "mean": total(F.transform("codes", lambda c: c.cast("double"))) / F.col("n"),
            "breaks": F.regexp_count("found", F.lit("[A-Z]+|[a-z]+|[0-9]+|[^A-Za-z0-9]+")) - 1,
        }
    ).withColumn("off", F.expr("transform(codes, c -> c - mean)"))
    neighbours = F.zip_with(F.expr("slice(off, 1, n - 1)"), F.expr("slice(off, 2, n - 1)"), lambda a, b: a * b)
    spread = F.greatest(total(F.transform("off", lambda x: x * x)), F.lit(1e-9))
    n, m = F.col("n"), F.col("m")
    chi_squared = m / n * F.col("squares") - n
    as_text = (m - 1) + (n - 1) * (m * TEXT_EQUAL - 1)
    uniform = (as_text - chi_squared) / (m / n * F.sqrt(2 * n * (n - 1) * TEXT_EQUAL))
    runs = (F.col("breaks") - (n - 1) * TEXT_BREAKS) / F.sqrt((n - 1) * TEXT_BREAKS * (1 - TEXT_BREAKS))
    serial = (F.when(F.col("breaks") > 0, TEXT_CORRELATION).otherwise(0.0) - total(neighbours) / spread) * F.sqrt(n)
    logs = sum(F.log(F.greatest(_upper_tail(z), F.lit(1e-15))) for z in (uniform, runs, serial))
    joined = counted.withColumn("logs", logs)
    fisher = F.exp("logs") * (1 - F.col("logs") + F.pow("logs", F.lit(2)) / 2)
    return joined.select(*tokens.columns, F.greatest(F.least(fisher, F.lit(1.0)), F.lit(10.0**-LEAST)).alias("p"))


def accepted_bins(tested: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Per length group (``octave``), the lowest ``magnitude`` of p at which findings are accepted."""
    counts = tested.groupBy("octave", "magnitude").agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("octave")
    smaller = group.orderBy(F.desc("magnitude"))
    ranked = counts.withColumns({"rank": F.sum("n").over(smaller), "tests": F.sum("n").over(group)})
    passed = F.pow(F.lit(10.0), -F.col("magnitude") / BINS) <= rate * F.col("rank") / F.col("tests")
    return ranked.where(passed).groupBy("octave").agg(F.min("magnitude").alias("accepted"))


def _spans(column: str, kind: int, keep=lambda s: F.lit(True)) -> Column:
    return F.transform(F.filter(column, keep), lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Each row's secrets, as places in its text.

    Returns ``id_col``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of
    the spans of known forms), ``spans`` (``kind:start:end``, with those found by
    randomness as ``random``) and ``n_random``. Offsets count code points, ends
    are exclusive. NULL texts are empty; rows that share an id are judged one by
    one; an empty table gives no rows. Other columns are not read.
    """
    patterns = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": CANDIDATE}
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    searched = texts.select("id", "text", *[matches("text", p).alias(k) for k, p in patterns.items()])
    placed = searched.select("id", *[located("text", p, k).alias(k) for k, p in patterns.items()])
    long_value = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= VALUE_LENGTH
    base = F.array_sort(F.concat(_spans("assign", 0, long_value), _spans("access", 1), _spans("hex", 2)))
    apart = F.expr("filter(random, r -> not exists(base, b -> b.start < r.end and r.start < b.end))")
    known = placed.select("id", base.alias("base"), "random").select(
        F.monotonically_increasing_id().alias("row"), "id", "base", apart.alias("random")
    )
    known = written(known, "secret_candidates")

    tokens = known.select("row", F.explode("random").alias("token")).select("row", "token.*")
    tested = randomness(tokens).select(
        "row",
        "start",
        "end",
        F.floor(F.log2(F.length("found"))).alias("octave"),
        F.floor(-F.log10("p") * BINS).alias("magnitude"),
    )
    tested = written(tested, "secret_tests")
    accepted = F.broadcast(accepted_bins(tested, rate))  # a row per doubling of the length
    random = (
        tested.join(accepted, "octave")
        .where("magnitude >= accepted")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(3).alias("kind"), "end")).alias("found"))
    )
    every = F.array_sort(F.concat("base", F.coalesce("found", F.slice("base", 1, 0))))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return known.drop("random").join(random, "row", "left").select(
        F.col("id").alias(id_col),
        *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(every).alias("spans"),
        F.greatest(F.size("found"), F.lit(0)).cast("long").alias("n_random"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table."""
    return find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
