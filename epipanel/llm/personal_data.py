"""Personal data in texts: mail addresses, IP addresses, card and phone numbers.

Strict patterns find the usual written forms, and their spans always stand. A
semi-Markov conditional random field finds looser ones, such as a phone number
without its plus sign or an address with "(at)". It looks at regions that could
hold something, runs of numbers or words around an at sign; whole candidate
spans are scored and the best segmentation of each region picks boundaries and
types together.

The field learns from the corpus itself: regions with strict matches, each also
in a loosened writing, beside regions without any. This sample is bounded by
``EXAMPLES``; the search covers every text. Texts are read once; later steps
read only the stored regions.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epipanel.llm.segments import best_segmentation, fit, spans_of
from epipanel.sources.storage import written

KINDS = ("email", "ip", "card", "phone")
#: Regions from which the field learns at most.
EXAMPLES = 600
#: Digits that a region of numbers needs to be searched, unless it has four short numbers between points.
REGION_DIGITS = 7

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_AT, _DOMAIN = re.compile("@"), re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOOSE_AT = re.compile(r"\x20?[(\[](?:at|AT)[)\]]\x20?")
_LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:(?:\.|\x20?[(\[](?:dot|DOT)[)\]]\x20?)[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9][0-9\x20.-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_FOUR_NUMBERS = re.compile(r"[0-9]{1,3}(?:\x20?\.\x20?[0-9]{1,3}){3}")
_SPACED_IP = r"[0-9]{1,3}(\x20\.\x20[0-9]{1,3}){3}"
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_REGION = re.compile(r"[+(]?[0-9][0-9\x20().+-]*")
_TOKEN = re.compile(r"[A-Za-z0-9]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Found = tuple[int, int, int]  # kind, start, end


def _mails(text: str, at: re.Pattern, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Addresses around each at sign; the local part reaches back as far as it can."""
    floor = 0
    for mark in at.finditer(text):
        host = domain.match(text, mark.end())
        begin = floor + len(text[floor : mark.start()].rstrip(_LOCAL))
        floor = mark.end()
        if host and begin < mark.start():
            yield begin, host.end()
            floor = host.end()


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _octets(parts: list[str]) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts)


def strict_matches(text: str) -> list[Found]:
    """Matches of the strict patterns, by kind and start."""
    found = [(0, start, end) for start, end in _mails(text, _AT, _DOMAIN)]
    ips, cards = [], []
    for region in _NUMBERS.finditer(text):
        start, end = region.span()
        if end - start >= 7:
            ips += [(1, *m.span()) for m in _IP.finditer(text, start, end) if _octets(m[0].split("."))]
        if end - start >= 13:
            for m in _CARD.finditer(text, start, end):
                digits = _NOT_DIGITS.sub("", m[0])
                if 13 <= len(digits) <= 19 and luhn(digits):
                    cards.append((2, *m.span()))
    phones = [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return found + ips + cards + phones


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches that could hold personal data in a looser form."""
    for m in _REGION.finditer(text):
        if m.end() - m.start() >= REGION_DIGITS and (len(_NOT_DIGITS.sub("", m[0])) >= REGION_DIGITS or _FOUR_NUMBERS.search(m[0])):
            yield m.span()
    yield from _mails(text, _LOOSE_AT, _LOOSE_DOMAIN)
    yield from _mails(text, _AT, _DOMAIN)


def tokens(region: str) -> list[tuple[int, int]]:
    """Places of the region's words and numbers; a sign right before one belongs to it."""
    return [(m.start() - (m.start() > 0 and region[m.start() - 1] in "+("), m.end()) for m in _TOKEN.finditer(region)]


def features(span: str, before: str, whole_region: bool) -> tuple[str, ...]:
    """What is known of a whole candidate span, the word before its region, and whether it fills the region.

    Words are not counted, as an address may have any number of them.
    """
    parts = _TOKEN.findall(span)
    digits = _NOT_DIGITS.sub("", span)
    signs = "".join(sorted(set(_TOKEN.sub("", span))))
    whole = digits == "".join(parts)
    named = [f"numbers {whole}", f"before {before}"]
    if whole:
        named += [f"parts {len(parts)}", f"signs {signs}", f"digits {len(digits)}", f"lengths {'-'.join(str(len(p)) for p in parts)}", f"plus {span[0] == '+'} {len(digits) // 3}"]
        named.append(f"octets {len(parts) == 4 and signs.strip() == '.' and _octets(parts)}")
        named.append(f"luhn {13 <= len(digits) <= 19 and luhn(digits)}")
    else:
        named.append(f"at {'@' in span or bool(_LOOSE_AT.search(span))} {bool(_LOOSE_DOMAIN.fullmatch(parts[-1]) or '.' in span or '(dot)' in span)} {whole_region}")
    return tuple(named)


def _scan(documents: DataFrame) -> DataFrame:
    """For rows of (``id``, ``text``): strict matches, and the regions with the word before each."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = pa.list_(pa.list_(pa.int32()))
        region = pa.list_(pa.struct([("start", pa.int32()), ("region", pa.string()), ("before", pa.string())]))
        for batch in batches:
            matches, found = [], []
            for i in range(len(batch)):
                text = batch.column(1)[i].as_py() or ""
                matches.append(strict_matches(text))
                words = [(a, b, re.findall("[A-Za-z]+", text[max(0, a - 20) : a])[-1:]) for a, b in regions(text)]
                found.append([{"start": a, "region": text[a:b], "before": "".join(w).lower()} for a, b, w in words])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(matches, places), pa.array(found, region)], names=["id", "matches", "regions"]
            )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(
        per_batch, f"id {kind}, matches array<array<int>>, regions array<struct<start:int,region:string,before:string>>"
    )


def _example(region: str, before: str) -> tuple[int, list, dict]:
    """A region for training, labelled by the strict patterns."""
    places = tokens(region)
    starts, ends = {a: i for i, (a, _) in enumerate(places)}, {b: i + 1 for i, (_, b) in enumerate(places)}
    spans = spans_of(len(places))
    entities: dict[tuple[int, int], int] = {}
    taken: set[int] = set()
    for kind, a, b in reversed(strict_matches(region)):  # a phone number goes before a card number
        first, last = starts.get(a, starts.get(a - 1)), ends.get(b)
        if first is not None and (first, last) in spans and not taken & {*range(first, last)}:
            entities[first, last] = kind
            taken |= {*range(first, last)}
    n = len(places)
    return n, [features(region[places[i][0] : places[j - 1][1]], before, (i, j) == (0, n)) for i, j in spans], entities


def loosened(region: str) -> str:
    """The same data in a writing that the strict patterns miss."""
    if "@" in region:
        name, _, host = region.partition("@")
        return f"{name} (at) {host.replace('.', ' (dot) ')}"
    if _IP.search(region):
        return region.replace(".", " . ")
    return region.replace("+", "", 1)


def learn(scanned: DataFrame, examples: int = EXAMPLES) -> dict[str, list[float]]:
    """Weights from a sample of at most ``examples`` regions, drawn by the hash of their text.

    Half of them hold strict matches if there are enough. An empty sample gives
    no weights, and then nothing is added to the strict matches.
    """
    rows = scanned.select((F.size("matches") > 0).alias("hit"), F.explode("regions").alias("r")).select("hit", "r.region", "r.before")
    # strict patterns can't label an address with "(at)" or " . ", so it would teach that there is none
    loose = F.col("region").rlike(_LOOSE_AT.pattern) | F.col("region").rlike(_SPACED_IP)
    short = rows.where((F.length("region") <= 80) & ~loose)
    drawn = []
    for hit in (True, False):
        drawn += short.where(F.col("hit") == hit).orderBy(F.xxhash64("region"), "before").limit(examples // 2).collect()
    known = []
    for row in drawn:
        example = _example(row.region, row.before)
        known.append(example)
        other = loosened(row.region)
        if example[2] and other != row.region:
            n, seen, _ = _example(other, row.before)
            if n == example[0]:
                known.append((n, seen, example[2]))
            elif 0 in example[2].values():
                known.append((n, seen, {(0, n): 0}))
    return fit(known, len(KINDS)) if known else {}


def _decoded(scanned: DataFrame, weights: dict[str, list[float]], id_col: str) -> DataFrame:
    def added(region: dict, known: list[Found], score: Callable[[str, str, bool], tuple]) -> Iterator[Found]:
        text, places = region["region"], tokens(region["region"])
        n = len(places)
        scored = lambda i, j: score(text[places[i][0] : places[j - 1][1]], region["before"], (i, j) == (0, n))
        for i, j, kind in best_segmentation(n, scored):
            start, end = region["start"] + places[i][0], region["start"] + places[j - 1][1]
            if all(end <= a or b <= start for _, a, b in known):
                yield kind, start, end

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=100_000)
        def score(span: str, before: str, whole_region: bool) -> tuple[float, ...]:
            rows = [weights[f] for f in features(span, before, whole_region) if f in weights]
            return tuple(map(sum, zip(*rows, strict=True))) if rows else ()

        written = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)
        for batch in batches:
            rows = []
            for matches, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                base = [tuple(m) for m in matches]
                more = {x for region in found for x in added(region, base, score)} if weights else set()
                counts = [sum(m[0] == kind for m in base) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(sorted({*base, *more})), len(more)))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]],
                names=[id_col, *[f"n_{k}" for k in KINDS], "base_sha256", "spans", "n_added"],
            )

    kind = scanned.schema["id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return scanned.mapInArrow(per_batch, f"`{id_col}` {kind}, {counts}, base_sha256 string, spans string, n_added long")


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", examples: int = EXAMPLES) -> DataFrame:
    """Each row's personal data, as places in its text.

    Returns ``id_col``, a count of strict matches per kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` of their spans, ``spans`` (all of
    them as ``kind:start:end``, by kind and start) and ``n_added`` (those that the
    field found). Offsets count code points, ends are exclusive. NULL texts are
    empty; rows that share an id are searched one by one; an empty table gives no
    rows. Other columns are not read.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = written(_scan(texts), "personal_data_regions")
    return _decoded(scanned, learn(scanned, examples), id_col)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
