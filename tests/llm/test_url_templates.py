"""Learned URL templates and their verdicts against a plain recursion over small made-up sites."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from epipanel.llm.url_filter import judge_urls


def plain_templates(paths: list[str]) -> list[tuple[str, str | None]]:
    """Template of each path of one host, and the path up to its first wildcard."""
    segments = [[s for s in path.split("/") if s] for path in paths]
    found: dict[int, str] = {}

    def follow(rows: list[int], level: int, template: str) -> None:
        longer = [i for i in rows if len(segments[i]) > level]
        found.update((i, template) for i in set(rows) - set(longer))
        counts = Counter(segments[i][level] for i in longer)
        alone = len({paths[i] for i in longer}) == 1
        below = defaultdict(list)
        for i in longer:
            fixed = counts[segments[i][level]] >= max(2, min(0.05 * len(longer), 50))
            taken = segments[i][level:] if alone else segments[i][level : level + 1]
            below[template + "".join(f"/{s}" if fixed else "/*" for s in taken)].append(i)
        for longest, own in below.items():
            follow(own, level + (len(segments[own[0]]) if alone else 1), longest)

    follow(list(range(len(paths))), 0, "")
    varying = []
    for i, parts in enumerate(segments):
        fixed = found[i].split("/")[1:]
        at = fixed.index("*") if "*" in fixed else None
        varying.append(None if at is None else "/".join(["", *parts[: at + 1]]))
    return [(found[i], varying[i]) for i in range(len(paths))]


def plain_rejected(rows: list[tuple[str, str | None, int | None]]) -> dict[str, bool]:
    """Which templates of one host are rejected, from template, varying path and blocked example."""

    def examples(own) -> tuple[float, float]:
        by_value = defaultdict(list)
        for _, varying, blocked in own:
            if blocked is not None:
                by_value[varying].append(blocked)
        weights = {v: len(b) if v is None else 1 for v, b in by_value.items()}
        return sum(weights.values()), sum(weights[v] * sum(b) / len(b) for v, b in by_value.items())

    shape = lambda template: re.sub("[^/]+", "*", template)
    verdicts = {}
    for template in {r[0] for r in rows}:
        n, bad = examples([r for r in rows if r[0] == template])
        all_n, all_bad = examples([r for r in rows if shape(r[0]) == shape(template)])
        share = (all_bad + 1) / (all_n + 2)
        if n and abs(bad - n * share) / math.sqrt(n * share * (1 - share)) <= 2:
            n, bad = all_n, all_bad
        verdicts[template] = (bad + 2) / (n + 4) >= 0.7
    return verdicts


def test_templates_and_verdicts_equal_a_plain_recursion(spark):
    draw = random.Random(12)
    sections = ["shop", "help", "blog", "news"]
    sites = {}
    for host in ("one.test", "two.test", "three.test"):
        paths = []
        for _ in range(300):
            parts = [draw.choice(sections), *(draw.choice([str(draw.randrange(40)), "list", "item"]) for _ in range(draw.randrange(4)))]
            paths.append("/" + "/".join(parts[draw.randrange(2) :]) + draw.choice(["", "", "/"]))
        sites[host] = [*paths, "", "/", "/only/one/such"]
    rules = [("block", f"test/shop/{i}") for i in range(1, 4)] + [("allow", "test/blog/1"), ("block", "two.test/help/2"), ("block", "test/news/list/")]
    urls = [(host, path) for host, paths in sites.items() for path in paths]
    rows = [(i, f"http://{host}{path}") for i, (host, path) in enumerate(urls)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}

    first, rejected = 0, 0
    for host, paths in sites.items():
        own = [found[first + i] for i in range(len(paths))]
        first += len(paths)
        templates = plain_templates(paths)
        assert [r.template for r in own] == [t for t, _ in templates], host
        known = [None if r.rule is None else int(r.verdict == "block") for r in own]
        verdicts = plain_rejected([(*t, k) for t, k in zip(templates, known, strict=True)])
        for r, (template, _), k in zip(own, templates, known, strict=True):
            if k is None:
                assert r.verdict == ("block" if verdicts[template] else "allow"), r
                rejected += verdicts[template]
    assert rejected
