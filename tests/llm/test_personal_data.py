"""Personal data spans against plain regular expressions. All data here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from epipanel.llm.personal_data import find_personal_data
from epipanel.llm.segments import MAX_TOKENS, best_segmentation


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
)


def searched(text):
    found = [(k, *m.span()) for k, p, fits in RULES for m in re.finditer(p, text or "") if fits(m[0])]
    joined = ",".join(f"{k}:{a}:{b}" for k, a, b in found)
    return *(sum(x[0] == k for x in found) for k, _, _ in RULES), hashlib.sha256(joined.encode()).hexdigest()


def test_strict_matches_always_stand(spark):
    draw = random.Random(6)
    parts = ["a.b", "@", "@@", ".", "-", " ", "+", "(", ")", "1", "12", "255", "256", "0001", "x", "é", "😀", "host.example", "+49 30 1234567"]
    parts += ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "me@host.example", "99999999999999", "\n"]
    rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))) for i in range(1500)]
    rows += [(9000, None), (9001, ""), (9002, "1" * 20000), (9003, "a" * 20000), (9004, "+1(" * 5000), (3, rows[8][1]), (None, "a@b.c")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(((i, *searched(t)) for i, t in rows), key=key)


def test_looser_forms_are_added(spark):
    draw = random.Random(7)
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    rows = [(i, f"call +49 {number(2)} {number(7)} or write u{i}@mail.example today") for i in range(200)]
    rows += [(i, f"in {number(4)} there were {number(3)} cases and {number(2)} of {number(6)} more") for i in range(200, 400)]
    rows += [(1000, "call 49 30 7654321 today"), (1001, "write someone (at) mail (dot) example today")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1000].spans == "phone:5:18" and found[1001].spans == "email:6:37"
    assert sum(found[i].n_added for i in range(400)) == 0


def test_short_numbers_between_points(spark):
    draw = random.Random(9)
    octets = lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4))
    rows = [(i, f"host {octets()} was down, call +49 30 {draw.randint(10**6, 10**7 - 1)}") for i in range(200)]
    rows += [(i, f"steps 1. 2. 3. and {draw.randint(1, 99)}. of {draw.randint(10**6, 10**7)}") for i in range(200, 400)]
    rows += [(1000, "host 10 . 0 . 0 . 1 was down"), (1001, "pages 3, 4, 5, 6 and 3. 4.")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1000].spans == "ip:5:19"
    assert sum(r.n_added for i, r in found.items() if i != 1000) == 0


def test_long_addresses_are_found_whole(spark):
    draw = random.Random(8)
    rows = [(i, f"call +49 30 {draw.randint(10**6, 10**7 - 1)} or write user{i}@mail.site.example today") for i in range(200)]
    longer = [
        "anna.maria (at) mail (dot) uni-bonn (dot) de",
        "a.b-c_d+e (at) f (dot) g-h (dot) i (dot) j (dot) example",
        "a.b.c.d.e.f.g.h.i.j.k.l.m.n.o.p.q.r.s.t.u (at) mail (dot) example",
        "x (at) example (dot) org",
    ]
    rows += [(1000 + i, f"write {address} today") for i, address in enumerate(longer)]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[1000 + i] for i in range(len(longer))] == [f"email:6:{6 + len(address)}" for address in longer]


def test_best_segmentation_is_the_best_of_all():
    draw = random.Random(1)

    def every(n):
        if not n:
            yield 0.0, []
            return
        yield from every(n - 1)
        for i in range(max(0, n - MAX_TOKENS), n):
            for value, found in every(i):
                for kind, x in enumerate(table[i, n]):
                    yield value + x, [*found, (i, n, kind)]

    for _ in range(30):
        table = {(i, j): [draw.uniform(-3, 2), draw.uniform(-3, 2)] for i in range(5) for j in range(i + 1, 6)}
        assert best_segmentation(5, lambda i, j: table[i, j]) == max(every(5))[1]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
