"""Derived records of small made-up responses, and a round trip of the record format."""

from __future__ import annotations

import gzip
import random
import zlib

from epipanel.llm.warc import decoded_body, decoded_text, derivative_records, digest, parse, plain_text, serialise

PAGE = "<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><p>One <b>two</b></p>1 < 2<script>x('<p>')</script><br>é</body>"


def response(n, body, *headers, kind="response"):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers]).encode() + b"\r\n\r\n" + body
    named = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:x:{n}>"), ("WARC-Target-URI", f"http://a.test/{n}"), ("WARC-Date", "2024-01-01T00:00:00Z")]
    return serialise([*named, ("WARC-Payload-Digest", digest(body))], block)


def test_round_trip():
    headers, block = [("WARC-Type", "resource"), ("X", "a: b")], b"\r\n\r\nbytes\0\r\n\r\n"
    assert parse(serialise(headers, block)) == ([*headers, ("Content-Length", str(len(block)))], block)


def test_links_headers_digests_and_text(spark):
    html = "Content-Type: text/html; charset=utf-8"
    chunked = b"3\r\n<p>\r\n2;x=y\r\nhi\r\n0\r\n\r\n"
    records = [
        response(1, PAGE.encode(), html, "X-Served-By: cache"),
        response(2, gzip.compress(PAGE.encode("latin-1")), "Content-Type: text/html; charset=latin-1", "Content-Encoding: gzip"),
        response(3, b"\x89PNG", "Content-Type: image/png"),
        response(4, chunked, html, "Transfer-Encoding: chunked"),
        response(5, b"", html),
        response(6, b"x", html, kind="request"),
        b"no record",
        b"",
        None,
    ]
    table = spark.createDataFrame([(r, "clash") for r in records], "record binary, source_id string")
    found = {(r.source_id, r.warc_type): r for r in derivative_records(table).collect()}
    shown = "A & B\nOne two\n1 < 2\né"
    texts = {1: shown, 2: shown, 4: "hi", 5: ""}
    assert {k for k in found} == {(f"<urn:x:{n}>", "metadata") for n in range(1, 6)} | {(f"<urn:x:{n}>", "conversion") for n in texts}
    for (source, kind), row in found.items():
        headers, block = parse(row.record)
        named = dict(headers)
        assert named["WARC-Refers-To"] == source and named["WARC-Block-Digest"] == digest(block) == row.block_digest
        if kind == "conversion":
            assert block.decode() == texts[int(source[-2])]
    metadata = parse(found["<urn:x:1>", "metadata"].record)[1].decode()
    assert "http-header-x-served-by: cache\r\n" in metadata and f"source-payload-digest: {digest(PAGE.encode())}\r\n" in metadata


def test_encoded_bodies_keep_their_text():
    """The faults are put into the data for the test."""
    draw = random.Random(5)
    text = " ".join(str(draw.random()) for _ in range(40_000)).encode()
    packed, raw = gzip.compress(text), zlib.compressobj(wbits=-15)
    bare = raw.compress(text) + raw.flush()
    fault = len(packed) - 1000
    for encoding, body in (("gzip", packed), ("deflate", zlib.compress(text)), ("deflate", bare), ("gzip", text), ("deflate", text)):
        assert decoded_body([("Content-Encoding", encoding)], body) == (text, None)
    assert decoded_body([("Content-Encoding", "gzip")], packed + gzip.compress(b"more") + packed + b"\0" * 9)[0] == text + b"more" + text
    assert decoded_body([("Content-Encoding", "gzip")], packed[:-8] + b"\0" * 8)[0] == text
    for body in (packed[:fault], packed[:fault] + b"\xff" * 1000):
        assert decoded_body([("Content-Encoding", "gzip")], body)[0][: len(text) - 5000] == text[:-5000]


def test_stacked_and_unknown_encodings(spark):
    twice = gzip.compress(zlib.compress(PAGE.encode()))
    assert decoded_body([("Content-Encoding", "deflate"), ("content-encoding", "GZIP")], twice) == (PAGE.encode(), None)
    assert decoded_body([("Content-Encoding", "br, gzip")], gzip.compress(b"\x1b\x0e\0")) == (b"\x1b\x0e\0", "br")
    assert decoded_body([("Content-Encoding", "br")], PAGE.encode()) == (PAGE.encode(), None)  # already undone
    records = [response(1, b"\x1b\x0e\0\xf8", "Content-Type: text/html", "Content-Encoding: br")]
    (only,) = derivative_records(spark.createDataFrame([(r,) for r in records], "record binary")).collect()
    assert only.warc_type == "metadata" and b"unreadable-encoding: br\r\n" in only.record


def test_character_sets():
    word = "Ελλάδα"
    for page, content_type in [
        (f'<meta charset="iso-8859-7">{word}'.encode("iso-8859-7"), "text/html"),
        (f"<META http-equiv=x content='text/html; charset=ISO-8859-7'>{word}".encode("iso-8859-7"), "text/html"),
        (f"<meta charset=latin-1>{word}".encode("iso-8859-7"), 'text/html; charset="iso-8859-7"'),
        (f"<meta charset=utf-16>{word}".encode(), "text/html"),
        (word.encode("utf-16"), "text/html; charset=latin-1"),
        (word.encode(), "text/html; charset=nonsense"),
        (word.encode() + "é".encode()[:1], "text/plain"),
    ]:
        assert word in decoded_text(page, content_type)
    assert decoded_text("café noir".encode("latin-1"), "text/html") == "café noir"


def test_bodies_without_chunks_stay():
    chunked = [("Transfer-Encoding", "chunked")]
    for body in (b"<p>one\r\ntwo", b"plain", b"", b"5\r\nfive lines\r\n"):
        assert decoded_body(chunked, body)[0] == body
    for body, text in ((b"0\r\n\r\n", b""), (b"3\r\nabc\r\n2 \r\nde\r\n0\r\n\r\n", b"abcde"), (b"3\r\nabc\r\n9\r\nde", b"abcde")):
        assert decoded_body(chunked, body)[0] == text


def test_empty_table(spark):
    assert derivative_records(spark.createDataFrame([], "record binary")).count() == 0


def test_unclosed_markup_ends():
    assert plain_text("<" * 50000 + "a") == "<" * 50000 + "a"
    assert plain_text("a<!--" * 50000) == "a"
