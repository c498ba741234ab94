"""Derived WARC records: metadata and plain text for archived responses.

Each response gives a ``metadata`` record with its status, HTTP headers and
digests, and, if its body is text, a ``conversion`` record with the plain text.
A body whose encoding can't be undone has no conversion; its metadata name that
encoding as ``unreadable-encoding``.
Both name the response in WARC-Refers-To and keep its address and date, and
their ids follow from the response's id, so a repeated run builds the same
records. Records are rows with their full serialised form beside the fields that
queries need; nothing is gathered, so any number of responses can pass.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame

Headers = list[tuple[str, str]]

COLUMNS = ("source_id", "record_id", "warc_type", "target_uri", "date", "content_type", "block_digest", "record")

_HIDDEN = re.compile(r"<(script|style|noscript|template)\b|<!--", re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|title|head|body|pre|blockquote)\b[^<>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^<>]*>")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_META_CHARSET = re.compile(rb"<meta\b[^<>]*?\bcharset\s*=\s*[\"']?([\w.:-]+)", re.I)
_MARKS = {codecs.BOM_UTF8: "utf-8-sig", codecs.BOM_UTF16_LE: "utf-16", codecs.BOM_UTF16_BE: "utf-16"}
_CHUNK = re.compile(rb"([0-9A-Fa-f]+)[\x20\t]*(?:;[^\r\n]*)?\r\n")
_GZIP = b"\x1f\x8b"
_BINARY = re.compile(rb"[\x00-\x08\x0e-\x1a\x1c-\x1f]")


def digest(content: bytes) -> str:
    """SHA-1 in base 32, as archives label blocks and payloads."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _parse_headers(lines: bytes) -> Headers:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return [(name.strip(), value.strip()) for name, _, value in pairs]


def _value(headers: Headers, name: str) -> str:
    return next((v for k, v in headers if k.lower() == name.lower()), "")


def _listed(headers: Headers, name: str) -> list[str]:
    """The lower-case entries of a header that holds a list, which may be sent in several lines."""
    entries = ",".join(v for k, v in headers if k.lower() == name.lower()).lower().split(",")
    return [x.strip() for x in entries if x.strip() not in ("", "identity")]


def serialise(headers: Headers, block: bytes) -> bytes:
    """One WARC record; Content-Length is added."""
    lines = ["WARC/1.0", *[f"{k}: {v}" for k, v in headers], f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(record: bytes) -> tuple[Headers, bytes] | None:
    """Headers and block of one uncompressed record, or None if it is none."""
    head, end, rest = record.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    headers = _parse_headers(lines)
    size = _value(headers, "Content-Length")
    if not (version.startswith(b"WARC/") and end and size.isascii() and size.isdigit()) or int(size) > len(rest):
        return None
    return headers, rest[: int(size)]


def _unchunked(body: bytes) -> bytes:
    """The joined chunks up to a fault; a body that has no chunks, as some archives store it, stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        start, end = size.end(), size.end() + int(size[1], 16)
        if not parts and end > start and body[end : end + 2] not in (b"\r\n", b"\r", b""):
            return body
        parts.append(body[start:end])
        if end == start:
            break
        at = end + 2
    return b"".join(parts) if parts else body


def _decompressed(body: bytes, form: int) -> tuple[bool, bytes]:
    """Whether a whole member was read, and the content of all members up to the first fault.

    ``form`` is zlib's ``wbits``.
    """
    parts, whole, at = [], False, 0
    opened = zlib.decompressobj(form)
    while at < len(body):
        piece, before = body[at : at + 65536], opened.copy()
        try:
            parts.append(opened.decompress(piece))
        except zlib.error:
            with suppress(zlib.error):
                for i in range(len(piece)):  # byte by byte, to keep all that precedes the fault
                    parts.append(before.decompress(piece[i : i + 1]))
            break
        at += len(piece) - len(opened.unused_data)
        if opened.eof:
            whole = True
            if body[at : at + 2] != _GZIP:
                break
            opened = zlib.decompressobj(form)
    return whole, b"".join(parts)


def _inflated(body: bytes) -> bytes:
    """``body`` without gzip's or deflate's compression, up to a fault in it."""
    whole, content = _decompressed(body, 47)
    if not whole and not body.startswith(_GZIP):  # deflate is also sent without zlib's header
        whole, content = max((whole, content), _decompressed(body, -15), key=lambda found: (found[0], len(found[1])))
    return content if whole or _BINARY.search(body) else body


def decoded_body(headers: Headers, body: bytes) -> tuple[bytes, str | None]:
    """The body without transfer and content encodings, and the encoding that can't be undone, if any.

    Encodings are undone in reverse order; broken compressed data is cut at the
    fault. Archives may keep the headers of an encoding that they have already
    undone; such a body stays as it is.
    """
    if "chunked" in _listed(headers, "Transfer-Encoding"):
        body = _unchunked(body)
    for encoding in reversed(_listed(headers, "Content-Encoding")):
        if encoding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body)
        elif _BINARY.search(body):
            return body, encoding
    return body, None


def decoded_text(content: bytes, content_type: str) -> str:
    """``content`` as text in the character set of its byte order mark, its header or its page.

    Without any, or with an unknown one, it is UTF-8 where that fits, and else
    Windows-1252, as browsers take it.
    """
    marked = next((name for mark, name in _MARKS.items() if content.startswith(mark)), None)
    named, own = _CHARSET.search(content_type), _META_CHARSET.search(content)
    charset = marked or (named and named[1])
    if not charset and own and not own[1].lower().startswith(b"utf-16"):  # a page in UTF-16 couldn't be searched
        charset = own[1].decode("ascii", "replace")
    with suppress(LookupError, UnicodeError):
        if charset:
            return content.decode(charset, "replace")
    try:
        codecs.getincrementaldecoder("utf-8")().decode(content)  # the last letter may be cut
    except UnicodeDecodeError:
        return content.decode("windows-1252", "replace")
    return content.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """What a reader sees of an HTML page: one line per block, without markup."""
    shown, at = [], 0
    while hidden := _HIDDEN.search(page, at):
        shown.append(page[at : hidden.start()])
        close = re.compile(f"</{hidden[1]}[^<>]*>", re.I) if hidden[1] else re.compile("-->")
        end = close.search(page, hidden.end())
        at = end.end() if end else len(page)
    shown.append(page[at:])
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", "".join(shown))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def derived(record: bytes) -> Iterator[tuple]:
    """The rows that one response record gives; other records give none."""
    parsed = parse(record)
    if not parsed or _value(parsed[0], "WARC-Type") != "response":
        return
    source, block = parsed
    head, _, body = block.partition(b"\r\n\r\n")
    status, _, lines = head.partition(b"\r\n")
    http = _parse_headers(lines)
    source_id, uri, date = (_value(source, k) for k in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"))

    def build(kind: str, content_type: str, content: bytes) -> tuple:
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source_id} {uri} {date}')}>"
        headers = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", record_id),
            ("WARC-Refers-To", source_id),
            ("WARC-Target-URI", uri),
            ("WARC-Date", date),
            ("WARC-Block-Digest", digest(content)),
            ("Content-Type", content_type),
        ]
        return source_id, record_id, kind, uri, date, content_type, digest(content), serialise(headers, content)

    fields = [
        ("http-status", status.decode("utf-8", "replace")),
        *[(f"http-header-{k.lower()}", v) for k, v in http],
        ("source-block-digest", _value(source, "WARC-Block-Digest") or digest(block)),
        ("source-payload-digest", _value(source, "WARC-Payload-Digest") or digest(body)),
    ]
    kind = _value(http, "Content-Type").lower()
    readable = kind.startswith("text/") or "html" in kind
    if readable:
        content, encoding = decoded_body(http, body)
        if encoding:
            readable = False
            fields.append(("unreadable-encoding", encoding))
    yield build("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields).encode())
    if readable:
        page = decoded_text(content, kind)
        text = plain_text(page) if "html" in kind else page
        yield build("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"))


def derivative_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Metadata and conversion records for all responses among ``records``.

    ``record_col`` holds one uncompressed WARC record as bytes. Returns
    ``source_id`` (the response that a record refers to), ``record_id``,
    ``warc_type``, ``target_uri``, ``date``, ``content_type``, ``block_digest``
    and ``record``, the derived record as bytes. NULL, broken and other records
    give no rows; a repeated response gives its records again, with the same ids.
    Other columns are not read.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * (len(COLUMNS) - 1) + [pa.binary()]
        for batch in batches:
            rows = [row for i in range(len(batch)) for row in derived(batch.column(0)[i].as_py() or b"")]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * len(COLUMNS)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=list(COLUMNS))

    schema = ", ".join(f"{c} {'binary' if c == 'record' else 'string'}" for c in COLUMNS)
    return records.select(record_col).mapInArrow(per_batch, schema)
