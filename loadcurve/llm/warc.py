"""Derived WARC records: metadata and plain-text conversion of crawled responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.common import map_batches

_HIDDEN = re.compile(r"(<!--)|<!doctype[^>]*>|<(script|style|noscript|template|head)\b", re.I | re.A)
#: What ends each hidden part.
_ENDS = {"<!--": re.compile("-->")} | {
    name: re.compile(rf"</{name}\s*>", re.I | re.A) for name in ("script", "style", "noscript", "template", "head")}
_BLOCK = re.compile(r"</?(?:p|div|br|h[1-6]|li|ul|ol|tr|table|section|article|nav|footer|header|title|blockquote|pre|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title[^>]*>", re.I), re.compile(r"</title", re.I)
# A tag without the value is read as a whole, so that no part of it is tried again.
_LANG = re.compile(r"<html(?:[^>]*\blang=[\"']?([\w-]+)|[^>]*>)", re.I)
_LINK = re.compile(r"<a\b(?:[^>]*\bhref=[\"']?([^\"'\s>]+)|[^>]*>)", re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w-]+)", re.I)

#: Source headers that a derived record repeats.
CARRIED = ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", "WARC-IP-Address", "WARC-Warcinfo-ID")
#: Source headers that would speak of the derived record itself, and the names under which it carries them.
RENAMED = {"WARC-Truncated": "WARC-Source-Truncated", "WARC-Block-Digest": "WARC-Source-Block-Digest"}


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def _fields(lines: list[str]) -> list[tuple[str, str]]:
    """Names and values of header lines; a line that starts with white space goes on with the one before."""
    whole: list[str] = []
    for line in lines:
        if whole and line[:1] in (" ", "\t"):
            whole[-1] += " " + line.strip()
        else:
            whole.append(line)
    return [(k.strip(), v.strip()) for k, colon, v in (x.partition(":") for x in whole) if colon]


def _joined(fields: list[tuple[str, str]]) -> dict[str, str]:
    """Fields by name; the values of repeated ones are joined by commas."""
    out: dict[str, str] = {}
    for k, v in fields:
        out[k] = f"{out[k]}, {v}" if k in out else v
    return out


def parse(data: bytes) -> Record | None:
    """One WARC record; None if ``data`` is none or shorter than its Content-Length."""
    head, end, block = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = _joined(_fields(lines))
    length = headers.get("Content-Length", "")
    if not end or not version.startswith("WARC/") or not length.isdecimal() or int(length) > len(block):
        return None
    return Record(headers, block[: int(length)])


def serialize(record: Record) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in {**record.headers, "Content-Length": str(len(record.block))}.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + record.block + b"\r\n\r\n"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _closed(page: str) -> str:
    """``page`` up to its last ``>``: there, every tag that opens also ends, so no pattern searches the rest in vain."""
    return page[: page.rfind(">") + 1]


def _replace(tags: re.Pattern, new: str, page: str) -> str:
    closed = _closed(page)
    return tags.sub(new, closed) + page[len(closed) :]


def _visible(page: str) -> str:
    """``page`` without comments, scripts and the like; a part that never ends stays.

    An end that is missing once is missing for all later parts of its kind, so the
    page is read once per kind, however many parts it opens.
    """
    closed = _closed(page)
    kept, start, at, endless = [], 0, 0, set()
    while found := _HIDDEN.search(closed, at):
        at = found.end()
        kind = (found[1] or found[2] or "").lower()
        if kind in endless:
            continue
        if kind:
            end = _ENDS[kind].search(closed, at)
            if end is None:
                endless.add(kind)
                continue
            at = end.end()
        kept.append(closed[start : found.start()])
        start = at
    return " ".join([*kept, page[start:]])


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line for each block of text."""
    text = _replace(_TAG, " ", _replace(_BLOCK, "\n", _visible(page)))
    lines = (" ".join(line.split()) for line in html.unescape(text).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str:
    """The first title of an HTML page on one line; empty without one."""
    start = _TITLE.search(_closed(page))
    end = _TITLE_END.search(page, start.end()) if start else None
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else ""


def _unchunked(data: bytes, partial: bool) -> bytes:
    """The body without its chunk sizes; ``partial`` allows an early end."""
    chunks, at = [], 0
    while True:
        line, end, _ = data[at : at + 4096].partition(b"\r\n")
        size = line.split(b";")[0].strip()
        if partial and not end:
            return b"".join(chunks)
        if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size):
            raise ValueError("damaged chunks")
        at += len(line) + 2
        chunks.append(data[at : at + int(size, 16)])
        if len(chunks[-1]) < int(size, 16) and not partial:
            raise ValueError("chunks end early")
        if not int(size, 16):
            return b"".join(chunks)
        at += int(size, 16) + 2


def _inflated(data: bytes, coding: str, partial: bool) -> bytes:
    """A gzip or deflate body, decompressed; ``partial`` allows an early end."""
    parts = []
    # Some servers send deflate without the zlib header that the standard asks for.
    headed = len(data) > 1 and data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0
    while data:
        stream = zlib.decompressobj(31 if coding == "gzip" else 15 if headed else -15)
        try:
            parts.append(stream.decompress(data))
        except zlib.error:
            raise ValueError(f"damaged {coding} body") from None
        if not stream.eof and not partial:
            raise ValueError(f"{coding} body ends early")
        data = stream.unused_data if stream.unused_data.startswith(b"\x1f\x8b") else b""
    return b"".join(parts)


def decoded(body: bytes, codings: str, partial: bool = False) -> bytes:
    """``body`` with the codings of a Transfer-Encoding or Content-Encoding header undone, last one first.

    Raises ValueError with the reason if that is impossible.
    """
    for coding in reversed([c.strip().lower().removeprefix("x-") for c in codings.split(",")]):
        if coding == "chunked":
            body = _unchunked(body, partial)
        elif coding in ("gzip", "deflate"):
            body = _inflated(body, coding, partial)
        elif coding not in ("", "identity"):
            raise ValueError(f"unknown coding {coding}")
    return body


def derive(source: Record) -> list[Record]:
    """The metadata and conversion records of a response, linked to it and to each other.

    The metadata list all headers of the source, ``source-`` before WARC and ``http-`` before HTTP names.
    Record ids follow from the source's id, so building them again gives the same ids.
    Raises ValueError with the reason if the body cannot be decoded.
    """
    head, _, payload = source.block.partition(b"\r\n\r\n")
    http = head.decode("latin-1").split("\r\n")
    sent = [(k.lower(), v) for k, v in _fields(http[1:])]
    fields = _joined(sent)
    partial = "WARC-Truncated" in source.headers
    payload = decoded(payload, fields.get("transfer-encoding", ""), partial)
    content = decoded(payload, fields.get("content-encoding", ""), partial)
    charset = _CHARSET.search(fields.get("content-type", ""))
    try:
        page = content.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    text = plain_text(page).encode()
    about = {
        "http-status": http[0].split(" ", 2)[1] if http[0].count(" ") else "",
        "title": page_title(page),
        "languages": next(filter(None, _LANG.findall(_closed(page))), ""),
        "text-length": str(len(text)),
    }
    outlinks = "".join(f"outlink: {html.unescape(link)}\r\n" for link in _LINK.findall(_closed(page)) if link)
    headers = [*((f"http-{k}", v) for k, v in sent), *((f"source-{k.lower()}", v) for k, v in source.headers.items())]
    metadata = ("".join(f"{k}: {v}\r\n" for k, v in [*(x for x in about.items() if x[1]), *headers]) + outlinks).encode()
    origin = source.headers.get("WARC-Record-ID", "")
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{origin} {kind}')}>" for kind in ("metadata", "conversion")}
    carried = {k: source.headers[k] for k in CARRIED if k in source.headers}
    carried.setdefault("WARC-Payload-Digest", digest(payload))
    carried |= {new: source.headers[k] for k, new in RENAMED.items() if k in source.headers}
    return [
        Record({"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": origin, "WARC-Concurrent-To": ids[other], **carried,
                "WARC-Block-Digest": digest(block), "Content-Type": media}, block)
        for kind, other, media, block in (("metadata", "conversion", "application/warc-fields", metadata),
                                          ("conversion", "metadata", "text/plain; charset=utf-8", text))]


def derive_records(records: DataFrame, column: str = "warc") -> DataFrame:
    """Metadata and conversion records of every response in a column of whole WARC records.

    Two rows per response: type, record_id, refers_to, target_uri, payload_digest,
    block_digest, block (text) and the whole new record as ``warc``. NULLs, damaged
    records, records of other types and bodies that cannot be decoded give one row each
    with the type ``skipped`` and a ``reason``, so nothing disappears unseen. Repeated records give repeated rows.
    """
    names = ("type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest", "block")
    headers = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Payload-Digest", "WARC-Block-Digest")

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for data in batch.column(0).to_pylist():
            source = parse(data or b"")
            if source is None or source.headers.get("WARC-Type") != "response":
                rows.append({"type": "skipped", "refers_to": source.headers.get("WARC-Record-ID") if source else None,
                             "reason": "no response" if source else "no whole record"})
                continue
            try:
                derived = derive(source)
            except ValueError as error:
                rows.append({"type": "skipped", "refers_to": source.headers.get("WARC-Record-ID"),
                             "target_uri": source.headers.get("WARC-Target-URI"), "reason": str(error)})
                continue
            for record in derived:
                row = {n: record.headers.get(h) for n, h in zip(names, headers, strict=False)}
                rows.append(row | {"block": record.block.decode(), "warc": serialize(record)})
        return pa.RecordBatch.from_pylist(rows, pa.schema([*((n, pa.string()) for n in names), ("warc", pa.binary()), ("reason", pa.string())]))

    return map_batches(records.select(F.col(column).cast("binary")), ", ".join(f"{n} string" for n in names) + ", warc binary, reason string", build)
