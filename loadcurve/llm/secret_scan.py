"""Secrets in texts: fixed credential formats, and values too hard to guess to be anything else.

A value that stands where a credential would (``pwd: ...``) is split into frequent
words of the texts, common passwords, dates, repeats, keyboard walks and single characters so that the guesses an
attacker needs are fewest; values beyond a limit count as secrets.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.common import map_batches, stored, whole_text
from loadcurve.session import ship_package

#: Formats in the order in which spans with one start are listed, the group to measure and its least length.
FORMATS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
#: Marks hexadecimal characters, so that texts without a long run of them are told apart fast.
_HEX = bytes(ord("x") if chr(b) in "0123456789abcdef" else ord(" ") for b in range(256))
#: Names before a colon or equals sign that announce a credential, and the value behind it.
CONTEXT = re.compile(r"""(?<![^\W_])(?:pass(?:word|wd|phrase|code)?|pwd|pin|secret|token|auth|bearer|credentials?|(?:api|access|private|client)[_-]?key)"""
                     r"""["']?\s{0,4}[:=]\s{0,4}(?!["']?[a-z][a-z0-9+.-]{1,9}://)(?:"([^"\n]{4,})"|'([^'\n]{4,})'|([^\s"']{4,}))""", re.I | re.A)
#: Places on a map, which are hard to guess but no secret.
_COORDINATES = re.compile(r"[-+]?\d{1,3}\.\d+°?[NSEW]?[,;/ ]+[-+]?\d{1,3}\.\d+°?[NSEW]?[.,;)]?", re.I)
#: Kinds in listing order; ``value`` marks context values that are hard to guess.
KINDS = (*(f[0] for f in FORMATS), "value")
#: Eight characters without any pattern reach it.
LOG10_GUESSES = 8.0

#: Words often used in passwords, most frequent first.
COMMON_WORDS = (
    "password", "qwerty", "dragon", "monkey", "letmein", "football", "master", "sunshine", "shadow", "princess", "welcome",
    "admin", "login", "secret", "love", "baseball", "superman", "batman", "trustno1", "hello", "freedom", "whatever",
    "michael", "jordan", "jennifer", "hunter", "summer", "winter", "spring", "autumn", "flower", "cookie", "changeme",
    "default", "root", "user", "guest", "test", "example", "server", "computer", "internet", "orange", "banana", "purple",
    "silver", "golden", "soccer", "hockey", "tiger", "killer", "ginger", "pepper", "cheese", "coffee", "london", "paris",
)
_RANK = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
#: Lengths of the words that are told apart from random letters.
_LEAST_WORD, _LONGEST_WORD = 4, 32
_WORD = re.compile(r"[^\W\d_]+(?:[-'’][^\W\d_]+)*")
#: Words of the texts that every task holds, and words counted before a task passes them on.
FREQUENT_WORDS, COUNTED_WORDS = 100_000, 300_000
_LEET = str.maketrans("40315$7@", "aoeisst" + "a")
_WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb6yhn7ujm")
_NEXT = {a + b for walk in _WALKS for a, b in zip(walk, walk[1:], strict=False)}
_DATE = re.compile(r"(?:19|20)\d\d[-/._]?[01]?\d[-/._]?[0-3]?\d|[0-3]?\d[-/._]?[01]?\d[-/._]?(?:19|20)\d\d|(?:19|20)\d\d")
_REPEAT = re.compile(r"(.{1,8}?)\1{2,}", re.S)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    guesses: float | None


def word_ranks(docs: DataFrame) -> dict[str, int]:
    """Ranks of common passwords and of the words that stand in most texts, about FREQUENT_WORDS at most.

    A word counts once per text and from two texts on. Values behind a context name do not
    count, so a password that many texts repeat there does not become a word.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                prose = CONTEXT.sub(" ", text) if ":" in text or "=" in text else text
                counts.update({w for w in _WORD.findall(prose.lower()) if _LEAST_WORD <= len(w) <= _LONGEST_WORD})
                if len(counts) > COUNTED_WORDS:
                    yield flush()
                    counts.clear()
        if counts:
            yield flush()

    words = docs.select(whole_text().alias("text")).mapInArrow(count, "word string, n bigint")
    words = stored(words.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"), "text-words")
    size = words.count()
    # The count that at most about FREQUENT_WORDS words exceed; only those words come to the driver.
    usual = words.agg(F.percentile_approx("n", 1 - FREQUENT_WORDS / size)).first()[0] if size > FREQUENT_WORDS else 1
    frequent = sorted(words.where(F.col("n") > usual).collect(), key=lambda row: (-row["n"], row["word"]))
    return {row["word"]: rank for rank, row in enumerate(frequent, 1)} | _RANK


def guess_cost(value: str, ranks: Mapping[str, int] = _RANK) -> float:
    """The base-10 logarithm of the guesses that the cheapest segmentation of ``value`` needs."""
    n = len(value)
    segments: list[list[tuple[int, float]]] = [[] for _ in range(n + 1)]  # by end: start and cost
    low = value.lower()
    low = low if len(low) == n else value  # some characters grow in lower case
    plain = low.translate(_LEET)
    for i in range(n):
        for j in range(i + _LEAST_WORD, min(n, i + _LONGEST_WORD) + 1):
            rank = ranks.get(low[i:j]) or 2 * ranks.get(plain[i:j], 0)
            if rank:
                segments[j].append((i, math.log10(rank + 1) + 0.3 * (low[i:j] != value[i:j])))
    for m in _DATE.finditer(value):
        segments[m.end()].append((m.start(), math.log10(120 * (365 if len(m[0]) > 4 else 1))))
    for m in _REPEAT.finditer(value):
        segments[m.end()].append((m.start(), len(m[1]) + math.log10(len(m[0]) / len(m[1]))))
    for pairs in (_NEXT, {p[::-1] for p in _NEXT}):
        run = 0
        for j in range(1, n + 1):
            run = run + 1 if j < n and low[j - 1 : j + 1] in pairs else 0
            if run >= 2:
                segments[j + 1].append((j - run, math.log10(40 * (run + 1))))
    cost = [0.0] * (n + 1)
    for j in range(1, n + 1):
        # One more brute-force character: ten guesses; every other segment also costs its place in the order.
        cost[j] = min([cost[j - 1] + 1.0, *(cost[i] + c + 0.3 for i, c in segments[j])])
    return cost[n]


def find_secrets(text: str, log10_guesses: float = LOG10_GUESSES, ranks: Mapping[str, int] = _RANK) -> list[Span]:
    """All spans of one text by start, then kind; positions count code points, ends are exclusive.

    Each format is matched leftmost and without overlap; matches too short for it are
    dropped. Spans of different kinds may overlap.
    """
    found = []
    assigned = ":" in text or "=" in text
    possible = {"assign": assigned, "access": "AKIA" in text,
                "hex": b"x" * 24 in text.encode("ascii", "replace").translate(_HEX)}
    for kind, pattern, group, least in FORMATS:
        if not possible[kind]:
            continue
        found += [Span(kind, m.start(), m.end(), None) for m in pattern.finditer(text) if len(m[group]) >= least]
    for m in CONTEXT.finditer(text) if assigned else ():
        if _COORDINATES.fullmatch(m[m.lastindex]):
            continue
        # In quoted prose every word is easy to guess; a secret has a part that is not.
        guesses = max((guess_cost(part, ranks) for part in m[m.lastindex].split()), default=0.0)
        if guesses >= log10_guesses:
            found.append(Span("value", *m.span(m.lastindex), guesses))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())]))


def scan_secrets(docs: DataFrame, log10_guesses: float = LOG10_GUESSES) -> DataFrame:
    """``docs`` with an array ``secrets`` (kind, start, end, guesses), and without their texts.

    One row per input row; NULL text is empty and has no secrets. The texts are read twice,
    first for their frequent words.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs))
    kept = [c for c in docs.columns if c not in ("text", "secrets")]

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[s._asdict() for s in find_secrets(t, log10_guesses, ranks.value)] for t in batch.column(len(kept)).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, _SPANS)], [*kept, "secrets"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return map_batches(docs.select(*(f"`{c}`" for c in kept), whole_text().alias("text")),
                       f"{fields}secrets array<struct<kind string, start bigint, end bigint, guesses double>>", scan)


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]", log10_guesses: float = LOG10_GUESSES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; NULL texts and other columns stay.

    The texts are read twice, first for their frequent words.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs))
    at = docs.columns.index("text")

    def hide(text: str | None) -> str | None:
        parts, end = [], 0
        for s in find_secrets(text or "", log10_guesses, ranks.value):
            if s.start >= end:
                parts += [text[end : s.start], mark]
            end = max(end, s.end)
        return text if not parts else "".join([*parts, text[end:]])

    def redact(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.set_column(at, "text", pa.array(map(hide, batch.column(at).to_pylist()), pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, fields, redact)


def span_text(spans, kinds=KINDS):
    """Spans of the given kinds as ``kind:start:end``, comma-joined."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
