"""Personal data in texts: fixed formats, and names and numbers that several weak labelers agree on.

E-mail and IP addresses, payment cards and international phone numbers have formats of
their own. Names and other numbers are candidates on which labelers vote: by format, by
checksum, by lists of names, and by the words around them. Expectation-maximisation
estimates how reliable every labeler is, without labelled data; a classifier trained on
the resulting probabilities decides each span.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcurve.llm.common import map_batches, stored, whole_text

FORMATS = ("email", "ip", "card", "phone")
KINDS = (*FORMATS, "name", "number")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")  # a match never starts inside a number
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![\w.,+/:-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w/:]|[.,][0-9])")
_NAME = re.compile(r"(?<![^\W_])[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}(?:[ -][A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]{1,20}){1,2}(?![^\W_])")

#: Frequent first names in English, French, German and Spanish.
FIRST_NAMES = frozenset((
    "anna", "anne", "antonio", "carlos", "carmen", "charles", "christian", "claire", "claudia", "david", "elizabeth", "emily", "emma",
    "francisco", "françois", "hans", "isabel", "jack", "jacques", "james", "jean", "jennifer", "john", "jorge", "josé", "juan", "julia",
    "jürgen", "karen", "karl", "klaus", "laura", "linda", "louis", "lucía", "luis", "manuel", "margaret", "maria", "marie", "mary",
    "michael", "miguel", "monika", "nicolas", "olivia", "pablo", "patricia", "paul", "peter", "philippe", "pierre", "richard", "robert",
    "sabine", "sarah", "sophie", "stefan", "susan", "thomas", "ursula", "william", "wolfgang",
))
#: Words shortly before a span that speak for personal data of each kind, and against it.
BEFORE = {
    "name": re.compile(r"\b(?:mr|mrs|ms|dr|prof|herr|frau|monsieur|madame|señora?|name|nom|nombre|dear|liebe[r]?|chère?|querid[oa]|"
                       r"signed|regards|contact|patient|born)\W{1,3}$", re.I),
    "number": re.compile(r"\b(?:phone|tel|telefon|téléphone|teléfono|mobile?|handy|móvil|cell|fax|call|ssn|social security|passport|"
                         r"passeport|pasaporte|account|konto|compte|cuenta|iban|card|karte|carte|tarjeta)\b[^\n0-9]{0,12}$", re.I),
}
AGAINST = {
    "name": re.compile(r"\b(?:the|le|la|les|der|die|das|el|los|las|in|at|of|street|city)\s$", re.I),
    "number": re.compile(r"(?:\b(?:isbn|issn|doi|page|version|order|no|nr|id|error|line|total|price|ref|population)\b\W{0,3}|[$€£#=<|]\s?)$", re.I),
}
#: National phone numbers and social security numbers.
_SHAPED = re.compile(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9]([ .-]?[0-9]{2}){4}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
#: Labelers, each with a vote for, against or neither.
LABELERS = ("format", "checksum", "list", "before", "against")
#: The least probability with which a span is reported.
PROBABLE = 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    votes: int | None  # votes and shape of a candidate as one number


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def find_formats(text: str) -> list[Span]:
    """Spans with a format of their own, by kind, then start."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            end = domain.end()
            found.append(Span("email", start, end, None))
        else:
            end = at + 1
        at = text.find("@", end)
    found += [Span("ip", *m.span(), None) for m in _IP.finditer(text) if all(len(p) < 4 or not p[:-3].strip("0") for p in m[0].split("."))
              and all(int(p[-3:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and luhn(digits):
            found.append(Span("card", *m.span(), None))
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(Span("phone", *m.span(), None))
    return found


def _code(kind: str, votes: Sequence[int], size: int) -> int:
    """Kind, votes and size class (0 to 3) in one number."""
    code = KINDS.index(kind) - len(FORMATS)
    for vote in votes:
        code = 3 * code + vote + 1
    return 4 * code + size


def _features(code: int) -> tuple[int, list[int], int]:
    """The kind (0 for names, 1 for numbers), votes and size class of a number."""
    code, size = divmod(code, 4)
    votes = []
    for _ in LABELERS:
        code, vote = divmod(code, 3)
        votes.append(vote - 1)
    return code, votes[::-1], size


def find_candidates(text: str, taken: Sequence[Span]) -> list[Span]:
    """Names and numbers outside ``taken``, with the labelers' votes, by kind, then start."""
    found = []
    covered = sorted((s.start, s.end) for s in taken)
    for kind, pattern in (("name", _NAME), ("number", _NUMBER)):
        other = 0
        for m in pattern.finditer(text):
            a, b = m.span()
            while other < len(covered) and covered[other][1] <= a:
                other += 1
            if other < len(covered) and covered[other][0] < b:
                continue
            if kind == "name":
                words = re.split("[ -]", m[0])
                # A name starts with its first name, not with a capital word before it.
                skipped = next((i for i, w in enumerate(words[:-1]) if w.lower() in FIRST_NAMES), None)
                a += sum(len(w) + 1 for w in words[: skipped or 0])
                votes = (0, 0, -1 if skipped is None else 1)
                size = len(words) - 1 - (skipped or 0)
            else:
                digits = re.sub("[^0-9]", "", m[0])
                votes = (1 if _SHAPED.fullmatch(m[0]) else 0, (1 if luhn(digits) else -1) if len(digits) > 12 else 0, 0)
                size = min(3, (len(digits) - 7) // 3)
            before = text[max(0, a - 40) : a]
            votes = (*votes, int(bool(BEFORE[kind].search(before))), -int(bool(AGAINST[kind].search(before))))
            found.append(Span(kind, a, b, _code(kind, votes, size)))
    return found


def label_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row of votes (-1, 0, 1) marks personal data, by expectation-maximisation.

    Labelers err independently. The first guess, that they are better than chance, keeps a
    weight of a fifth of each class, so that the two classes cannot change places.
    """
    start = np.array([[0.30, 0.65, 0.05], [0.05, 0.60, 0.35]])  # vote against, none, for; in harmless and personal spans
    rates = np.repeat(start[:, None], votes.shape[1], 1)
    share = 0.1
    for _ in range(rounds):
        log = np.array([sum(np.log(rates[y, k, votes[:, k] + 1]) for k in range(votes.shape[1])) for y in (0, 1)])
        odds = log[1] - log[0] + np.log(share / (1 - share))
        personal = 1 / (1 + np.exp(-odds))
        share = (counts @ personal + 1) / (counts.sum() + 10)
        for y, weight in enumerate((counts * (1 - personal), counts * personal)):
            trust = 0.2 * weight.sum() + 10
            for k in range(votes.shape[1]):
                seen = np.bincount(votes[:, k] + 1, weight, 3)
                rates[y, k] = (seen + trust * start[y]) / (weight.sum() + trust)
    return personal


def train(patterns: dict[int, int], probable: float = PROBABLE) -> list[int]:
    """The votes and shapes that mean personal data, from how often each occurs.

    For names and numbers on their own: label probabilities, then a logistic regression
    on votes and size, fitted to these probabilities. A span that no labeler speaks for is
    never reported.
    """
    accepted = []
    for kind in (0, 1):
        rows = [(code, n, *_features(code)[1:]) for code, n in sorted(patterns.items()) if _features(code)[0] == kind]
        if not rows:
            continue
        codes, counts, votes, sizes = zip(*rows, strict=True)
        counts, votes = np.array(counts, float), np.array(votes)
        wanted = label_probabilities(votes, counts)
        inputs = np.column_stack([np.ones(len(rows)), votes > 0, votes < 0, np.eye(4)[list(sizes)]]).astype(float)
        weights = np.zeros(inputs.shape[1])
        for _ in range(30):  # Newton's method with a small penalty
            guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (counts * (wanted - guess)) - weights
            bend = (inputs * (counts * guess * (1 - guess))[:, None]).T @ inputs + np.eye(len(weights))
            weights += np.clip(np.linalg.solve(bend, slope), -3, 3)
        guess = 1 / (1 + np.exp(-inputs @ weights))
        accepted += [code for code, p, own in zip(codes, guess.tolist(), votes.max(axis=1).tolist(), strict=True) if p >= probable and own > 0]
    return accepted


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.int64())]))


def scan_personal_data(docs: DataFrame, probable: float = PROBABLE) -> DataFrame:
    """``docs`` with an array ``personal`` (kind, start, end, votes) by kind, then start, and without their texts.

    Positions count code points, ends are exclusive. One row per input row; NULL text is
    empty and has no spans; a column already named ``personal`` is replaced. The texts are
    read once; labelers are judged by counts over all candidates, one for each of at most
    1,944 combinations of votes and shapes, so repeated rows count as often as they occur.
    """
    kept = [c for c in docs.columns if c not in ("text", "personal")]

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = []
        for text in batch.column(len(kept)).to_pylist():
            found = find_formats(text)
            spans.append([s._asdict() for s in [*found, *find_candidates(text, found)]])
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, _SPANS)], [*kept, "personal"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    found = stored(map_batches(docs.select(*(f"`{c}`" for c in kept), whole_text().alias("text")),
                               f"{fields}personal array<struct<kind string, start bigint, end bigint, votes bigint>>", scan), "candidates")
    votes = found.select(F.explode("personal.votes").alias("votes")).where("votes is not null").groupBy("votes").count()
    accepted = train({row["votes"]: row["count"] for row in votes.collect()}, probable)
    return found.withColumn("personal", F.filter("personal", lambda s: s["votes"].isNull() | s["votes"].isin(accepted)))


def span_text(spans, kinds: Sequence[str] = KINDS):
    """Spans of the given kinds as ``kind:start:end``, comma-joined."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
