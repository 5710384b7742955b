"""Personal data: formats against plain patterns, labelers on made-up people and numbers."""

import random
import re
import time

import numpy as np

from loadcurve.llm import personal_data as pd

DOCS = "doc_id long, text string, personal int, votes string"


def digits(text):
    return re.sub("[^0-9]", "", text)


def checked(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


PLAIN = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and checked(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
)


def test_formats_equal_plain_patterns():
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab@@..+-_ 01259()é", k=draw.randint(1, 40))) for _ in range(20_000)]
    texts += ["4111 1111 1111 1111 and 0000.1.2.3, a@b.c.d@e.f", ""]
    for text in texts:
        want = [(kind, *m.span()) for kind, pattern, valid in PLAIN for m in re.finditer(pattern, text) if valid(m[0])]
        assert [s[:3] for s in pd.find_formats(text)] == want


def test_long_runs_take_no_time():
    started = time.process_time()
    for text in ("a" * 10**6, "1" * 10**6, "a@" * 10**5, "+1" + "(" * 10**6, "A" * 10**6):
        pd.find_candidates(text, pd.find_formats(text))
    assert time.process_time() - started < 20


def test_reliable_labelers_are_found():
    """Drawn votes of labelers of known quality: the classes come out without a label."""
    draw = np.random.default_rng(7)
    truth = draw.random(20_000) < 0.2
    right = np.array([0.9, 0.8, 0.7, 0.85, 0.6])
    votes = np.where(draw.random((20_000, 5)) < right, 1, -1) * np.where(truth, 1, -1)[:, None]
    rows, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = pd.label_probabilities(rows, counts.astype(float))[place.ravel()] >= 0.5
    assert (found == truth).mean() > 0.93


def test_scan(spark):
    texts = ["Dear John Smith, call me: phone (212) 555-0147.", "In the Old Town the price was $ 1234567.", None, "", "write to x.y@mail.example.org",
             "Contact Marie Dupont. " * 3, "The Great War and The Great Peace", "Version 1.2.3.4 of 10.0.0.1"]
    rows = {r.doc_id: r for r in pd.scan_personal_data(spark.createDataFrame([(i, t, 1, "v") for i, t in enumerate(texts)], DOCS)).collect()}
    held = {i: [(s.kind, (texts[i] or "")[s.start : s.end]) for s in r.personal] for i, r in rows.items()}
    assert held[0] == [("name", "John Smith"), ("number", "(212) 555-0147")] and held[4] == [("email", "x.y@mail.example.org")]
    assert held[7] == [("ip", "1.2.3.4"), ("ip", "10.0.0.1")] and not (held[1] or held[2] or held[3] or held[6])
    assert len(held) == len(texts) and rows[0].votes == "v"
    assert pd.scan_personal_data(spark.createDataFrame([], DOCS)).count() == 0
