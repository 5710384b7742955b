"""Ranked search against a score of every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from loadcurve.llm import ranked_search

DOCS = "doc_id long, text string, rank int, score string"


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def best(docs, text, most):
    held = [(i, t) for i, t in ((i, terms(text)) for i, text in docs) if t]
    n, total, df = len(held), sum(sum(t.values()) for _, t in held), Counter(w for _, t in held for w in t)
    scores = []
    for i, t in held:
        length = 75 + 25 * sum(t.values()) * n // total
        scores.append((-sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 12 * length))
                            for w, k in terms(text).items() if w in t), i))
    return [(i, -s) for s, i in sorted(scores) if s][:most]


def test_search_equals_scoring_all(spark, monkeypatch):
    draw = random.Random(4)
    words = [f"w{int(draw.paretovariate(0.6)) % 400}" for _ in range(3000)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60)))) for i in range(900)]
    docs += [(i, docs[0][1].upper() + "!") for i in range(900, 1100)]  # equal scores
    docs += [(1100, None), (1101, ""), (1102, "-- ?"), (1103, "w1 " * 20_000), (5, docs[5][1]), (1104, "Été à Köln")]
    items = [(i, docs[i][1] + " w1 w1") for i in range(8)] + [(8, None), (9, "unheard"), (10, "été ÉTÉ köln"), (0, "w2")]
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 600)
    found = ranked_search.search_documents(
        spark.createDataFrame([(*d, 1, "s") for d in docs], DOCS), spark.createDataFrame(items, "item_id int, text string"), most=7).collect()
    want = [(item, rank, *match) for item, text in items for rank, match in enumerate(best(docs, text, 7), 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([("a", "some text")], "item_id string, text string")
    assert ranked_search.search_documents(none, items).count() == 0
    assert ranked_search.search_documents(none, items.limit(0)).count() == 0


def test_no_document_beats_its_ball():
    draw = np.random.default_rng(1)
    sizes = draw.integers(1, 9, 500)
    vectors = ranked_search.Vectors(np.concatenate([[0], np.cumsum(sizes)]), np.concatenate([draw.choice(50, n, False) for n in sizes]),
                                    draw.integers(1, 10**6, sizes.sum()))
    tree = ranked_search.BallTree(vectors, np.arange(500), 50)
    for ball, (_, own) in tree.leaves.items():
        query = draw.integers(0, 20_000, 50)
        bound = query @ tree.centres[ball] + np.linalg.norm(query) * tree.radii[ball]
        assert own.dot(query).max() <= bound * (1 + 1e-9) + 1
    assert sorted(k for keys, _ in tree.leaves.values() for k in keys.tolist()) == list(range(500))
